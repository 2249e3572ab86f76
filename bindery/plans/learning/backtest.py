"""Backtesting of recommendations built from earlier ratings against the books that readers later liked."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from bindery.operators.joins import lookup_join
from bindery.plans.affinity.shared_readers import (
    build_also_liked_lists,
    recommend_from_lists,
)
from bindery.plans.learning.taste_model import PreferenceModel
from bindery.plans.serving.also_liked import DEFAULT_RECOMMENDATION_LIMIT
from bindery.plans.serving.views import get_likes
from bindery.schemas import RATING_ID
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import Model, union_all

_READER_BOOK_KEY = ["reader_id", "book_id"]


def backtest(books: DataFrame, training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute ranking metrics for each ``method``: the also-liked recommender and a popularity baseline.

    A reader's targets are their held-out likes of books they did not rate in training. Recommendations are
    generated and evaluated only for readers with at least one target and one training like.
    """
    unseen_likes = get_likes(held_out).join(training, _READER_BOOK_KEY, "left_anti")
    readers_with_likes = checkpoint(get_likes(training).select("reader_id").distinct())
    targets = checkpoint(
        lookup_join(
            unseen_likes,
            readers_with_likes,
            "reader_id",
            "book_id",
            "left_semi",
            like=held_out,
        )
    )
    eval_history = lookup_join(
        training,
        targets.select("reader_id").distinct(),
        "reader_id",
        RATING_ID,
        "left_semi",
    )

    def recommend_by_affinity() -> DataFrame:
        model = Model({"book": books, "rating": training}.__getitem__)
        return recommend_from_lists(
            eval_history, checkpoint(build_also_liked_lists(model))
        )

    def recommend_by_popularity() -> DataFrame:
        return PreferenceModel.fit(training, neighbours=0).recommend(eval_history)

    results = zip(
        ("also_liked", "popular"),
        run_concurrently(
            books.sparkSession, [recommend_by_affinity, recommend_by_popularity]
        ),
    )
    return union_all(
        compute_ranking_metrics(recommendations, targets).select(
            lit(method).alias("method"), "*"
        )
        for method, recommendations in results
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    targets: DataFrame,
    k: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return one row: ``readers`` with targets, readers served, books listed, ``hits``, ``recall`` and ``ndcg``.

    Recall and NDCG are averaged over all readers with targets, so a reader with no recommendations scores zero.
    """
    target_counts = targets.groupBy("reader_id").agg(count("*").alias("targets"))
    reader_count = target_counts.count()
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    gain = (
        1
        / log2(col("place") + 1)
        / element_at(ideal_dcg, least("targets", lit(k)).cast("int"))
    )
    hit_contributions = {"recall": 1 / col("targets"), "ndcg": gain}

    labelled = recommendations.join(target_counts, "reader_id").join(
        targets.withColumn("hit", lit(True)), _READER_BOOK_KEY, "left"
    )
    return labelled.agg(
        lit(reader_count).cast("bigint").alias("readers"),
        count_if(col("place") == 1).alias("served_readers"),
        count_distinct("book_id").alias("listed_books"),
        count("hit").alias("hits"),
        *(
            try_divide(
                coalesce(F.sum(when(col("hit"), contribution)), lit(0.0)),
                lit(reader_count),
            ).alias(name)
            for name, contribution in hit_contributions.items()
        ),
    )
