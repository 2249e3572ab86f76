"""Top-N recommendation using item-based collaborative filtering (Deshpande and Karypis, ACM TOIS 2004).

Scoring a reader only requires the neighbours of their own books, whereas a latent factor model would have to
score every reader against every book.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
)

from bindery.operators.joins import HotKeys, lookup_join
from bindery.operators.offers import (
    attach_candidates,
    select_top_candidates,
    make_candidate,
)
from bindery.operators.overlaps import find_top_overlaps
from bindery.operators.ranking import rank_in_groups
from bindery.plans.affinity.shared_readers import (
    generate_candidates_from_history,
    build_reading_history,
)
from bindery.plans.serving.views import get_likes
from bindery.schemas import RATING_ID
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import create_inline_table

MAX_NEIGHBOURS = 20
MIN_SHARED_READERS = 3

_TABLES = ("popularity", "neighbours")
_PAGE_LENGTH = 16
_WEIGHT_UNIT = 2.0**-32


@dataclass(frozen=True)
class PreferenceModel:
    """The probability that a reader likes a ``candidate``, overall (``popularity``) and given a liked ``book_id``."""

    popularity: DataFrame
    neighbours: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        neighbours: int = MAX_NEIGHBOURS,
        minimum_shared: int = MIN_SHARED_READERS,
        shrinkage: int = 10,
    ) -> PreferenceModel:
        """Find each book's top ``neighbours`` among the books sharing at least ``minimum_shared`` readers with it.

        ``shrinkage`` regularizes estimates for books with few readers. With no neighbours, only popularity is used.
        """
        sort_order = [desc("preference"), asc("candidate")]
        likes = checkpoint(get_likes(ratings).toDF("item", "member"))
        reader_count = likes.select("member").distinct().count()
        popularity = likes.groupBy(col("item").alias("candidate")).agg(
            (count("*") / reader_count).alias("preference")
        )
        ranked = rank_in_groups(
            checkpoint(popularity.withColumn("chart", lit(0))),
            ["chart"],
            sort_order,
            "candidate",
        )

        top_neighbours = create_inline_table(
            ratings.sparkSession,
            [],
            "book_id bigint, candidate bigint, preference double",
        )
        if neighbours:
            overlaps = find_top_overlaps(likes, minimum_shared, neighbours)
            top_neighbours = top_neighbours.union(
                overlaps.select(
                    "item", "other", col("shared") / (col("size") + shrinkage)
                )
            )
        return cls(ranked.select("rank", "candidate", "preference"), top_neighbours)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PreferenceModel:
        """Load a model written by ``save``."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in _TABLES))

    def save(self, folder: str) -> PreferenceModel:
        """Save the model and return a copy backed by the saved tables."""
        write_tasks = [
            partial(write_table, getattr(self, name), name, folder) for name in _TABLES
        ]
        return PreferenceModel(
            *run_concurrently(self.popularity.sparkSession, write_tasks)
        )

    def without_neighbours(self) -> PreferenceModel:
        """Return the popularity baseline, which recommends the most liked books that a reader has not rated."""
        return PreferenceModel(self.popularity, self.neighbours.filter(lit(False)))

    def recommend(self, ratings: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top ``limit`` unrated books for each reader with a like, or fewer if candidates run out."""
        history = checkpoint(build_reading_history(ratings))
        candidate_list = collect_list(
            make_candidate("candidate", col("preference") / _WEIGHT_UNIT)
        ).alias("offers")
        personalized = generate_candidates_from_history(
            history, self.neighbours.groupBy("book_id").agg(candidate_list)
        )

        # At most ``rated`` books are excluded per reader, so the top ``rated + limit`` by popularity always suffice.
        pages = self.popularity.groupBy(
            ceil(col("rank") / _PAGE_LENGTH).alias("page")
        ).agg(candidate_list)
        readers = history.groupBy("reader_id").agg(
            bool_or("liked").alias("liked"), count("*").alias("rated")
        )
        required_pages = explode(
            sequence(lit(1), ceil((col("rated") + limit) / _PAGE_LENGTH))
        ).alias("page")
        popular = attach_candidates(
            readers.filter("liked").select("reader_id", required_pages),
            pages,
            "page",
            "reader_id",
        )

        top_candidates = select_top_candidates(
            personalized.unionByName(popular.drop("page")),
            HotKeys.find(history, "reader_id"),
            limit,
        )
        preference = (col("weight") * _WEIGHT_UNIT).alias("preference")
        return top_candidates.select(
            "reader_id", "place", col("candidate").alias("book_id"), preference
        )

    def evaluate(
        self, recommendations: DataFrame, training: DataFrame, held_out: DataFrame
    ) -> DataFrame:
        """Return one row with the held-out like count and the hits for ``recommendations`` and for the baseline."""
        join_keys = ["reader_id", "book_id"]
        outcomes = checkpoint(get_likes(held_out))
        eval_history = lookup_join(
            training,
            outcomes.select("reader_id").distinct(),
            "reader_id",
            RATING_ID,
            "left_semi",
        )
        for name, ranked in (
            ("model", recommendations),
            ("popularity", self.without_neighbours().recommend(eval_history)),
        ):
            outcomes = outcomes.join(
                ranked.select(*join_keys, col("place").alias(name)), join_keys, "left"
            )
        hits = [count(name).alias(f"{name}_hits") for name in ("model", "popularity")]
        return outcomes.agg(count("*").alias("held_out_likes"), *hits)
