"""Queries that train and apply the models using the model tables of an exported folder.

Models and their held-out reports are written under ``target``, or to scratch space by default.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bindery.functions.text import is_blank
from bindery.operators.joins import lookup_join
from bindery.plans.learning.backtest import backtest
from bindery.plans.learning.genre_model import GenreModel
from bindery.plans.learning.score_model import ScoreModel
from bindery.plans.learning.segments import describe_segments, segment_readers
from bindery.plans.learning.taste_model import (
    MIN_SHARED_READERS,
    MAX_NEIGHBOURS,
    PreferenceModel,
)
from bindery.plans.serving.summaries import genre_likes
from bindery.plans.serving.views import get_book_genres
from bindery.schemas import RATING_ID
from bindery.sources.scratch import checkpoint, new_scratch_folder, write_table
from bindery.sources.tables import read_model

HELD_OUT_FROM = date(2023, 1, 1)
HELD_OUT_BOOK_STRIDE = 5

_log = logging.getLogger(__name__)


def split_by_date(
    ratings: DataFrame, held_out_from: date = HELD_OUT_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training (undated or before the cutoff) and held-out (on or after the cutoff) sets."""
    review_time = col("review_time")
    training = ratings.filter(review_time.isNull() | (review_time < held_out_from))
    return training, ratings.filter(review_time >= held_out_from)


def bias_adjusted_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's score, adjusted for reader bias and regularized for low rating counts."""
    return ScoreModel.fit(
        read_model(spark, sf_dir)["rating"], passes=10
    ).adjusted_scores()


def predict_scores(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Train on earlier ratings and predict the score of each held-out rating."""
    folder = f"{target or new_scratch_folder(spark, 'learning')}/score_model"
    training, held_out = split_by_date(read_model(spark, sf_dir)["rating"])
    model = ScoreModel.fit(training)
    model.save(folder)
    predictions = model.predict(
        held_out.select(RATING_ID, "book_id", "reader_id", "score")
    )
    _write_holdout_report(model.evaluate(predictions), folder)
    return predictions


def learned_top_books(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    neighbours: int = MAX_NEIGHBOURS,
    minimum_shared: int = MIN_SHARED_READERS,
) -> DataFrame:
    """Recommend ten unrated books per reader, training on earlier ratings and evaluating on recent ones.

    The model keeps each book's nearest ``neighbours`` among those sharing at least ``minimum_shared`` readers.
    More neighbours or a lower minimum increase the model size; the held-out report shows the effect on quality.
    """
    folder = f"{target or new_scratch_folder(spark, 'learning')}/taste_model"
    training, held_out = split_by_date(read_model(spark, sf_dir)["rating"])
    model = PreferenceModel.fit(training, neighbours, minimum_shared).save(folder)
    recommendations = checkpoint(model.recommend(training))
    _write_holdout_report(model.evaluate(recommendations, training, held_out), folder)
    return recommendations


def also_liked_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate also-liked recommendations from earlier ratings on recent likes, against a popularity baseline."""
    tables = read_model(spark, sf_dir)
    matched_ratings = lookup_join(
        tables["rating"],
        tables["book"].select("book_id"),
        "book_id",
        RATING_ID,
        "left_semi",
    )
    return backtest(tables["book"], *split_by_date(matched_ratings))


def predict_missing_genres(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Predict genres for unlabelled books and a held-out fifth of labelled ones, skipping blank descriptions."""
    folder = f"{target or new_scratch_folder(spark, 'learning')}/genre_model"
    tables = read_model(spark, sf_dir)
    labels = checkpoint(get_book_genres(tables))
    role = (
        when(col("count").isNull(), "unlabelled")
        .when(col("book_id") % HELD_OUT_BOOK_STRIDE == 0, "held_out")
        .otherwise("training")
    )
    label_counts = labels.groupBy("book_id").count()
    described_books = (
        tables["book"]
        .filter(~is_blank("description"))
        .join(label_counts, "book_id", "left")
    )
    books = write_table(
        described_books.select(
            "book_id", role.alias("book_role"), "title", "description"
        ),
        "described_books",
    )

    is_training = col("book_role") == "training"
    model = GenreModel.fit(books.filter(is_training), labels).save(folder)
    predictions = checkpoint(
        model.predict(books.filter(~is_training)).select(
            "book_id", "book_role", "predicted_genre"
        )
    )
    _write_holdout_report(model.evaluate(predictions, labels), folder)
    return predictions


def reader_segments(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster readers into eight segments by the genres they like, and write each segment's profile."""
    readers = segment_readers(genre_likes(read_model(spark, sf_dir)))
    write_table(describe_segments(readers), "reader_segment", target)
    return readers.select("reader_id", "genre_likes", "segment")


def _write_holdout_report(metrics: DataFrame, folder: str) -> None:
    _log.info(
        "Held-out report in %s: %s",
        folder,
        write_table(metrics, "held_out_report", folder).first().asDict(),
    )
