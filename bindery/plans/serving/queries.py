"""Serving queries over an export directory.

Queries that write tables put them under ``target``, or in scratch space if it is not given.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bindery.functions.scores import POSITIVE_SCORE_THRESHOLD
from bindery.plans.normalize.tables import write_model
from bindery.plans.resolve.queries import resolve_current_runs
from bindery.plans.serving import summaries
from bindery.plans.serving.also_liked import (
    DEFAULT_RECOMMENDATION_LIMIT,
    MINIMUM_SHARED_READERS,
    also_liked,
    find_most_rated_book_id,
)
from bindery.plans.serving.views import register_views
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import read_model


def book_cooccurrence(
    spark: SparkSession,
    sf_dir: str,
    seed_isbn10: str | None = None,
    positive_score: Decimal | float = POSITIVE_SCORE_THRESHOLD,
    minimum_shared_readers: int = MINIMUM_SHARED_READERS,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return also-liked recommendations for a seed book, which defaults to the most rated book."""
    model = read_model(spark, sf_dir)
    seed = find_most_rated_book_id(model) if seed_isbn10 is None else seed_isbn10
    return also_liked(model, seed, positive_score, minimum_shared_readers, limit)


def refresh_and_serve_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute also-liked recommendations for the most rated book directly from the raw staged feeds."""
    model = write_model(
        resolve_current_runs(spark, sf_dir),
        lambda name, df: checkpoint(df.drop("description", "review_summary")),
        only=("rating", "book", "book_genre"),
    )
    return also_liked(model, find_most_rated_book_id(model))


def book_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's rating count and mean score from the ``v_book_rating_stats`` view."""
    return _read_view(spark, sf_dir, "v_book_rating_stats")


def book_genre_canonical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each book's distinct canonical genres from the ``v_book_genre_canonical`` view."""
    return _read_view(spark, sf_dir, "v_book_genre_canonical")


def book_cards(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write one denormalized row per book, with its authors, genres and rating statistics."""
    return write_table(
        summaries.denormalize_books(read_model(spark, sf_dir)), "book_card", target
    )


def top_books_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-rated books in each canonical genre."""
    return summaries.get_top_books_by_genre(read_model(spark, sf_dir))


def most_helpful_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most helpful reviews of each book."""
    return summaries.get_top_reviews(read_model(spark, sf_dir)["rating"])


def author_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author's book, rating and distinct reader counts and mean score."""
    return summaries.summarize_authors(read_model(spark, sf_dir))


def publisher_rating_rollup(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write book, rating and reader counts by publisher and decade, with subtotals."""
    return write_table(
        summaries.roll_up_publishers(read_model(spark, sf_dir)),
        "publisher_rollup",
        target,
    )


def reader_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reader's activity, mean score and favourite canonical genre."""
    return summaries.profile_readers(read_model(spark, sf_dir))


def _read_view(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    register_views(read_model(spark, sf_dir), [name])
    return spark.table(name)
