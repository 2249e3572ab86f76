"""Also-liked recommendations: rank books by how many readers rated both them and a seed book positively."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, lit

from bindery.functions.scores import (
    POSITIVE_SCORE_THRESHOLD,
    is_positive,
    mean_score,
    score_aggregates,
    sum_columns,
)
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import top_rows
from bindery.plans.serving.views import build_genre_lists
from bindery.schemas import RATING_ID
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import Model

MINIMUM_SHARED_READERS = 5
DEFAULT_RECOMMENDATION_LIMIT = 10


def also_liked(
    model: Model,
    seed: str | int | None,
    positive_score: Decimal | float = POSITIVE_SCORE_THRESHOLD,
    minimum_shared_readers: int = MINIMUM_SHARED_READERS,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top ``limit`` recommendations for a seed ISBN or book ID. An unknown seed returns no rows.

    ``average_candidate_score`` is the mean of the shared readers' positive scores only.
    """
    seed_id = lit(find_book_id(model, seed) if isinstance(seed, str) else seed).cast(
        "bigint"
    )
    positive_ratings = model["rating"].filter(is_positive(positive_score))
    seed_readers = checkpoint(
        positive_ratings.filter(col("book_id") == seed_id)
        .select("reader_id")
        .distinct()
    )
    non_seed_ratings = positive_ratings.filter(col("book_id") != seed_id)
    candidate_ratings = lookup_join(
        non_seed_ratings,
        seed_readers,
        "reader_id",
        spread_by=RATING_ID,
        how="left_semi",
    )
    candidates = (
        candidate_ratings.groupBy("book_id", "reader_id")
        .agg(*score_aggregates())
        .groupBy("book_id")
        .agg(
            count("*").alias("shared_positive_readers"),
            *sum_columns("rating_count", "score_tenths"),
        )
        .filter(col("shared_positive_readers") >= minimum_shared_readers)
        .withColumn("average_candidate_score", mean_score())
    )
    books = model["book"].select("book_id", "isbn10", "title")
    top_books = checkpoint(
        top_rows(candidates.join(books, "book_id"), candidate_sort_order(), limit)
    )

    # Aggregate genres only for the recommended books (at most ``limit``).
    genre_links = model["book_genre"].join(
        broadcast(top_books.select("book_id")), "book_id", "left_semi"
    )
    enriched = (
        top_books.join(
            build_genre_lists(genre_links, model["genre"]), "book_id", "left"
        )
        .orderBy("place")
        .limit(limit)
    )
    return enriched.select(
        "place",
        "isbn10",
        "title",
        "shared_positive_readers",
        "average_candidate_score",
        "canonical_genres",
    )


def candidate_sort_order() -> list[Column]:
    """Return the sort order for also-liked recommendations."""
    return [
        desc("shared_positive_readers"),
        desc("average_candidate_score"),
        asc("isbn10"),
        asc("book_id"),
    ]


def find_book_id(model: Model, isbn10: str) -> int | None:
    """Return the book ID for an ISBN, taking the lowest if a corrupted table contains duplicates."""
    return (
        model["book"].filter(col("isbn10") == isbn10).agg(F.min("book_id")).first()[0]
    )


def find_most_rated_book_id(model: Model) -> int | None:
    """Return the ID of the most rated book, breaking ties by lowest ID, or None if no book has ratings."""
    rating_counts = (
        model["rating"]
        .groupBy("book_id")
        .count()
        .join(model["book"].select("book_id"), "book_id")
    )
    most_rated = rating_counts.orderBy(desc("count"), "book_id").first()
    return most_rated.book_id if most_rated else None
