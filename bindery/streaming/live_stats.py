"""Serving aggregates maintained incrementally from a stream of the model's ratings.

Each micro-batch is aggregated into deltas that are added to stored totals. Only the batch's keys are looked up
and only changed rows are written. Late data is never dropped, and the totals are independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from bindery.functions.scores import (
    is_positive,
    score_aggregates,
    sum_columns,
    to_tenths,
)
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.plans.resolve.ratings import newest_first
from bindery.schemas import RATING_ID
from bindery.session import run_concurrently
from bindery.sources.keyed_tables import KeyedTable
from bindery.sources.scratch import transient_checkpoint
from bindery.sources.snapshots import DraftSnapshot
from bindery.streaming.sinks import update_snapshot

_BOOK_READER_KEY = ["book_id", "reader_id"]
_TOTALS_SCHEMA = "rating_count bigint, score_tenths bigint"

BOOK_TOTALS = KeyedTable(
    "book_totals", f"book_id bigint, {_TOTALS_SCHEMA}", ("book_id",)
)
MONTH_TOTALS = KeyedTable(
    "genre_month_totals",
    f"canonical_genre string, review_month date, {_TOTALS_SCHEMA}, positive_count bigint",
    ("canonical_genre", "review_month"),
)
CANDIDATE_TOTALS = KeyedTable(
    "candidate_totals",
    f"book_id bigint, shared_positive_readers bigint, {_TOTALS_SCHEMA}",
    ("book_id",),
)
_COUNTED_RATINGS = KeyedTable(
    "counted_rating",
    f"book_id bigint, reader_id bigint, review_time date, {RATING_ID} bigint, score decimal(2,1)",
    tuple(_BOOK_READER_KEY),
)
_LIKES = KeyedTable(
    "like",
    f"book_id bigint, reader_id bigint, {_TOTALS_SCHEMA}",
    tuple(_BOOK_READER_KEY),
    sought_by=("reader_id",),
)
_SEED_READERS = KeyedTable("seed_reader", "reader_id bigint", ("reader_id",))


def keep_book_totals(ratings: DataFrame, root: str) -> DataStreamWriter:
    """Incrementally update ``BOOK_TOTALS``. Each reader counts once per book: a newer rating retracts the old score."""

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        projected_df = batch_df.select(
            *_BOOK_READER_KEY, "review_time", RATING_ID, "score"
        )
        latest_df = transient_checkpoint(
            first_per_group(projected_df, _BOOK_READER_KEY, newest_first(RATING_ID))
        )
        # Structs compare field by field with nulls first, which matches the precedence order for ratings.
        rating = struct("review_time", RATING_ID, "score")
        existing_df = _COUNTED_RATINGS.read(draft, latest_df).select(
            *_BOOK_READER_KEY, rating.alias("counted")
        )
        is_new = col("counted").isNull()
        updates_df = latest_df.join(existing_df, _BOOK_READER_KEY, "left")
        updates_df = transient_checkpoint(
            updates_df.filter(is_new | (rating > col("counted")))
        )
        deltas_df = updates_df.select(
            "book_id",
            is_new.cast("bigint").alias("rating_count"),
            (to_tenths() - coalesce(to_tenths("counted.score"), lit(0))).alias(
                "score_tenths"
            ),
        )
        run_concurrently(
            draft.spark,
            [
                lambda: _COUNTED_RATINGS.upsert(draft, updates_df),
                lambda: BOOK_TOTALS.add(draft, deltas_df),
            ],
        )

    return update_snapshot(ratings, root, process_batch)


def maintain_month_totals(
    ratings: DataFrame, book_genres_df: DataFrame, root: str
) -> DataStreamWriter:
    """Incrementally update ``MONTH_TOTALS``. Late ratings are added to their original review month."""

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        genre_ratings_df = lookup_join(
            batch_df.dropna(subset=["review_time"]),
            book_genres_df,
            "book_id",
            spread_by=RATING_ID,
        )
        by_genre_month = genre_ratings_df.groupBy(
            "canonical_genre", trunc("review_time", "month").alias("review_month")
        )
        deltas_df = by_genre_month.agg(
            *score_aggregates(), count_if(is_positive()).alias("positive_count")
        )
        MONTH_TOTALS.add(draft, transient_checkpoint(deltas_df))

    return update_snapshot(ratings, root, process_batch)


def maintain_candidate_totals(
    ratings: DataFrame, seed_book_id: int | None, root: str
) -> DataStreamWriter:
    """Incrementally update ``CANDIDATE_TOTALS``, the also-liked co-occurrence counts for one seed book.

    All positive ratings are stored by reader, since any reader may like the seed book later. Each micro-batch looks
    up the history of its own readers only, and adds the difference between their new and previous contributions.
    """
    is_seed = col("book_id") == lit(seed_book_id)
    is_new = col("is_new")
    total_columns = ("rating_count", "score_tenths")

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        new_likes_df = transient_checkpoint(
            batch_df.filter(is_positive())
            .groupBy(*_BOOK_READER_KEY)
            .agg(*score_aggregates())
        )
        existing_likes_df = _LIKES.read(
            draft, new_likes_df.select("reader_id").distinct()
        )
        likes_df = transient_checkpoint(
            existing_likes_df.withColumn("is_new", lit(False)).unionByName(
                new_likes_df.withColumn("is_new", lit(True))
            )
        )
        seed_readers_df = (
            likes_df.filter(is_seed)
            .groupBy("reader_id")
            .agg(bool_and(is_new).alias("is_new_fan"))
        )
        candidate_likes_df = lookup_join(
            likes_df.filter(~is_seed), seed_readers_df, "reader_id", spread_by="book_id"
        )
        is_uncounted = col("is_new_fan") | is_new
        # Increment a book's shared reader count only if none of this reader's likes for it has been counted yet.
        deltas_df = candidate_likes_df.groupBy(*_BOOK_READER_KEY).agg(
            bool_and(is_uncounted).cast("bigint").alias("shared_positive_readers"),
            *(
                F.sum(when(is_uncounted, col(name))).alias(name)
                for name in total_columns
            ),
        )
        updates_df = (
            likes_df.groupBy(*_BOOK_READER_KEY)
            .agg(*sum_columns(*total_columns), bool_or(is_new).alias("is_new"))
            .filter(is_new)
        )
        run_concurrently(
            draft.spark,
            [
                lambda: _LIKES.upsert(draft, updates_df),
                lambda: CANDIDATE_TOTALS.add(
                    draft, transient_checkpoint(deltas_df.dropna())
                ),
            ],
        )

    return update_snapshot(ratings, root, process_batch)
