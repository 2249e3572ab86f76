"""Idempotent upserts that update stored ratings, readers and statistics from a newer load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from bindery.functions.scores import score_aggregates
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.operators.rules import REJECT_RECORD
from bindery.operators.surrogate_ids import assign_ids
from bindery.plans.changes.diffs import RATING_FIELDS
from bindery.plans.resolve.ratings import (
    RATING_KEY,
    ValidatedRatings,
    newest_first,
    deduplicate_ratings,
    with_user_key,
)
from bindery.plans.validate.reasons import DUPLICATE_RATING
from bindery.schemas import RATING_ID, RATINGS
from bindery.sources.keyed_tables import KeyedTable
from bindery.sources.scratch import checkpoint
from bindery.sources.snapshots import Snapshot
from bindery.sources.tables import Model, Staging

MERGED_COLUMNS = (*RATING_KEY, RATING_ID, "source_user_id", *RATING_FIELDS)
MERGED_RATINGS = KeyedTable(
    "rating",
    f"isbn10 string, user_key string, {RATING_ID} bigint, source_user_id string, score decimal(2,1), "
    "review_time date, review_summary string, helpful_yes bigint, helpful_total bigint",
    tuple(RATING_KEY),
)
BOOK_TOTALS = KeyedTable(
    "book_totals",
    "isbn10 string, rating_count bigint, score_tenths bigint",
    ("isbn10",),
)


def publish_merge_target(snapshot: Snapshot, model: Model) -> Snapshot:
    """Publish a model's ratings as the merge target ``MERGED_RATINGS``, keyed by ISBN and user.

    Rows with a missing book or user, and older duplicates of a key, are recorded in ``quarantine``.
    """
    enriched = ratings = model["rating"]
    for parent, natural_key in (("book", "isbn10"), ("reader", "source_user_id")):
        join_key = f"{parent}_id"
        enriched = lookup_join(
            enriched,
            model[parent].select(join_key, natural_key),
            join_key,
            RATING_ID,
            "left",
            like=ratings,
        )
    keyed = with_user_key(enriched.dropna(subset=["isbn10", "source_user_id"])).select(
        *MERGED_COLUMNS
    )

    draft = snapshot.draft()
    MERGED_RATINGS.upsert(
        draft, first_per_group(keyed, RATING_KEY, newest_first(RATING_ID))
    )
    reason = (
        when(col("isbn10").isNull(), "missing_book")
        .when(col("source_user_id").isNull(), "missing_reader")
        .otherwise(DUPLICATE_RATING.code)
    )
    quarantined = enriched.join(
        MERGED_RATINGS.read(draft).select(RATING_ID), RATING_ID, "left_anti"
    )
    draft.write(
        "quarantine",
        _to_quarantine_records(quarantined, lit("rating"), RATING_ID, reason),
    )
    return draft.publish()


def merge_ratings(snapshot: Snapshot, staged: DataFrame) -> Snapshot:
    """Upsert a staged run into ``MERGED_RATINGS``, keeping the latest review and preferring the incoming row on ties.

    Only incoming keys are looked up, and only inserts and updates are written. The ``actions`` table records
    the merge action for each incoming key. Rejected and superseded rows are appended to ``quarantine``.
    """
    validated = ValidatedRatings.of(staged)
    incoming = (
        validated.survivors()
        .withColumnRenamed(RATINGS.id_column, RATING_ID)
        .select(*MERGED_COLUMNS)
    )
    version = struct("review_time", RATING_ID).alias("stored")
    stored = MERGED_RATINGS.read(snapshot, incoming).select(*RATING_KEY, version)
    # Structs compare field by field with nulls first, so any date is newer than a null date.
    stored_is_newer = struct("stored.review_time") > struct("review_time")
    action = (
        when(col("stored").isNull(), "inserted")
        .when(stored_is_newer, "kept")
        .otherwise("updated")
    )
    merge_actions = checkpoint(
        incoming.join(stored, RATING_KEY, "left").withColumn("action", action)
    )

    draft = snapshot.draft()
    MERGED_RATINGS.upsert(draft, merge_actions.filter(col("action") != "kept"))
    draft.write("actions", merge_actions.select(*RATING_KEY, "action"))
    superseded_id = when(stored_is_newer, col(RATING_ID)).otherwise(
        col(f"stored.{RATING_ID}")
    )
    superseded = merge_actions.filter(col("action") != "inserted").withColumn(
        "loser", superseded_id
    )
    source_table = when(stored_is_newer, RATINGS.staging_table).otherwise("rating")
    rejected = validated.issues().filter(col("disposition") == REJECT_RECORD)
    quarantined = _to_quarantine_records(
        superseded, source_table, "loser", lit("superseded_in_merge")
    ).unionByName(
        _to_quarantine_records(
            rejected, lit(RATINGS.staging_table), "source_record_id", col("reason_code")
        )
    )
    draft.write_part("quarantine", f"merge-{draft.version}", quarantined)
    return draft.publish()


def get_incoming_users(ratings: DataFrame) -> DataFrame:
    """Return one row per ``user_key`` in a load, with its minimum ``source_user_id``."""
    return ratings.groupBy("user_key").agg(
        F.min("source_user_id").alias("source_user_id")
    )


def get_reader_ids_by_user(readers: DataFrame) -> DataFrame:
    """Return the minimum ``reader_id`` per ``user_key``, since a corrupt table may contain duplicate users."""
    return (
        with_user_key(readers)
        .groupBy("user_key")
        .agg(F.min("reader_id").alias("reader_id"))
    )


def add_new_readers(readers: DataFrame, users: DataFrame) -> DataFrame:
    """Append a reader with an unused surrogate id for each new user, leaving existing rows unchanged."""
    new_users = users.join(get_reader_ids_by_user(readers), "user_key", "left_anti")
    return readers.unionByName(
        assign_ids(new_users, "user_key", "reader_id", taken=readers).drop("user_key")
    )


def update_book_totals(
    snapshot: Snapshot, staging: Staging, run_id: int | None
) -> Snapshot:
    """Sync ``BOOK_TOTALS`` with a ratings run, writing only the books that changed.

    The ``changes`` table lists those books with their ``action``. This is a no-op if the totals already
    reflect the run.
    """
    if snapshot.version and snapshot.properties["ingestion_run_id"] == run_id:
        return snapshot
    new_totals = (
        deduplicate_ratings(staging.run_rows(RATINGS, run_id))
        .groupBy("isbn10")
        .agg(*score_aggregates())
    )
    stored = BOOK_TOTALS.read(snapshot).select(
        "isbn10", struct("rating_count", "score_tenths").alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("rating_count").isNull(), "deleted")
        .when(col("stored") != struct("rating_count", "score_tenths"), "updated")
    )
    changes = (
        new_totals.join(stored, "isbn10", "full")
        .withColumn("action", action)
        .dropna(subset=["action"])
    )

    draft = snapshot.draft()
    BOOK_TOTALS.upsert(
        draft,
        draft.write("changes", changes.drop("stored")),
        col("action") == "deleted",
    )
    return draft.publish(ingestion_run_id=run_id)


def _to_quarantine_records(
    df: DataFrame, source_table: Column, id_column: str, reason: Column
) -> DataFrame:
    return df.select(source_table, id_column, reason).toDF(
        "source_table", "source_record_id", "reason_code"
    )
