"""Change detection and incremental updates for the loads and stored model in an exported folder.

Queries that persist tables write them under ``target``, or to scratch space if it is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.functions.scores import mean_score
from bindery.plans.changes import upserts
from bindery.plans.changes.diffs import diff_books, diff_ratings
from bindery.plans.normalize.tables import stored_language_code
from bindery.plans.resolve.queries import eligible_books
from bindery.plans.resolve.ratings import RATING_KEY, deduplicate_ratings
from bindery.schemas import RATING_ID, RATINGS
from bindery.sources.scratch import checkpoint, new_scratch_folder, write_table
from bindery.sources.snapshots import open_snapshot
from bindery.sources.tables import read_model, read_staging


def rating_run_changes(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ratings added, removed or changed between the previous load and the latest one."""
    staging = read_staging(spark, sf_dir)
    new, old = (
        deduplicate_ratings(staging.run_rows(RATINGS, run_id))
        for run_id in staging.recent_runs(RATINGS)
    )
    return write_table(diff_ratings(old, new), "rating_change", target)


def book_snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the books that a refresh would add, remove or change in the current model."""
    incoming = eligible_books(spark, sf_dir).withColumn(
        "language_code", stored_language_code()
    )
    return diff_books(read_model(spark, sf_dir)["book"], incoming)


def merge_ratings_into_core(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the latest load into the stored ratings, and return each rating with its merge action."""
    initial_snapshot = open_snapshot(
        spark, target or new_scratch_folder(spark, "merged_ratings")
    )
    merge_target = upserts.publish_merge_target(
        initial_snapshot, read_model(spark, sf_dir)
    )
    merged = upserts.merge_ratings(
        merge_target, read_staging(spark, sf_dir).current_rows(RATINGS)
    )
    ratings = upserts.MERGED_RATINGS.read(merged).join(
        merged.read("actions"), RATING_KEY, "left"
    )
    return ratings.fillna("untouched", ["action"]).select(
        "action",
        RATING_ID,
        "isbn10",
        "source_user_id",
        "score",
        "review_time",
        "helpful_yes",
        "helpful_total",
    )


def upsert_readers_stable_ids(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Insert the latest load's new users into the reader table, and return every user in the load with their id."""
    readers = read_model(spark, sf_dir)["reader"]
    users = checkpoint(
        upserts.get_incoming_users(
            deduplicate_ratings(read_staging(spark, sf_dir).current_rows(RATINGS))
        )
    )
    updated_readers = write_table(
        upserts.add_new_readers(readers, users), "reader", target
    )
    existing_ids = upserts.get_reader_ids_by_user(readers).withColumnRenamed(
        "reader_id", "known_reader_id"
    )
    return (
        users.join(existing_ids, "user_key", "left")
        .join(upserts.get_reader_ids_by_user(updated_readers), "user_key")
        .select(
            "source_user_id",
            col("known_reader_id").isNull().alias("is_new"),
            "known_reader_id",
            "reader_id",
        )
    )


def incremental_rating_stats(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Store per-book statistics for the previous load, apply the latest load, and report each book's change action."""
    staging = read_staging(spark, sf_dir)
    snapshot = open_snapshot(spark, target or new_scratch_folder(spark, "book_totals"))
    for run_id in reversed(staging.recent_runs(RATINGS)):
        snapshot = upserts.update_book_totals(snapshot, staging, run_id)
    actions = snapshot.read("changes").select("isbn10", "action")
    books = upserts.BOOK_TOTALS.read(snapshot).join(actions, "isbn10", "full")
    return books.fillna(
        {"action": "unchanged", "rating_count": 0, "score_tenths": 0}
    ).select(
        "isbn10",
        "action",
        "rating_count",
        (col("score_tenths").cast("decimal(18,0)") / 10)
        .cast("decimal(18,1)")
        .alias("score_sum"),
        mean_score().alias("average_score"),
    )
