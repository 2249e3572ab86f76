"""Streaming jobs that stage, validate and deduplicate ratings.

Jobs are returned as writers, so the caller chooses the trigger: ``run_available_now`` or a long-running one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from bindery.operators.rules import find_issues
from bindery.plans.resolve.ratings import RATING_KEY, with_user_key
from bindery.plans.validate.feed_rules import rating_rules, parse_ratings
from bindery.schemas import RATINGS, Feed
from bindery.sources.csv_feeds import fixed_splits, escape_glob_paths, read_delivery
from bindery.sources.csv_records import CsvDialect
from bindery.sources.keyed_tables import KeyedTable
from bindery.sources.scratch import transient_checkpoint
from bindery.sources.snapshots import DraftSnapshot
from bindery.streaming.sinks import (
    append_to_table,
    enable_rocksdb_state_store,
    update_snapshot,
)

ACCEPTED_TABLE = "accepted_rating"
QUARANTINE_TABLE = "rating_quarantine"
LATEST_RATINGS = KeyedTable(
    "latest_rating",
    "staging_rating_id bigint, isbn10 string, user_key string, source_user_id string, score decimal(2,1), "
    "review_time date, versions bigint",
    tuple(RATING_KEY),
)
_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def stage_files(
    spark: SparkSession,
    feed: Feed,
    landing_dir: str,
    root: str,
    files_per_batch: int,
    dialect: CsvDialect = CsvDialect(),
) -> DataStreamWriter:
    """Append records from new CSV files in ``landing_dir`` to the feed's staging table, published under ``root``.

    The stream is used only for file discovery. Each micro-batch of up to ``files_per_batch`` files is read like a
    batch delivery: in splits, using each file's own line terminator, and failing on malformed input.
    """

    def stage_batch(files_df: DataFrame, draft: DraftSnapshot) -> None:
        if paths := [row.path for row in files_df.collect()]:
            with fixed_splits(draft.spark):
                records_df = read_delivery(
                    draft.spark, feed, escape_glob_paths(paths), dialect
                )
                draft.append(feed.staging_table, records_df.drop("position"))

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return update_snapshot(
        reader.load(landing_dir, recursiveFileLookup=True).select("path"),
        root,
        stage_batch,
    )


def validate_ratings(staged_df: DataFrame, root: str) -> list[DataStreamWriter]:
    """Stream valid parsed ratings to the accepted table and validation issues to the quarantine table."""
    return [
        append_to_table(parse_ratings(staged_df), root, ACCEPTED_TABLE),
        append_to_table(
            find_issues(staged_df, rating_rules(), RATINGS.id_column),
            root,
            QUARANTINE_TABLE,
        ),
    ]


def upsert_latest_ratings(
    staged_df: DataFrame, run_ids: Sequence[int], root: str
) -> DataStreamWriter:
    """Upsert a stream of staged ratings into ``LATEST_RATINGS``, including only the given runs.

    The RocksDB state holds one small row per book and user. There is no watermark because rows may be years late.
    """

    def upsert_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        LATEST_RATINGS.upsert(draft, transient_checkpoint(batch_df))

    enable_rocksdb_state_store(staged_df.sparkSession)
    ratings_df = with_user_key(
        parse_ratings(staged_df.filter(col("ingestion_run_id").isin(*run_ids)))
    )
    # Structs compare field by field with nulls first, which matches the precedence order for ratings.
    latest_rating = F.max(
        struct("review_time", "staging_rating_id", "source_user_id", "score")
    )
    latest_df = ratings_df.groupBy(*RATING_KEY).agg(
        latest_rating.alias("newest"), count("*").alias("versions")
    )
    updates_df = latest_df.select(*RATING_KEY, "newest.*", "versions")
    return update_snapshot(updates_df, root, upsert_batch).outputMode("update")
