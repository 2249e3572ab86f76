"""Queries that load the delivery packed in an exported folder's ``feed_record`` table and select current runs.

Output tables are written under ``target``, or to scratch space by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from bindery.plans.drills import InjectedFailureError, fail_after_write
from bindery.plans.ingest.loader import Delivery, StagingArea
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, FEEDS, RATINGS, Feed
from bindery.session import run_concurrently
from bindery.sources.csv_feeds import unpack_delivery
from bindery.sources.scratch import new_scratch_folder
from bindery.sources.tables import (
    read_feed_records,
    read_staging,
    create_inline_table,
    union_all,
)


def unpack_feeds(
    spark: SparkSession, sf_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, Delivery]:
    """Write the packed records back to CSV files, one folder per feed."""
    records = read_feed_records(spark, sf_dir)
    folders = {feed: new_scratch_folder(spark, feed.source_name) for feed in feeds}
    records_by_feed = {
        feed: records.filter(col("source_name") == feed.source_name) for feed in feeds
    }
    run_concurrently(
        spark,
        [
            partial(unpack_delivery, records_by_feed[feed], folders[feed])
            for feed in feeds
        ],
    )
    return {feed: Delivery(folder) for feed, folder in folders.items()}


def load_ratings_csv(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the ratings files as text in file order, and return the staged rows."""
    return _load_feed(spark, sf_dir, RATINGS, target)


def load_amazon_books_csv(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the title-keyed catalogue files as text in file order, and return the staged rows."""
    return _load_feed(spark, sf_dir, AMAZON_BOOKS, target)


def load_bx_books_csv(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the ISBN-keyed catalogue files as text in file order, and return the staged rows."""
    return _load_feed(spark, sf_dir, BX_BOOKS, target)


def load_all_feeds(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Load all feeds twice and join the audit log to per-run staging statistics, showing reloads are append-only."""
    staging_area = StagingArea(spark, target or new_scratch_folder(spark, "warehouse"))
    deliveries = unpack_feeds(spark, sf_dir)
    staging_area.load(deliveries)
    staging_area.load(deliveries)

    staging = staging_area.read()
    ids = union_all(
        staging.table(feed).select("ingestion_run_id", col(feed.id_column).alias("id"))
        for feed in FEEDS
    )
    run_stats = ids.groupBy("ingestion_run_id").agg(
        count("*").alias("staged_rows"),
        F.min("id").alias("first_staging_id"),
        F.max("id").alias("last_staging_id"),
    )
    audit_log = staging.runs.select(
        "ingestion_run_id", "source_name", "status", "rows_loaded", "rows_rejected"
    )
    return audit_log.join(run_stats, "ingestion_run_id", "left").fillna(
        0, ["staged_rows"]
    )


def load_restart_after_stop(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run a recovery drill: load, fail a second load before its run closes, then retry.

    Reports the staging state after each step. Rows written by the failed load never become current.
    """
    root = target or new_scratch_folder(spark, "warehouse")
    deliveries = unpack_feeds(spark, sf_dir, [RATINGS])
    listeners = {
        "first_load": None,
        "stopped": fail_after_write(RATINGS.staging_table),
        "restarted": None,
    }
    results = []
    for step, listener in listeners.items():
        with suppress(InjectedFailureError):
            StagingArea(spark, root).load(deliveries, listener)
        staging = StagingArea(spark, root).read()
        is_loaded = col("status") == "loaded"
        run_id, *run_counts = staging.runs.agg(
            F.max(when(is_loaded, col("ingestion_run_id"))),
            count_if(is_loaded),
            count_if(~is_loaded),
        ).first()
        row_counts = (
            staging.run_rows(RATINGS, run_id)
            .agg(count("*"), count_distinct("identifier_raw"))
            .first()
        )
        results.append((step, run_id, *run_counts, *row_counts))
    return create_inline_table(
        spark,
        results,
        "moment string, current_run_id bigint, loaded_runs bigint, unfinished_runs bigint, "
        "current_rows bigint, current_identifiers bigint",
    )


def current_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed's latest loaded run, its current and other row counts, and whether a refresh can start."""
    staging = read_staging(spark, sf_dir)
    run_ids = staging.current_runs()

    def summarize_feed(feed: Feed) -> DataFrame:
        run_id = lit(run_ids[feed]).cast("bigint")
        is_current = col("ingestion_run_id").eqNullSafe(run_id)
        counts = staging.table(feed).agg(
            count_if(is_current).alias("current_rows"),
            count_if(~is_current).alias("other_rows"),
        )
        return counts.select(
            lit(feed.source_name).alias("source_name"),
            run_id.alias("ingestion_run_id"),
            "*",
        )

    return union_all(map(summarize_feed, FEEDS)).withColumn(
        "ready", lit(None not in run_ids.values())
    )


def _load_feed(
    spark: SparkSession, sf_dir: str, feed: Feed, target: str | None
) -> DataFrame:
    staging_area = StagingArea(spark, target or new_scratch_folder(spark, "warehouse"))
    run_ids = staging_area.load(unpack_feeds(spark, sf_dir, [feed]))
    staged = staging_area.read().run_rows(feed, run_ids[feed])
    return staged.select("source_file", "record_no", feed.id_column, *feed.raw_columns)
