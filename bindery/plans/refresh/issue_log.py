"""Maintain the issue log across refreshes and derive row counts for the ingestion audit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from bindery.operators.rules import REJECT_RECORD
from bindery.plans.resolve.resolution import Resolution
from bindery.schemas import Feed
from bindery.session import run_concurrently
from bindery.sources.audit import utc_now
from bindery.sources.snapshots import DraftSnapshot
from bindery.sources.tables import FeedRows, RunIds, union_all

ISSUE_TABLE = "rejected_record"
COUNT_COLUMNS = ("rows_loaded", "rows_rejected")


def replace_issues(
    draft: DraftSnapshot, run_ids: RunIds, resolution: Resolution
) -> DataFrame:
    """Overwrite the logged issues of the given runs, even with an empty result, and return the written issues.

    The log is partitioned by run, so the issues of other runs are neither read nor rewritten.
    """
    created_at = lit(utc_now()).cast("timestamp_ntz")

    def overwrite_partition(feed: Feed) -> DataFrame:
        issues = resolution.issues(feed).withColumn("created_at", created_at)
        return draft.write_part(
            ISSUE_TABLE, f"{feed.source_name}-run-{run_ids[feed]}", issues
        )

    return union_all(
        run_concurrently(
            draft.spark, [partial(overwrite_partition, feed) for feed in run_ids]
        )
    )


def count_rows_per_run(
    feeds: FeedRows, run_ids: RunIds, issues: DataFrame
) -> DataFrame:
    """Return ``rows_loaded`` and ``rows_rejected`` for each given run. A row with several issues counts once."""
    loaded_counts = union_all(
        feeds[feed].agg(
            lit(run_id).cast("bigint").alias("ingestion_run_id"),
            count("*").alias("rows_loaded"),
        )
        for feed, run_id in run_ids.items()
    )
    rejected_counts = (
        issues.filter(
            col("ingestion_run_id").isin(*run_ids.values())
            & (col("disposition") == REJECT_RECORD)
        )
        .groupBy("ingestion_run_id")
        .agg(count_distinct("source_record_id").alias("rows_rejected"))
    )
    return (
        loaded_counts.dropna()
        .join(rejected_counts, "ingestion_run_id", "left")
        .fillna(0, ["rows_rejected"])
    )


def merge_audit_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge a refresh's row counts into the ingestion audit. The loader's ``rows_loaded`` is never overwritten."""
    joined = runs.alias("audit").join(
        counts.alias("counts"), "ingestion_run_id", "left"
    )
    audit_loaded, audit_rejected = (
        f"audit.{name}" if name in runs.columns else lit(None) for name in COUNT_COLUMNS
    )
    return joined.select(
        *(name for name in runs.columns if name not in COUNT_COLUMNS),
        coalesce(audit_loaded, "counts.rows_loaded").alias("rows_loaded"),
        coalesce("counts.rows_rejected", audit_rejected).alias("rows_rejected"),
    )
