"""Profile staged ingestion runs to detect bad or duplicate loads before they reach a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    length,
    lit,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
    xxhash64,
)

from bindery.functions.isbn import repair_isbn10
from bindery.plans.validate.feed_rules import identifier_rules, rating_rules
from bindery.plans.validate.reasons import INVALID_ISBN10
from bindery.schemas import BX_BOOKS, FEEDS, RATINGS, Feed
from bindery.sources.tables import Staging, union_all

_RUN_KEY = ["source_table", "ingestion_run_id"]


def profile_columns(staging: Staging) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and the maximum length per run and raw column."""
    unpivoted = union_all(
        _read_staged_rows(staging, feed).unpivot(
            _RUN_KEY, list(feed.raw_columns), "column_name", "value"
        )
        for feed in FEEDS
    )
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        unpivoted.groupBy(*_RUN_KEY, "column_name", "value")
        .count()
        .groupBy(*_RUN_KEY, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_duplicate_loads(staging: Staging) -> DataFrame:
    """For each run, count the rows seen in earlier runs and find the first earlier run with identical contents.

    Rows are hashed with SHA-256 before the shuffle. Runs are compared by an order-independent 128-bit fingerprint
    of their row hashes and occurrence counts, so the cost is not quadratic in the number of runs.
    """
    row_hashes = union_all(
        _read_staged_rows(staging, feed).select(
            *_RUN_KEY, _row_hash(feed).alias("digest")
        )
        for feed in FEEDS
    )
    run_id = col("ingestion_run_id")
    hash_counts = row_hashes.groupBy(*_RUN_KEY, "digest").count()
    run_stats = (
        hash_counts.withColumn(
            "first_run",
            F.min(run_id).over(Window.partitionBy("source_table", "digest")),
        )
        .groupBy(*_RUN_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(when(col("first_run") < run_id, col("count")).otherwise(0)).alias(
                "rows_seen_before"
            ),
            array(
                bit_xor(xxhash64("digest", "count")),
                bit_xor(xxhash64("count", "digest")),
            ).alias("print"),
        )
    )
    first_identical_run = F.min(run_id).over(
        Window.partitionBy("source_table", "row_count", "distinct_rows", "print")
    )
    return run_stats.withColumn(
        "same_as_run", when(first_identical_run < run_id, first_identical_run)
    ).drop("print")


def measure_drift(staging: Staging) -> DataFrame:
    """Compute the violation rate of each row-level rating rule per completed load, with the previous load's rate."""
    violation_counts = [
        count_if(is_violated).alias(reason.code)
        for reason, is_violated in rating_rules().items()
    ]
    run_stats = (
        staging.table(RATINGS)
        .groupBy("ingestion_run_id")
        .agg(count("*").alias("staged_rows"), *violation_counts)
    )
    history_window = Window.partitionBy("reason_code").orderBy("ingestion_run_id")
    return (
        run_stats.join(staging.loaded_runs(RATINGS), "ingestion_run_id", "left_semi")
        .unpivot(
            ["ingestion_run_id", "staged_rows"], None, "reason_code", "affected_records"
        )
        .select("ingestion_run_id", "reason_code", "staged_rows", "affected_records")
        .withColumn("issue_share", col("affected_records") / col("staged_rows"))
        .withColumn("previous_share", lag("issue_share").over(history_window))
    )


def suggest_isbn_repairs(staging: Staging) -> DataFrame:
    """List each identifier quarantined as an invalid ISBN-10, with its suggested repair and affected row count."""
    identifiers = union_all(
        staging.table(feed).select("identifier_raw") for feed in (RATINGS, BX_BOOKS)
    )
    return (
        identifiers.filter(identifier_rules()[INVALID_ISBN10])
        .groupBy("identifier_raw")
        .agg(count("*").alias("staged_rows"))
        .select(
            "identifier_raw",
            inline(array(repair_isbn10("identifier_raw"))),
            "staged_rows",
        )
    )


def _read_staged_rows(staging: Staging, feed: Feed) -> DataFrame:
    return staging.table(feed).withColumn("source_table", lit(feed.staging_table))


def _row_hash(feed: Feed) -> Column:
    """Hash the raw columns, length-prefixing each field so that field boundaries and nulls are unambiguous."""
    fields = [
        concat_ws(":", coalesce(octet_length(name), lit(-1)), name)
        for name in feed.raw_columns
    ]
    return unhex(sha2(concat_ws(",", *fields), 256))
