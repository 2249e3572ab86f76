"""Data quality checks for the staging tables, the ingestion and transformation audits, and the issue log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
)

from bindery.functions.text import match_key, is_full_match
from bindery.operators.constraints import (
    Check,
    ForeignKey,
    Unique,
    count_violations,
    max_length,
    not_null,
    one_of,
    primary_key,
)
from bindery.operators.rules import NULL_FIELD, REJECT_RECORD
from bindery.schemas import FEEDS, MAX_CODE_LENGTH, MAX_ERROR_LENGTH, SHA256_PATTERN
from bindery.sources.tables import Staging

_RUN_ID = "ingestion_run_id"


def check_staging(staging: Staging) -> DataFrame:
    """Count constraint violations in the ingestion audit and the staging tables.

    Each staged row must reference an ingestion run of its own feed.
    """
    constraints = [
        *primary_key("ingestion_run", _RUN_ID),
        *not_null(
            "ingestion_run", "source_name", "source_file", "started_at", "status"
        ),
        one_of("ingestion_run", "status", ("loading", "loaded", "failed")),
        Check(
            "ingestion_run.source_sha256",
            "ingestion_run",
            is_full_match("source_sha256", SHA256_PATTERN),
        ),
        max_length("ingestion_run", "error_message", MAX_ERROR_LENGTH),
    ]
    tables = {"ingestion_run": staging.runs}
    for feed in FEEDS:
        table = feed.staging_table
        tables[table] = staging.table(feed)
        tables[feed.source_name] = staging.runs.filter(
            col("source_name") == feed.source_name
        )
        constraints += primary_key(table, feed.id_column) + not_null(table, _RUN_ID)
        constraints.append(
            ForeignKey(f"{table}.{_RUN_ID}", table, _RUN_ID, feed.source_name)
        )
    return count_violations(tables.__getitem__, constraints)


def check_refresh_audit(
    ingestion_runs: DataFrame, refresh_runs: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count constraint violations in the transformation audit and the issue log, given the ingestion audit.

    The ``run_source`` kind counts refreshes whose input run exists but is not a completed load of the expected feed.
    """
    audit_table = "transformation_run"
    log_table = "rejected_record"
    run_columns = [feed.run_column for feed in FEEDS]
    count_columns = ["books_loaded", "ratings_loaded"]
    constraints = [
        *not_null(
            log_table,
            _RUN_ID,
            "source_table",
            "source_record_id",
            "reason_code",
            "disposition",
            "created_at",
        ),
        Unique(
            f"{log_table}.rule",
            log_table,
            [
                _RUN_ID,
                "source_record_id",
                match_key("source_table"),
                match_key("reason_code"),
            ],
        ),
        one_of(log_table, "disposition", (REJECT_RECORD, NULL_FIELD)),
        *(
            max_length(log_table, column, MAX_CODE_LENGTH)
            for column in ("source_table", "reason_code")
        ),
        max_length(log_table, "reason_detail", MAX_ERROR_LENGTH),
        ForeignKey(f"{log_table}.{_RUN_ID}", log_table, _RUN_ID, "ingestion_run"),
        *not_null(audit_table, *run_columns, "started_at", "status", *count_columns),
        Unique(f"{audit_table}.{audit_table}_id", audit_table, [f"{audit_table}_id"]),
        one_of(audit_table, "status", ("running", "succeeded", "failed")),
        max_length(audit_table, "error_message", MAX_ERROR_LENGTH),
        *(
            Check(f"{audit_table}.{column}", audit_table, f"{column} >= 0")
            for column in count_columns
        ),
    ]
    if f"{log_table}_id" in issues.columns:
        constraints.append(
            Unique(f"{log_table}.{log_table}_id", log_table, [f"{log_table}_id"])
        )

    loaded_sources = collect_set(when(col("status") == "loaded", col("source_name")))
    sources_by_run = ingestion_runs.groupBy(_RUN_ID).agg(loaded_sources)
    for feed, column in zip(FEEDS, run_columns):
        refresh_runs = refresh_runs.join(
            sources_by_run.toDF(column, f"{column}_sources"), column, "left"
        )
        constraints += [
            Check(
                f"{audit_table}.{column}",
                audit_table,
                f"{column} IS NULL OR {column}_sources IS NOT NULL",
                "foreign_key",
            ),
            Check(
                f"{audit_table}.{column}",
                audit_table,
                array_contains(f"{column}_sources", feed.source_name),
                "run_source",
            ),
        ]
    return count_violations(
        {
            "ingestion_run": ingestion_runs,
            audit_table: refresh_runs,
            log_table: issues,
        }.__getitem__,
        constraints,
    )


def reconcile_load_counts(
    ingestion_runs: DataFrame, staged: DataFrame, issues: DataFrame
) -> DataFrame:
    """Reconcile the audited counts of each completed feed load with the current staging tables and issue log.

    ``staged`` has a ``source_table``, ``ingestion_run_id`` and ``staging_id`` for each row. ``missing_rows`` counts
    loaded rows that are no longer staged (negative for extra rows), and ``orphan_records`` counts records with issues
    but no staged row. A run is ``balanced`` if both are zero and the logged and audited rejection counts match.
    """
    run_key = [_RUN_ID, "source_table"]
    source_table = coalesce(
        *(
            when(col("source_name") == feed.source_name, feed.staging_table)
            for feed in FEEDS
        )
    )
    audited_counts = (
        ingestion_runs.filter((col("status") == "loaded") & source_table.isNotNull())
        .groupBy(_RUN_ID, "source_name", source_table.alias("source_table"))
        .agg(
            F.max("rows_loaded").alias("rows_loaded"),
            F.max("rows_rejected").alias("rows_rejected"),
        )
    )
    logged_issues = issues.dropna(subset=["source_record_id"]).select(
        *run_key,
        col("source_record_id").alias("staging_id"),
        lit(0),
        col("disposition") == REJECT_RECORD,
    )
    actual_counts = (
        staged.select(
            *run_key, "staging_id", lit(1).alias("rows"), lit(False).alias("rejected")
        )
        .union(logged_issues)
        .groupBy(*run_key, "staging_id")
        .agg(F.sum("rows").alias("rows"), bool_or("rejected").alias("rejected"))
        .groupBy(*run_key)
        .agg(
            F.sum("rows").alias("staged_rows"),
            count_if("rejected").alias("logged_rejected"),
            count_if(col("rows") == 0).alias("orphan_records"),
        )
    )
    comparison = audited_counts.join(actual_counts, run_key, "left").fillna(
        0, ["staged_rows", "logged_rejected", "orphan_records"]
    )
    missing_count = col("rows_loaded") - col("staged_rows")
    is_balanced = (
        (missing_count == 0)
        & (col("orphan_records") == 0)
        & (col("rows_rejected") == col("logged_rejected"))
    )
    return comparison.select(
        *(
            _RUN_ID,
            "source_name",
            "rows_loaded",
            "staged_rows",
            missing_count.alias("missing_rows"),
        ),
        *(
            "rows_rejected",
            "logged_rejected",
            "orphan_records",
            is_balanced.eqNullSafe(True).alias("balanced"),
        ),
    )
