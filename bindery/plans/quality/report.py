"""Data quality report for a published model. It only reads stored tables and does not raise on violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    when,
)

from bindery.operators.rules import REJECT_RECORD
from bindery.plans.quality.audit_trail import reconcile_load_counts
from bindery.plans.quality.integrity import count_domain_violations, count_orphans
from bindery.schemas import RATINGS
from bindery.sources.tables import Model, RunIds, Staging, union_all


def build_quality_report(
    staging: Staging, model: Model, issues: DataFrame, refreshed_run_ids: RunIds
) -> DataFrame:
    """Return all quality metrics as rows of ``section``, ``metric`` and ``metric_value``.

    Reconciliation uses the latest loaded ratings run, so it also reveals a load with a pending refresh. If the
    ingestion audit has row counts, the ``audited_loads`` section reports rows lost or duplicated since loading.
    """
    reconciliation = reconcile_ratings_run(
        staging, staging.current_runs()[RATINGS], model["rating"], issues
    )
    rejections = profile_rejections(issues, refreshed_run_ids)
    sections = {
        "orphans": count_orphans(model),
        "domain": count_domain_violations(model),
        "reconciliation": reconciliation.drop("ingestion_run_id").unpivot(
            [], None, "metric", "value"
        ),
        "rejections": rejections.selectExpr(
            "concat_ws('/', source_name, disposition, reason_code)", "affected_records"
        ),
        "coverage": measure_coverage(model).unpivot([], None, "metric", "value"),
    }
    if "rows_loaded" in staging.runs.columns:
        sections["audited_loads"] = _load_audit_metrics(
            staging, issues, refreshed_run_ids
        )
    return union_all(
        metrics.select(lit(section), "*").toDF("section", "metric", "metric_value")
        for section, metrics in sections.items()
    )


def reconcile_ratings_run(
    staging: Staging, run_id: int | None, ratings: DataFrame, issues: DataFrame
) -> DataFrame:
    """Reconcile a ratings run by subtracting its accepted and rejected row counts from its staged row count."""
    staged_ids = staging.run_rows(RATINGS, run_id).select(
        col(RATINGS.id_column).alias("id")
    )
    is_rejection = (col("source_table") == RATINGS.staging_table) & (
        col("disposition") == REJECT_RECORD
    )
    rejections = issues.filter(is_rejection & (col("ingestion_run_id") == lit(run_id)))
    rows_by_metric = {
        "staged_rows": staged_ids,
        "accepted_rows": ratings.select(
            col("source_staging_rating_id").alias("id")
        ).join(staged_ids, "id", "left_semi"),
        "rejected_rows": rejections.select("source_record_id").distinct(),
    }
    tagged_rows = union_all(
        df.select(lit(name).alias("entry")) for name, df in rows_by_metric.items()
    )
    return tagged_rows.agg(
        lit(run_id).cast("bigint").alias("ingestion_run_id"),
        *(count_if(col("entry") == name).alias(name) for name in rows_by_metric),
    ).withColumn(
        "unexplained_rows",
        col("staged_rows") - col("accepted_rows") - col("rejected_rows"),
    )


def profile_rejections(issues: DataFrame, run_ids: RunIds) -> DataFrame:
    """Count records by source, disposition and reason in the given runs, listing each source's rejections first.

    A record has each reason at most once, so the issue count equals the distinct record count.
    """
    run_id_col = col("ingestion_run_id")
    source_name = coalesce(
        *(
            when(run_id_col == lit(run_id), feed.source_name)
            for feed, run_id in run_ids.items()
        )
    )
    return (
        issues.filter(run_id_col.isin(*run_ids.values()))
        .groupBy(source_name.alias("source_name"), "disposition", "reason_code")
        .agg(count("*").alias("affected_records"))
        .orderBy(
            "source_name",
            col("disposition") != REJECT_RECORD,
            desc("affected_records"),
            "reason_code",
        )
    )


def measure_coverage(model: Model) -> DataFrame:
    """Return one row with the book count and the number missing each metadata field (null if there are no books)."""
    null_checks = {
        "publisher": col("publisher_id").isNull(),
        "description": col("description").isNull(),
        "year": col("published_year").isNull(),
        "language": col("language_code").isNull(),
    }
    books = model["book"].select(
        "book_id", *(is_null.alias(name) for name, is_null in null_checks.items())
    )
    for name in ("author", "genre"):
        linked_books = (
            model[f"book_{name}"]
            .select("book_id")
            .distinct()
            .withColumn(name, lit(False))
        )
        books = books.join(linked_books, "book_id", "left").fillna(True, [name])
    missing_counts = [
        F.sum(col(name).cast("bigint")).alias(f"books_without_{name}")
        for name in (*null_checks, "author", "genre")
    ]
    return books.agg(count("*").alias("total_books"), *missing_counts)


def _load_audit_metrics(
    staging: Staging, issues: DataFrame, run_ids: RunIds
) -> DataFrame:
    staged = union_all(
        df.selectExpr(
            f"'{feed.staging_table}' AS source_table",
            "ingestion_run_id",
            f"{feed.id_column} staging_id",
        )
        for feed, df in staging.feed_rows(run_ids).items()
    )
    is_selected_run = col("ingestion_run_id").isin(*run_ids.values())
    reconciliation = reconcile_load_counts(
        staging.runs.filter(is_selected_run), staged, issues.filter(is_selected_run)
    )
    metrics = reconciliation.unpivot(
        "source_name", ["missing_rows", "orphan_records"], "figure", "value"
    )
    return metrics.select(concat_ws("/", "source_name", "figure"), "value")
