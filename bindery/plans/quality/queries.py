"""Data quality queries for an export directory, run on its copy of the model or on a refresh of its staging tables.

Queries that persist tables write them under ``target``, or to scratch space if it is not given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.operators.constraints import ConstraintError, count_violations, enforce
from bindery.plans.normalize.tables import rating_table, reader_table
from bindery.plans.quality.audit_trail import (
    reconcile_load_counts,
    check_refresh_audit,
    check_staging,
)
from bindery.plans.quality.integrity import (
    content_constraints,
    count_domain_violations,
    count_orphans,
    write_validated_ratings,
)
from bindery.plans.quality.report import (
    measure_coverage,
    profile_rejections,
    build_quality_report,
    reconcile_ratings_run,
)
from bindery.plans.quality.signatures import compute_model_signatures
from bindery.plans.refresh.store import ModelStore, resolve_run_ids
from bindery.plans.resolve.resolution import resolve_feeds
from bindery.schemas import FEEDS, RATINGS
from bindery.sources.scratch import checkpoint, new_scratch_folder, write_table
from bindery.sources.snapshots import open_snapshot
from bindery.sources.tables import (
    EXPORT_YEAR,
    read_model,
    read_operations,
    read_staging,
    union_all,
)

_log = logging.getLogger(__name__)


def orphan_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ratings and link rows that reference a missing book, reader, author or genre."""
    return count_orphans(read_model(spark, sf_dir))


def domain_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid ISBNs, titles, scores and votes, and duplicate (book, reader) pairs."""
    return count_domain_violations(read_model(spark, sf_dir))


def metadata_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the books without a publisher, description, year, language, author or genre."""
    return measure_coverage(read_model(spark, sf_dir))


def snapshot_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the model's row counts and checksums for comparison with another copy or refresh."""
    return compute_model_signatures(read_model(spark, sf_dir))


def constraint_violations(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each model constraint. A model with any violation should not be published.

    Violations log a warning or, if ``strict`` is set, raise ``ConstraintError`` as they do in a refresh.
    """
    return _report_violations(
        count_violations(read_model(spark, sf_dir).table, content_constraints()),
        sf_dir,
        strict,
    )


def audit_trail_violations(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Count the violations of each constraint on a site's issue log and transformation audit.

    Any violation blocks publishing. Violations log a warning or, if ``strict`` is set, raise ``ConstraintError``.
    """
    table_names = ("ingestion_run", "transformation_run", "rejected_record")
    tables = (read_operations(spark, sf_dir, name) for name in table_names)
    return _report_violations(check_refresh_audit(*tables), sf_dir, strict)


def reconcile_audited_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile a site's completed loads with staging and the issue log to find rows later lost or duplicated."""
    tables = (
        read_operations(spark, sf_dir, name)
        for name in ("ingestion_run", "staged_record", "rejected_record")
    )
    return reconcile_load_counts(*tables)


def staging_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the violations of each constraint on the ingestion audit and the staging tables."""
    return check_staging(read_staging(spark, sf_dir))


def guarded_rating_write(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the ratings with constraints enforced, and return each row's write status and rejection reasons."""
    model = read_model(spark, sf_dir)
    draft = open_snapshot(
        spark, target or new_scratch_folder(spark, "guarded_ratings")
    ).draft()
    write_validated_ratings(model["rating"], model, draft)
    snapshot = draft.publish()
    outcomes = snapshot.read("rating").unionByName(
        snapshot.read("refused_rating"), allowMissingColumns=True
    )
    return outcomes.select(
        "source_staging_rating_id", col("reasons").isNull().alias("written"), "reasons"
    )


def reconcile_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the current run's staged ratings with the rows written to the rating table or rejected."""
    staging = read_staging(spark, sf_dir)
    run_ids = resolve_run_ids(staging, {})
    resolution = resolve_feeds(staging.feed_rows(run_ids), EXPORT_YEAR)
    accepted = resolution.accepted_ratings()
    ratings = write_table(
        rating_table(accepted, checkpoint(reader_table(accepted))), "rating"
    )
    return reconcile_ratings_run(
        staging, run_ids[RATINGS], ratings, resolution.issues(RATINGS)
    )


def rejection_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that a refresh of the current runs rejects or repairs, by source and reason."""
    staging = read_staging(spark, sf_dir)
    run_ids = staging.current_runs()
    resolution = resolve_feeds(staging.feed_rows(run_ids), EXPORT_YEAR)
    return profile_rejections(union_all(map(resolution.issues, FEEDS)), run_ids)


def post_refresh_checks(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the model built from the current runs and return its full quality report."""
    staging = read_staging(spark, sf_dir)
    published = ModelStore(
        spark, target or new_scratch_folder(spark, "warehouse")
    ).refresh(staging, current_year=EXPORT_YEAR)
    return build_quality_report(
        staging, published.model, published.issues, published.run_ids
    )


def _report_violations(
    violation_counts: DataFrame, export_dir: str, strict: bool
) -> DataFrame:
    counts = checkpoint(violation_counts)
    try:
        enforce(counts)
    except ConstraintError as error:
        if strict:
            raise
        _log.warning("The tables in %s are unfit to publish: %s", export_dir, error)
    return counts
