"""Refresh queries over the staging tables of an export directory.

Each query publishes under ``target``, or in scratch space if it is not given.
"""

from __future__ import annotations

import warnings
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from bindery.functions.scores import mean_score, score_aggregates
from bindery.plans.drills import InjectedFailureError, fail_after_write
from bindery.plans.ingest.queries import unpack_feeds
from bindery.plans.quality.signatures import (
    compare_signatures,
    get_mismatched_metrics,
    compute_model_signatures,
)
from bindery.plans.refresh.archive import (
    archive_table_name,
    archive_runs,
    find_archivable_runs,
)
from bindery.plans.refresh.end_to_end import load_and_refresh
from bindery.plans.refresh.issue_log import (
    ISSUE_TABLE,
    merge_audit_counts,
    count_rows_per_run,
    replace_issues,
)
from bindery.plans.refresh.store import ModelStore, Publication
from bindery.plans.resolve.resolution import resolve_feeds
from bindery.schemas import FEEDS, MODEL_TABLE_SCHEMAS, RATINGS
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint, new_scratch_folder, write_table
from bindery.sources.snapshots import open_snapshot
from bindery.sources.tables import (
    EXPORT_YEAR,
    read_operations,
    read_staging,
    create_inline_table,
    union_all,
)


def refresh_core(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the model from the current runs and return row counts for its eight tables and the issue log."""
    store = ModelStore(spark, target or new_scratch_folder(spark, "warehouse"))
    snapshot = store.refresh(
        read_staging(spark, sf_dir), current_year=EXPORT_YEAR
    ).snapshot
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in (*MODEL_TABLE_SCHEMAS, ISSUE_TABLE)
    )


def files_to_core(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build a validated model from the packed CSV delivery and return a summary of each published book."""
    root = target or new_scratch_folder(spark, "warehouse")
    model = load_and_refresh(
        spark, unpack_feeds(spark, sf_dir), root, EXPORT_YEAR
    ).model
    books = model["book"].join(
        model["rating"].groupBy("book_id").agg(*score_aggregates()), "book_id"
    )
    for bridge_table, count_col in (
        ("book_author", "author_count"),
        ("book_genre", "genre_count"),
    ):
        books = books.join(
            model[bridge_table].groupBy("book_id").agg(count("*").alias(count_col)),
            "book_id",
            "left",
        )
    return books.fillna(0, ["author_count", "genre_count"]).select(
        "isbn10",
        "title",
        "published_year",
        "language_code",
        "metadata_source",
        "author_count",
        "genre_count",
        "rating_count",
        mean_score().alias("average_score"),
    )


def refresh_restart_after_failure(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run a recovery drill: publish the previous runs, inject a failure while refreshing the current ones, and retry.

    Returns the audit row of each attempt with the book and rating counts visible to readers after it.
    """
    root = target or new_scratch_folder(spark, "warehouse")
    staging = read_staging(spark, sf_dir)
    visible_counts = []
    for run_ids, listener in (
        (staging.previous_runs(), None),
        (None, fail_after_write("reader")),
        (None, None),
    ):
        store = ModelStore(spark, root)
        with suppress(InjectedFailureError):
            store.refresh(staging, run_ids, EXPORT_YEAR, listener)
        attempt_id = (
            store.transformation_runs().agg(F.max("transformation_run_id")).first()[0]
        )
        model = store.published().model
        visible_counts.append(
            (attempt_id, model["book"].count(), model["rating"].count())
        )
    counts_df = create_inline_table(
        spark,
        visible_counts,
        "transformation_run_id bigint, visible_books bigint, visible_ratings bigint",
    )
    audit = (
        ModelStore(spark, root).transformation_runs().drop("started_at", "finished_at")
    )
    return audit.join(counts_df, "transformation_run_id")


def refresh_repeatability(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh twice from the same runs and compare the signatures of the two published models.

    Mismatched metrics have ``matches`` set to false and are also listed in a ``RuntimeWarning``.
    """
    store = ModelStore(spark, target or new_scratch_folder(spark, "warehouse"))
    staging = read_staging(spark, sf_dir)

    def refresh() -> Publication:
        return store.refresh(staging, current_year=EXPORT_YEAR)

    def compute_signatures(published: Publication) -> DataFrame:
        return checkpoint(compute_model_signatures(published.model))

    # Published versions are immutable, so compute the first one's signatures on cores the second refresh leaves idle.
    first = refresh()
    signatures = run_concurrently(
        spark,
        [lambda: compute_signatures(first), lambda: compute_signatures(refresh())],
    )
    comparison = checkpoint(compare_signatures(*signatures))
    if mismatched := get_mismatched_metrics(comparison):
        warnings.warn(
            f"Two refreshes of the same runs differ in {', '.join(mismatched)}",
            RuntimeWarning,
            stacklevel=2,
        )
    return comparison


def replace_issue_log(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Log the issues of the previous runs, repeat with a newer ratings run, and return the log.

    The older ratings run's issues are retained. Catalogue issues are overwritten, since their titles may now match.
    """
    root = target or new_scratch_folder(spark, "issue_log")
    staging = read_staging(spark, sf_dir)
    previous_run_ids = staging.previous_runs()
    for run_ids in (
        previous_run_ids,
        {**previous_run_ids, RATINGS: staging.current_runs()[RATINGS]},
    ):
        draft = open_snapshot(spark, root).draft()
        replace_issues(
            draft, run_ids, resolve_feeds(staging.feed_rows(run_ids), EXPORT_YEAR)
        )
        draft.publish()
    issue_log = open_snapshot(spark, root).read(ISSUE_TABLE)
    return issue_log.select(
        "source_table",
        "source_record_id",
        "reason_code",
        "ingestion_run_id",
        "disposition",
    )


def rejected_row_counts(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ingestion audit with loaded and rejected row counts for the current runs, and return those runs."""
    staging = read_staging(spark, sf_dir)
    run_ids = staging.current_runs()
    resolution = resolve_feeds(staging.feed_rows(run_ids), EXPORT_YEAR)
    counts = count_rows_per_run(
        resolution.feeds, run_ids, union_all(map(resolution.issues, FEEDS))
    )
    audit = write_table(
        merge_audit_counts(staging.runs, counts), "ingestion_run", target
    )
    current_runs = audit.filter(col("ingestion_run_id").isin(*run_ids.values()))
    return current_runs.select(
        "ingestion_run_id", "source_name", "rows_loaded", "rows_rejected"
    )


def archive_old_runs(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the staged rows and issues of runs no longer in use, and return live and archived row counts per run.

    A ``target`` with no live tables is first initialized from the export. The operation is idempotent.
    """
    tables = {
        f"ops_{name}": read_operations(spark, sf_dir, name)
        for name in ("staged_record", "rejected_record")
    }
    snapshot = open_snapshot(spark, target or new_scratch_folder(spark, "site"))
    if not snapshot.version:
        draft = snapshot.draft()
        for name, df in tables.items():
            draft.write(name, df)
        snapshot = draft.publish()
    audits = (
        read_operations(spark, sf_dir, name)
        for name in ("ingestion_run", "transformation_run")
    )
    snapshot = archive_runs(snapshot, list(tables), find_archivable_runs(*audits))

    row_locations = union_all(
        snapshot.read(table, "ingestion_run_id bigint")
        .select(lit(name), "ingestion_run_id", lit(table == name))
        .toDF("table_name", "ingestion_run_id", "is_live")
        for name in tables
        for table in (name, archive_table_name(name))
    )
    return row_locations.groupBy("table_name", "ingestion_run_id").agg(
        count_if("is_live").alias("kept_rows"),
        count_if(~col("is_live")).alias("archived_rows"),
    )
