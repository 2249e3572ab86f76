"""Command-line interface: ``python -m bindery COMMAND WAREHOUSE ...``. WAREHOUSE is a directory on any file system."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bindery.functions.isbn import register_isbn_function
from bindery.functions.scores import POSITIVE_SCORE_THRESHOLD
from bindery.operators.constraints import ConstraintError
from bindery.plans.ingest.loader import Delivery, StagingArea
from bindery.plans.quality.audit_trail import check_refresh_audit, check_staging
from bindery.plans.quality.report import build_quality_report
from bindery.plans.quality.signatures import (
    compare_signatures,
    get_mismatched_metrics,
    compute_model_signatures,
)
from bindery.plans.refresh.end_to_end import load_and_refresh
from bindery.plans.refresh.issue_log import ISSUE_TABLE
from bindery.plans.refresh.store import ModelStore, RunNotLoadedError
from bindery.plans.serving.also_liked import (
    DEFAULT_RECOMMENDATION_LIMIT,
    MINIMUM_SHARED_READERS,
    also_liked,
)
from bindery.plans.serving.views import VIEWS, register_views
from bindery.schemas import (
    AMAZON_BOOKS,
    BX_BOOKS,
    FEEDS,
    MODEL_TABLE_SCHEMAS,
    RATINGS,
    Feed,
)
from bindery.session import build_session
from bindery.sources.csv_feeds import MalformedDeliveryError
from bindery.sources.csv_records import CsvDialect
from bindery.sources.scratch import checkpoint
from bindery.sources.snapshots import NotPublishedError

_FEED_CLI_OPTIONS = {
    RATINGS: "ratings",
    AMAZON_BOOKS: "amazon-books",
    BX_BOOKS: "bx-books",
}
_MAX_REPORT_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(spark or build_session(), options) or 0
    except (
        MalformedDeliveryError,
        RunNotLoadedError,
        ConstraintError,
        NotPublishedError,
    ) as error:
        print(f"bindery: {error}", file=sys.stderr)
        return 1


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage CSV deliveries, each under a new audited run."""
    for feed, run_id in (
        StagingArea(spark, options.warehouse).load(_build_deliveries(options)).items()
    ):
        print(f"{feed.source_name}: loaded as run {run_id}")


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the model from staging and publish it."""
    staging = StagingArea(spark, options.warehouse).read()
    published = ModelStore(spark, options.warehouse).refresh(
        staging, _get_feed_options(options), options.year
    )
    print(f"published version {published.snapshot.version}")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the feeds, refresh the model and store the quality report."""
    published = load_and_refresh(
        spark, _build_deliveries(options), options.warehouse, options.year
    )
    print(f"published version {published.snapshot.version}")


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the published model's quality report and any audit trail constraint violations."""
    staging = StagingArea(spark, options.warehouse).read()
    store = ModelStore(spark, options.warehouse)
    published = store.published()
    _show_table(
        build_quality_report(
            staging, published.model, published.issues, published.run_ids
        ).orderBy("section", "metric")
    )
    refresh_checks_df = check_refresh_audit(
        staging.runs, store.transformation_runs(), published.issues
    )
    audit_checks_df = check_staging(staging).union(refresh_checks_df)
    for violation in audit_checks_df.filter("violation_count > 0").collect():
        print(
            f"audit trail: {violation.violation_count} violations of {violation.kind} {violation.constraint_name}"
        )


def compare(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare the signatures of two published versions; the exit status is 1 if they differ."""
    store = ModelStore(spark, options.warehouse)
    first_signatures, second_signatures = (
        compute_model_signatures(store.published(version).model)
        for version in options.versions
    )
    comparison_df = checkpoint(compare_signatures(first_signatures, second_signatures))
    _show_table(comparison_df.orderBy("metric"))
    return 1 if get_mismatched_metrics(comparison_df) else 0


def suggest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print recommendations based on what readers who liked a book also liked."""
    model = ModelStore(spark, options.warehouse).published().model
    _show_table(
        also_liked(
            model,
            options.isbn10,
            options.positive_score,
            options.min_readers,
            options.limit,
        ),
        options.limit,
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL against the model, its views, the issue log, and the audit and staging tables."""
    staging = StagingArea(spark, options.warehouse).read()
    store = ModelStore(spark, options.warehouse)
    published = store.published()
    register_views(published.model, [*MODEL_TABLE_SCHEMAS, *VIEWS])
    register_isbn_function(spark)
    operational_tables = {
        ISSUE_TABLE: published.issues,
        "ingestion_run": published.ingestion_audit(staging),
        "transformation_run": store.transformation_runs(),
        **{feed.staging_table: staging.table(feed) for feed in FEEDS},
    }
    for name, df in operational_tables.items():
        df.createOrReplaceTempView(name)
    _show_table(spark.sql(options.statement), options.limit)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bindery", description="From raw book feeds to an audited, served model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse", help="folder of the staging tables, audits and model"
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", load)
    refresh_parser = add_command("refresh", refresh)
    run_parser = add_command("run", run)
    for feed, option in _FEED_CLI_OPTIONS.items():
        refresh_parser.add_argument(
            f"--{option}-run",
            dest=feed.source_name,
            type=int,
            metavar="ID",
            help="default: the latest loaded run",
        )
        for subparser in (load_parser, run_parser):
            subparser.add_argument(
                f"--{option}",
                dest=feed.source_name,
                metavar="PATH",
                help="CSV file or folder",
            )
    for subparser in (load_parser, run_parser):
        subparser.add_argument(
            "--escape",
            default=CsvDialect.escape,
            help="what may precede a quote in a quoted field",
        )
    for subparser in (refresh_parser, run_parser):
        subparser.add_argument(
            "--year", type=int, help="the current year, which bounds publication years"
        )

    add_command("check", check)
    add_command("compare", compare).add_argument(
        "versions", type=int, nargs=2, metavar="VERSION"
    )

    suggest_parser = add_command("also-liked", suggest)
    suggest_parser.add_argument("isbn10")
    suggest_parser.add_argument(
        "--positive-score", type=Decimal, default=POSITIVE_SCORE_THRESHOLD
    )
    suggest_parser.add_argument(
        "--min-readers", type=int, default=MINIMUM_SHARED_READERS
    )
    suggest_parser.add_argument(
        "--limit", type=int, default=DEFAULT_RECOMMENDATION_LIMIT
    )

    sql_parser = add_command("sql", sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--limit", type=int, default=_MAX_REPORT_ROWS, help="rows to print"
    )
    return parser


def _get_feed_options(options: argparse.Namespace) -> dict:
    return {
        feed: value
        for feed in FEEDS
        if (value := getattr(options, feed.source_name)) is not None
    }


def _build_deliveries(options: argparse.Namespace) -> dict[Feed, Delivery]:
    return {
        feed: Delivery(path, CsvDialect(escape=options.escape))
        for feed, path in _get_feed_options(options).items()
    }


def _show_table(df: DataFrame, max_rows: int = _MAX_REPORT_ROWS) -> None:
    df.show(max_rows, truncate=False)
