"""Validation queries over the staging tables in an export directory.

Queries that write tables put them under ``target``, or in scratch space if it is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bindery.functions.isbn import is_valid_isbn10, normalize_identifier
from bindery.operators.rules import Rules, find_issues
from bindery.plans.resolve.catalogues import join_title_map, build_title_map
from bindery.plans.validate.feed_rules import (
    amazon_book_rules,
    bx_book_rules,
    rating_rules,
    parse_ratings,
)
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS, Feed
from bindery.sources.scratch import write_table
from bindery.sources.tables import EXPORT_YEAR, read_staging, union_all


def isbn10_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each staged identifier is a valid ISBN-10, and normalize the valid ones."""
    staging = read_staging(spark, sf_dir)
    identifiers = union_all(
        staging.table(feed).select(
            lit(feed.staging_table).alias("source_table"),
            col(feed.id_column).alias("source_record_id"),
            "identifier_raw",
        )
        for feed in (RATINGS, BX_BOOKS)
    )
    return (
        identifiers.withColumn("is_valid", is_valid_isbn10("identifier_raw"))
        .withColumn(
            "isbn10", when(col("is_valid"), normalize_identifier("identifier_raw"))
        )
        .drop("identifier_raw")
    )


def rating_issues(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every row-level rule violation in the staged ratings across all runs."""
    return _quarantine(
        read_staging(spark, sf_dir).table(RATINGS), RATINGS, rating_rules(), target
    )


def bx_book_issues(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid identifiers and years across all runs of the BX catalogue."""
    return _quarantine(
        read_staging(spark, sf_dir).table(BX_BOOKS),
        BX_BOOKS,
        bx_book_rules(EXPORT_YEAR),
        target,
    )


def amazon_book_issues(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid years, and titles that do not map to exactly one ISBN, in the current Amazon catalogue."""
    feeds = read_staging(spark, sf_dir).feed_rows()
    linked_amazon_books = join_title_map(
        feeds[AMAZON_BOOKS], build_title_map(feeds[RATINGS])
    )
    return _quarantine(
        linked_amazon_books, AMAZON_BOOKS, amazon_book_rules(EXPORT_YEAR), target
    )


def typed_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged ratings from all runs that pass row-level validation, with typed columns."""
    return parse_ratings(read_staging(spark, sf_dir).table(RATINGS))


def _quarantine(
    rows: DataFrame, feed: Feed, rules: Rules, target: str | None
) -> DataFrame:
    issues = find_issues(rows, rules, feed.id_column).withColumn(
        "source_table", lit(feed.staging_table)
    )
    quarantined = write_table(issues, f"{feed.staging_table}_quarantine", target)
    return quarantined.select(
        "source_record_id", "reason_code", "ingestion_run_id", "disposition"
    )
