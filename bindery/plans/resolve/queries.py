"""Queries for the individual resolution steps, over the current runs of an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from bindery.operators.rules import REJECT_RECORD
from bindery.plans.resolve.catalogues import (
    deduplicate_amazon_records,
    deduplicate_bx_records,
    join_title_map,
    build_title_map,
)
from bindery.plans.resolve.ratings import (
    select_most_frequent_titles,
    get_superseded_ratings,
    deduplicate_ratings,
)
from bindery.plans.resolve.resolution import (
    Resolution,
    filter_eligible_books,
    resolve_books,
    resolve_feeds,
    title_rules,
)
from bindery.plans.validate.reasons import DUPLICATE_RATING
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS
from bindery.sources.tables import EXPORT_YEAR, read_staging


def resolve_current_runs(spark: SparkSession, sf_dir: str) -> Resolution:
    """Resolve the latest loaded run of each feed."""
    return resolve_feeds(read_staging(spark, sf_dir).feed_rows(), EXPORT_YEAR)


def title_identifier_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rated title with its minimum ISBN and distinct ISBN count."""
    return build_title_map(read_staging(spark, sf_dir).current_rows(RATINGS)).drop(
        "title_match"
    )


def latest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid rating per book and user."""
    return deduplicate_ratings(read_staging(spark, sf_dir).current_rows(RATINGS)).drop(
        "ingestion_run_id", "user_key"
    )


def duplicate_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each superseded rating with its rank within its (book, user) group and the ID of the retained record."""
    return get_superseded_ratings(
        read_staging(spark, sf_dir).current_rows(RATINGS)
    ).select(
        col("staging_rating_id").alias("source_record_id"),
        lit(DUPLICATE_RATING.code).alias("reason_code"),
        lit(DUPLICATE_RATING.disposition).alias("disposition"),
        "duplicate_rank",
        "kept_record_id",
    )


def modal_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent title among each book's deduplicated ratings, with its count."""
    return select_most_frequent_titles(
        latest_ratings(spark, sf_dir).filter(col("title").isNotNull())
    )


def best_bx_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most complete record per ISBN in the ISBN-keyed catalogue."""
    return deduplicate_bx_records(
        read_staging(spark, sf_dir).current_rows(BX_BOOKS), EXPORT_YEAR
    )


def best_amazon_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most complete record per ISBN among the title-keyed catalogue's rows with an unambiguous title."""
    feeds = read_staging(spark, sf_dir).feed_rows()
    return deduplicate_amazon_records(
        join_title_map(feeds[AMAZON_BOOKS], build_title_map(feeds[RATINGS])),
        EXPORT_YEAR,
    )


def resolved_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per rated ISBN, merged from the three feeds by field precedence."""
    return resolve_books(read_staging(spark, sf_dir).feed_rows(), EXPORT_YEAR)


def eligible_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the resolved books that have a valid title. Author and genre lists are not yet split."""
    return filter_eligible_books(resolved_books(spark, sf_dir))


def unusable_title_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated ratings that are rejected because their book's title is missing or too long."""
    reason_code = coalesce(
        *(
            when(is_violated, reason.code)
            for reason, is_violated in title_rules().items()
        )
    )
    rejected_ratings = resolve_current_runs(spark, sf_dir).ratings_of_ineligible_books()
    return rejected_ratings.select(
        col("staging_rating_id").alias("source_record_id"),
        "isbn10",
        reason_code.alias("reason_code"),
        lit(REJECT_RECORD).alias("disposition"),
    )
