"""Profiling queries for the staging tables and ratings in an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.profiling import catalogues, distributions, loads
from bindery.plans.resolve.queries import (
    best_amazon_records,
    best_bx_records,
    resolve_current_runs,
)
from bindery.schemas import RATINGS
from bindery.sources.scratch import write_table
from bindery.sources.tables import read_model, read_staging


def staging_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every raw column of every staged run."""
    return loads.profile_columns(read_staging(spark, sf_dir))


def repeated_load_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs that fully or partially duplicate an earlier run."""
    return loads.find_duplicate_loads(read_staging(spark, sf_dir))


def rejection_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the violation rate of each rating rule across loads."""
    return loads.measure_drift(read_staging(spark, sf_dir))


def recoverable_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the invalid identifiers that a simple repair turns into an ISBN-10."""
    return loads.suggest_isbn_repairs(read_staging(spark, sf_dir))


def reconcile_catalogues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the outcome of every row in the current catalogues, including rows dropped without a logged issue."""
    return catalogues.classify_row_outcomes(resolve_current_runs(spark, sf_dir))


def metadata_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the book metadata fields that have conflicting values in the current catalogues."""
    return catalogues.find_conflicts(
        best_amazon_records(spark, sf_dir), best_bx_records(spark, sf_dir)
    )


def approx_genre_readers(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct readers per genre and year from sketches written to ``target`` (or scratch space)."""
    sketches = distributions.build_reader_sketches(read_model(spark, sf_dir))
    return distributions.estimate_distinct_readers(
        write_table(sketches, "genre_reader_sketch", target)
    )


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate activity quantiles per book, reader and rating, for choosing thresholds and detecting skew."""
    return distributions.compute_activity_quantiles(read_model(spark, sf_dir)["rating"])


def approx_hot_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent identifiers (hot keys) in the staged ratings, with estimated row counts."""
    return distributions.find_hot_identifiers(
        read_staging(spark, sf_dir).table(RATINGS)
    )
