"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from bindery.plans.normalize.tables import rating_table, reader_table
from bindery.plans.resolve.queries import (
    latest_ratings,
    resolve_current_runs,
    resolved_books,
)
from bindery.plans.serving import queries as serving
from bindery.plans.validate.queries import typed_ratings
from bindery.schemas import RATINGS
from bindery.session import session_settings
from bindery.sources.scratch import write_table
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [typed_ratings, resolved_books, serving.book_cooccurrence, serving.reader_profiles],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(query(spark, sample))
    )


def test_run_filter_is_pushed_down_to_scan(spark, sample):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert "EqualTo(ingestion_run_id," in get_physical_plan(
            latest_ratings(spark, sample)
        )


@pytest.mark.parametrize("query", [latest_ratings, serving.most_helpful_reviews])
def test_window_group_limit_is_applied_before_single_shuffle(spark, sample, query):
    after_shuffle, before_shuffle = get_physical_plan(query(spark, sample)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search("WindowGroupLimit.*Final", after_shuffle)


def test_rating_stats_prune_unused_columns(spark, sample):
    plan = get_physical_plan(serving.book_rating_stats(spark, sample))
    assert "ReadSchema: struct<book_id:bigint,score:decimal(2,1)>" in plan


def test_rating_table_attaches_ids_and_sorts_by_book_without_shuffle(spark, sample):
    accepted_ratings = resolve_current_runs(spark, sample).accepted_ratings()
    readers = write_table(reader_table(accepted_ratings), "reader")
    plan = get_physical_plan(rating_table(accepted_ratings, readers))
    assert "partitioning" not in plan and "Sort [book_id" in plan


def test_refresh_reads_issues_from_materialized_validation_results(spark, sample):
    files = resolve_current_runs(spark, sample).issues(RATINGS).inputFiles()
    assert files and not any(RATINGS.staging_table in file for file in files)
