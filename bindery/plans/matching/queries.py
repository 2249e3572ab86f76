"""Matching queries over the current runs in an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.matching.authors import resolve_authors
from bindery.plans.matching.titles import cluster_editions, fuzzy_match_titles
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS
from bindery.sources.scratch import new_scratch_folder
from bindery.sources.tables import EXPORT_YEAR, read_staging, union_all


def edition_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster ISBNs that share titles, so ambiguous titles can be reviewed as groups of editions."""
    return cluster_editions(read_staging(spark, sf_dir).current_rows(RATINGS))


def unmatched_title_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest ISBNs for catalogue rows whose unmatched title is within edit distance 2 of a rated title."""
    feeds = read_staging(spark, sf_dir).feed_rows()
    return fuzzy_match_titles(feeds[AMAZON_BOOKS], feeds[RATINGS])


def author_identity_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve author names across both catalogues, handling initials, misspellings and ``Last, First`` order.

    Returns one row per name (``author_key``) with its ``mentions``, the ``match_rule`` that matched it to another
    name, and the resolved person: ``person_key``, ``person_name`` and ``person_names`` (the number of variants).
    """
    feeds = read_staging(spark, sf_dir).feed_rows()
    catalogues = (
        feeds[feed].select("title_raw", "author_raw")
        for feed in (AMAZON_BOOKS, BX_BOOKS)
    )
    return resolve_authors(union_all(catalogues))
