"""Graph queries over the ratings in an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.network import reader_graph
from bindery.sources.tables import read_model


def seed_hop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance in shared-reader hops from the most liked book to every other liked book."""
    return reader_graph.distances_from_seed(read_model(spark, sf_dir)["rating"])


def seed_random_walk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each book's proximity to the most liked book using a random walk with restart over likes."""
    return reader_graph.compute_personalized_pagerank(
        read_model(spark, sf_dir)["rating"]
    )


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-core of books and readers, where ratings are dense enough for co-occurrence analysis."""
    return reader_graph.compute_k_core(read_model(spark, sf_dir)["rating"])


def book_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities of books liked by the same readers, for use as browsing categories.

    Returns one row per liked book: its ``community_id`` (the id of the community's most liked book), the
    ``community_size`` in books, and its own ``liking_readers``.
    """
    return reader_graph.detect_book_communities(read_model(spark, sf_dir)["rating"])
