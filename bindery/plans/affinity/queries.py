"""Shared-reader analyses of the model in an exported folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.affinity import shared_readers
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import read_model


def cooccurrence_all_books(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write each book's top ten also-liked books to ``target`` (or scratch space), sorted for lookup by seed book."""
    also_liked = shared_readers.build_also_liked_lists(read_model(spark, sf_dir))
    return write_table(
        also_liked.sortWithinPartitions("seed_book_id", "place"), "also_liked", target
    )


def reader_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend up to ten unrated books per reader, from the also-liked lists of the books they liked."""
    model = read_model(spark, sf_dir)
    return shared_readers.recommend_from_lists(
        model["rating"], checkpoint(shared_readers.build_also_liked_lists(model))
    )


def author_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten other authors for each author, by shared reader count."""
    return shared_readers.find_also_liked_authors(read_model(spark, sf_dir))


def genre_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the audience overlap for each pair of canonical genres."""
    return shared_readers.compute_genre_overlaps(read_model(spark, sf_dir))


def similar_books_by_readers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return book pairs with audience Jaccard similarity of at least 0.2, a metric that does not favor bestsellers."""
    return shared_readers.find_similar_audiences(read_model(spark, sf_dir)["rating"])


def frequent_book_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four books liked by the same readers."""
    return shared_readers.find_book_bundles(read_model(spark, sf_dir)["rating"])
