"""Build individual model tables from the current runs in an export directory.

Each ``build`` query writes its table, plus the entity table it references, under ``target`` (scratch space by
default). It returns the stored rows with their business keys alongside the surrogate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.functions.isbn import book_id_to_isbn10
from bindery.operators.joins import lookup_join
from bindery.plans.normalize import tables
from bindery.plans.normalize.names import (
    extract_author_mentions,
    extract_genre_mentions,
)
from bindery.plans.resolve.queries import eligible_books, resolve_current_runs
from bindery.sources.scratch import checkpoint, write_table


def author_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each eligible book's authors as spelled in its own record, before variants are merged."""
    mentions = extract_author_mentions(eligible_books(spark, sf_dir))
    return mentions.select(
        "isbn10", col("name").alias("author_name"), col("label").alias("author_key")
    )


def genre_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each eligible book's genre labels as spelled in its own record, before variants are merged."""
    return extract_genre_mentions(eligible_books(spark, sf_dir)).select(
        "isbn10", col("name").alias("genre_name")
    )


def build_publishers(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the publisher table with a book count per publisher."""
    return write_table(
        tables.publisher_table(eligible_books(spark, sf_dir)), "publisher", target
    )


def build_authors(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the author table with a book count per author."""
    return write_table(
        tables.author_table(eligible_books(spark, sf_dir)), "author", target
    )


def build_genres(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the genre table, mapping each label to its canonical genre."""
    return write_table(
        tables.genre_table(eligible_books(spark, sf_dir)), "genre", target
    )


def build_readers(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the reader table with a count of accepted ratings per reader."""
    return write_table(
        tables.reader_table(resolve_current_runs(spark, sf_dir).accepted_ratings()),
        "reader",
        target,
    )


def build_books(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the book table and return it with each book's publisher key."""
    books = write_table(eligible_books(spark, sf_dir), "eligible_books")
    publishers = write_table(tables.publisher_table(books), "publisher", target)
    stored_books = write_table(tables.book_table(books, publishers), "book", target)
    publisher_keys = publishers.select("publisher_id", "publisher_key")
    return lookup_join(
        stored_books, publisher_keys, "publisher_id", spread_by="book_id", how="left"
    ).select(
        "isbn10",
        "book_id",
        "publisher_id",
        "publisher_key",
        "title",
        "description",
        "published_year",
        "language_code",
        "metadata_source",
    )


def build_ratings(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the rating table and return it with each rating's ISBN and user id."""
    accepted_ratings = resolve_current_runs(spark, sf_dir).accepted_ratings()
    readers = write_table(
        tables.reader_table(accepted_ratings).drop("rating_count"), "reader", target
    )
    stored_ratings = write_table(
        tables.rating_table(accepted_ratings, readers), "rating", target
    )
    return lookup_join(
        stored_ratings, readers, "reader_id", spread_by="book_id"
    ).select(
        "source_staging_rating_id",
        "book_id",
        "reader_id",
        book_id_to_isbn10("book_id").alias("isbn10"),
        "source_user_id",
        "score",
        "review_time",
        "review_summary",
        "helpful_yes",
        "helpful_total",
    )


def build_book_authors(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the book-author bridge table and return it with the ISBN and author key."""
    books = checkpoint(eligible_books(spark, sf_dir).select("isbn10", "author_text"))
    authors = write_table(tables.author_table(books), "author", target)
    bridge = write_table(
        tables.book_author_table(books, authors), "book_author", target
    )
    return _join_entity_labels(bridge, authors, "author_id", "author_key")


def build_book_genres(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Build the book-genre bridge table and return it with the ISBN and genre label."""
    books = checkpoint(eligible_books(spark, sf_dir).select("isbn10", "genre_text"))
    genres = write_table(tables.genre_table(books), "genre", target)
    bridge = write_table(tables.book_genre_table(books, genres), "book_genre", target)
    return _join_entity_labels(bridge, genres, "genre_id", "genre_name")


def _join_entity_labels(
    bridge: DataFrame, entities: DataFrame, id_column: str, label: str
) -> DataFrame:
    labelled = lookup_join(
        bridge, entities.select(id_column, label), id_column, spread_by="book_id"
    )
    return labelled.select(
        book_id_to_isbn10("book_id").alias("isbn10"), label, "book_id", id_column
    )
