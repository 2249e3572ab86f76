"""Build the model tables as four independent pairs: an entity table and the child table that references it."""

from __future__ import annotations

from collections.abc import Callable, Container
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring
from pyspark.sql.types import StructType

from bindery.functions.genres import canonical_genre
from bindery.functions.isbn import isbn10_to_book_id
from bindery.functions.text import match_key
from bindery.operators.surrogate_ids import assign_ids, attach_ids
from bindery.plans.normalize.names import (
    extract_author_mentions,
    build_entities,
    extract_genre_mentions,
    extract_publisher_mentions,
    publisher_name,
)
from bindery.plans.resolve.ratings import with_user_key
from bindery.plans.resolve.resolution import Resolution, filter_eligible_books
from bindery.schemas import MAX_LANGUAGE_LENGTH, MODEL_TABLE_SCHEMAS
from bindery.session import run_concurrently
from bindery.sources.tables import Model


def write_model(
    resolution: Resolution,
    write_fn: Callable[[str, DataFrame], DataFrame],
    only: Container[str] = MODEL_TABLE_SCHEMAS,
) -> Model:
    """Build the model tables and pass each to ``write_fn``, which writes it and returns the stored table.

    ``only`` restricts the build to pairs that contain at least one of the named tables.
    """
    books = filter_eligible_books(resolution.books)
    ratings = resolution.accepted_ratings()
    table_pairs = [
        (ratings, "reader", reader_table, "rating", rating_table),
        (books, "publisher", publisher_table, "book", book_table),
        (books, "author", author_table, "book_author", book_author_table),
        (books, "genre", genre_table, "book_genre", book_genre_table),
    ]
    stored_tables = {}

    def store_table(name: str, df: DataFrame) -> None:
        stored_tables[name] = write_fn(
            name, df.select(*StructType.fromDDL(MODEL_TABLE_SCHEMAS[name]).names)
        )

    def build_pair(
        source: DataFrame,
        parent: str,
        build_parent: Callable,
        child: str,
        build_child: Callable,
    ) -> None:
        if parent in only or child in only:
            store_table(parent, build_parent(source))
            store_table(child, build_child(source, stored_tables[parent]))

    run_concurrently(
        books.sparkSession, [partial(build_pair, *pair) for pair in table_pairs]
    )
    return Model(stored_tables.__getitem__)


def publisher_table(books: DataFrame) -> DataFrame:
    """Build one row per publisher with its ``book_count``, merging case, accent and whitespace variants."""
    return build_entities(extract_publisher_mentions(books), "publisher_id").select(
        col("label").alias("publisher_key"),
        "publisher_id",
        col("name").alias("publisher_name"),
        "book_count",
    )


def author_table(books: DataFrame) -> DataFrame:
    """Build one row per author with their ``book_count``, merging case, accent and whitespace variants."""
    return build_entities(extract_author_mentions(books), "author_id").select(
        col("label").alias("author_key"),
        "author_id",
        col("name").alias("author_name"),
        "book_count",
    )


def genre_table(books: DataFrame) -> DataFrame:
    """Build one row per genre label with its canonical genre."""
    return build_entities(extract_genre_mentions(books), "genre_id").select(
        col("name").alias("genre_name"),
        "genre_id",
        canonical_genre(col("name_key")).alias("canonical_genre"),
    )


def reader_table(ratings: DataFrame) -> DataFrame:
    """Build one row per user with their minimum ``source_user_id`` variant and their ``rating_count``."""
    users = ratings.groupBy("user_key").agg(
        F.min("source_user_id").alias("source_user_id"),
        count("*").alias("rating_count"),
    )
    return assign_ids(users, "user_key", "reader_id").select(
        "source_user_id", "reader_id", "rating_count"
    )


def book_table(books: DataFrame, publishers: DataFrame) -> DataFrame:
    """Build one row per edition. Books with an invalid publisher name are kept with a null ``publisher_id``."""
    keyed_books = books.withColumn("name", publisher_name()).withColumn(
        "name_key", match_key("name")
    )
    return _join_entity_ids(
        keyed_books, publishers, "publisher_key", "publisher_id"
    ).select(
        "book_id",
        "isbn10",
        "publisher_id",
        "title",
        "description",
        "published_year",
        stored_language_code().alias("language_code"),
        "metadata_source",
    )


def stored_language_code() -> Column:
    """Truncate the resolved language code to the model's column width."""
    return substring("language_code", 1, MAX_LANGUAGE_LENGTH)


def book_author_table(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the bridge table between books and authors."""
    return _join_entity_ids(
        extract_author_mentions(books), authors, "author_key", "author_id"
    ).select("book_id", "author_id")


def book_genre_table(books: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the bridge table between books and genre labels."""
    return _join_entity_ids(
        extract_genre_mentions(books), genres, "genre_name", "genre_id"
    ).select("book_id", "genre_id")


def rating_table(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Build the rating table with book and reader ids and a reference to each source staging row.

    Requires no shuffle. Each file is sorted by ``book_id``, so a scan for one book skips most of the data.
    """
    ratings_with_ids = attach_ids(
        ratings, with_user_key(readers), "user_key", "reader_id", spread_by="isbn10"
    ).select(
        col("staging_rating_id").alias("source_staging_rating_id"),
        isbn10_to_book_id("isbn10").alias("book_id"),
        "reader_id",
        "score",
        "review_time",
        "review_summary",
        "helpful_yes",
        "helpful_total",
    )
    return ratings_with_ids.sortWithinPartitions("book_id")


def _join_entity_ids(
    mentions: DataFrame, table: DataFrame, label_column: str, id_column: str
) -> DataFrame:
    entity_lookup = table.withColumn("name_key", match_key(label_column))
    mentions_with_ids = attach_ids(
        mentions, entity_lookup, "name_key", id_column, spread_by="isbn10"
    )
    return mentions_with_ids.withColumn("book_id", isbn10_to_book_id("isbn10"))
