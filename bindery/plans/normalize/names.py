"""Extract publisher, author and genre mentions from books and merge spelling variants into entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, length, lower, split, when

from bindery.functions.text import match_key, normalize_whitespace
from bindery.operators.surrogate_ids import assign_ids
from bindery.schemas import MAX_GENRE_LENGTH, MAX_NAME_LENGTH


def publisher_name() -> Column:
    """Return the whitespace-normalized publisher name, or null if it is too long. It is not split on commas."""
    name = normalize_whitespace("publisher_name")
    return when(length(name) <= MAX_NAME_LENGTH, name)


def extract_publisher_mentions(books: DataFrame) -> DataFrame:
    """Return ``isbn10``, ``name``, lowercase ``label`` and ``name_key`` for each book with a publisher."""
    return _normalize_mentions(
        books.select("isbn10", publisher_name().alias("name")), MAX_NAME_LENGTH
    )


def extract_author_mentions(books: DataFrame) -> DataFrame:
    """Return one mention per book and author. Splits on every comma, so ``Last, First`` counts as two names."""
    names = _explode_list_column(books, "author_text").select(
        "isbn10", normalize_whitespace("entry").alias("name")
    )
    return _deduplicate_mentions(_normalize_mentions(names, MAX_NAME_LENGTH))


def extract_genre_mentions(books: DataFrame) -> DataFrame:
    """Return one mention per book and lowercase genre label."""
    names = _explode_list_column(books, "genre_text").select(
        "isbn10", lower(normalize_whitespace("entry")).alias("name")
    )
    return _deduplicate_mentions(_normalize_mentions(names, MAX_GENRE_LENGTH))


def build_entities(mentions: DataFrame, id_column: str) -> DataFrame:
    """Build one row per ``name_key`` with a surrogate id, the minimum ``name`` and ``label``, and ``book_count``."""
    entities = mentions.groupBy("name_key").agg(
        *_min_spelling_aggs(), count("*").alias("book_count")
    )
    return assign_ids(entities, "name_key", id_column)


def _explode_list_column(books: DataFrame, list_column: str) -> DataFrame:
    return books.select("isbn10", explode(split(list_column, ",")).alias("entry"))


def _normalize_mentions(names: DataFrame, max_length: int) -> DataFrame:
    valid_names = names.filter(length("name").between(1, max_length))
    return valid_names.withColumns(
        {"label": lower("name"), "name_key": match_key("name")}
    )


def _deduplicate_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("isbn10", "name_key").agg(*_min_spelling_aggs())


def _min_spelling_aggs() -> list[Column]:
    return [F.min("name").alias("name"), F.min("label").alias("label")]
