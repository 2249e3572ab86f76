"""Report the catalogue rows that a refresh silently drops and the conflicts that it silently resolves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from bindery.functions.isbn import normalize_identifier
from bindery.functions.text import match_key, normalize_whitespace
from bindery.operators.rules import passes_rules
from bindery.plans.resolve.catalogues import (
    SOURCE_PRECEDENCE,
    deduplicate_amazon_records,
    deduplicate_bx_records,
)
from bindery.plans.resolve.resolution import Resolution, title_rules
from bindery.plans.validate.feed_rules import amazon_book_rules, bx_book_rules
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, Feed

CONFLICT_FIELDS = ("author_text", "publisher_name", "genre_text", "published_year")


def classify_row_outcomes(resolution: Resolution) -> DataFrame:
    """Assign each staged catalogue row an ``outcome``: rejected, outranked, unrated, unusable_title or used."""
    year = resolution.current_year
    amazon = resolution.linked_amazon_books
    bx = resolution.feeds[BX_BOOKS]
    book_outcomes = resolution.books.select(
        "isbn10",
        when(passes_rules(title_rules()), "used")
        .otherwise("unusable_title")
        .alias("fate"),
    )

    def classify_feed(
        feed: Feed,
        df: DataFrame,
        is_valid: Column,
        isbn10: Column,
        deduplicated: DataFrame,
    ) -> DataFrame:
        retained = (
            deduplicated.join(book_outcomes, "isbn10", "left")
            .select(feed.id_column, "fate")
            .fillna("unrated")
        )
        validated = df.select(feed.id_column, when(is_valid, isbn10).alias("isbn10"))
        outcome = when(col("isbn10").isNull(), "rejected").otherwise(
            coalesce("fate", lit("outranked"))
        )
        return validated.join(retained, feed.id_column, "left").select(
            lit(feed.staging_table).alias("source_table"),
            col(feed.id_column).alias("source_record_id"),
            outcome.alias("outcome"),
            "isbn10",
        )

    amazon_outcomes = classify_feed(
        AMAZON_BOOKS,
        amazon,
        passes_rules(amazon_book_rules(year)),
        col("isbn10"),
        deduplicate_amazon_records(amazon, year),
    )
    bx_outcomes = classify_feed(
        BX_BOOKS,
        bx,
        passes_rules(bx_book_rules(year)),
        normalize_identifier("identifier_raw"),
        deduplicate_bx_records(bx, year),
    )
    return amazon_outcomes.unionByName(bx_outcomes)


def find_conflicts(amazon_records: DataFrame, bx_records: DataFrame) -> DataFrame:
    """Return the fields on which the catalogues conflict, with the source that takes precedence.

    Differences in case, accents and whitespace are ignored.
    """
    field_comparisons = [
        struct(
            lit(field).alias("field_name"),
            col(f"amazon.{field}").cast("string").alias("amazon_value"),
            col(f"bx.{field}").cast("string").alias("bx_value"),
            lit(SOURCE_PRECEDENCE[field][0].source_name).alias("winner"),
        )
        for field in CONFLICT_FIELDS
    ]
    joined = amazon_records.alias("amazon").join(bx_records.alias("bx"), "isbn10")
    is_conflict = match_key(normalize_whitespace("amazon_value")) != match_key(
        normalize_whitespace("bx_value")
    )
    return joined.select("isbn10", inline(array(*field_comparisons))).filter(
        (col("amazon_value") != col("bx_value")) & is_conflict
    )
