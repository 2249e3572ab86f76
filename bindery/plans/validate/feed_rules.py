"""Row-level validation rules for the three feeds, and parsers that return the accepted rows with typed columns.

The larger expressions take hundreds of JVM calls to build, so they are cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lower, trim, when

from bindery.functions.isbn import is_asin, is_valid_isbn10, normalize_identifier
from bindery.functions.parsing import (
    is_valid_score,
    parse_date,
    parse_votes,
    parse_year,
)
from bindery.functions.text import is_blank, trim_to_null
from bindery.operators.rules import Rules, passes_rules
from bindery.plans.validate import reasons
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, MAX_USER_ID_LENGTH, Feed

# Year format per catalogue: 1994 for Amazon, 1994 or 1994.0 for BX.
YEAR_PATTERNS = {AMAZON_BOOKS: "[0-9]{4}", BX_BOOKS: "[0-9]{4}([.]0+)?"}


@cache
def identifier_rules() -> Rules:
    """Return the identifier rules. Any value that is not a valid ISBN-10 violates exactly one."""
    is_missing = is_blank("identifier_raw")
    has_asin = is_asin("identifier_raw")
    return {
        reasons.MISSING_IDENTIFIER: is_missing,
        reasons.UNSUPPORTED_ASIN: has_asin,
        reasons.INVALID_ISBN10: ~is_valid_isbn10("identifier_raw")
        & ~is_missing
        & ~has_asin,
    }


@cache
def rating_rules() -> Rules:
    """Return the seven validation rules for a staged rating."""
    return {
        **identifier_rules(),
        reasons.INVALID_USER_ID: is_blank("user_id_raw")
        | (length(trim("user_id_raw")) > MAX_USER_ID_LENGTH),
        reasons.INVALID_SCORE: ~is_valid_score("score_raw"),
        reasons.INVALID_REVIEW_DATE: _is_unparseable(
            "review_time_raw", parse_date("review_time_raw")
        ),
        reasons.INVALID_HELPFULNESS: _has_invalid_votes(),
    }


@cache
def bx_book_rules(current_year: int) -> Rules:
    """Return the validation rules for the ISBN-keyed BX catalogue."""
    has_invalid_year = _is_unparseable(
        "published_year_raw", _parse_published_year(BX_BOOKS, current_year)
    )
    return {**identifier_rules(), reasons.INVALID_PUBLISHED_YEAR: has_invalid_year}


@cache
def amazon_book_rules(current_year: int) -> Rules:
    """Return the validation rules for the Amazon catalogue. Rows must have ``identifier_count`` from the title map."""
    return {
        reasons.MISSING_TITLE: is_blank("title_raw"),
        reasons.UNMATCHED_TITLE: ~is_blank("title_raw")
        & col("identifier_count").isNull(),
        reasons.AMBIGUOUS_TITLE: col("identifier_count") > 1,
        reasons.INVALID_PUBLISHED_YEAR: _is_unparseable(
            "published_year_raw", _parse_published_year(AMAZON_BOOKS, current_year)
        ),
    }


def parse_ratings(staged: DataFrame) -> DataFrame:
    """Return the ratings that pass validation, with typed columns."""
    return staged.filter(passes_rules(rating_rules())).select(
        "staging_rating_id", "ingestion_run_id", *rating_fields()
    )


@cache
def rating_fields() -> tuple[Column, ...]:
    """Return the typed columns of a staged rating. Invalid votes null both counts but do not reject the row."""
    has_valid_votes = ~_has_invalid_votes().eqNullSafe(True)
    return (
        normalize_identifier("identifier_raw").alias("isbn10"),
        trim("user_id_raw").alias("source_user_id"),
        trim_to_null("title_raw").alias("title"),
        trim("score_raw").try_cast("decimal(2,1)").alias("score"),
        col("review_time_raw").try_cast("date").alias("review_time"),
        trim_to_null("review_summary_raw").alias("review_summary"),
        when(has_valid_votes, trim_to_null("helpful_yes_raw").try_cast("bigint")).alias(
            "helpful_yes"
        ),
        when(
            has_valid_votes, trim_to_null("helpful_total_raw").try_cast("bigint")
        ).alias("helpful_total"),
    )


def parse_bx_books(staged: DataFrame, current_year: int) -> DataFrame:
    """Return the cleaned BX catalogue rows that pass validation."""
    return staged.filter(passes_rules(bx_book_rules(current_year))).select(
        normalize_identifier("identifier_raw").alias("isbn10"),
        BX_BOOKS.id_column,
        trim_to_null("title_raw").alias("title"),
        *catalogue_fields(BX_BOOKS, current_year),
        lower(trim_to_null("language_raw")).alias("language_code"),
    )


def parse_amazon_books(linked_amazon_books: DataFrame, current_year: int) -> DataFrame:
    """Return the cleaned Amazon catalogue rows whose title maps to exactly one ISBN."""
    return linked_amazon_books.filter(col("identifier_count") == 1).select(
        "isbn10",
        AMAZON_BOOKS.id_column,
        trim_to_null("title_raw").alias("title"),
        trim_to_null("description_raw").alias("description"),
        *catalogue_fields(AMAZON_BOOKS, current_year),
    )


def catalogue_fields(feed: Feed, current_year: int) -> list[Column]:
    """Return the cleaned columns common to both catalogues, excluding the title."""
    return [
        trim_to_null("author_raw").alias("author_text"),
        trim_to_null("publisher_raw").alias("publisher_name"),
        trim_to_null("genre_raw").alias("genre_text"),
        _parse_published_year(feed, current_year).alias("published_year"),
    ]


@cache
def _parse_published_year(feed: Feed, current_year: int) -> Column:
    return parse_year("published_year_raw", YEAR_PATTERNS[feed], current_year)


@cache
def _has_invalid_votes() -> Column:
    helpful = parse_votes("helpful_yes_raw")
    total = parse_votes("helpful_total_raw")
    return coalesce(
        helpful > total,
        _is_unparseable("helpful_yes_raw", helpful)
        | _is_unparseable("helpful_total_raw", total),
    )


def _is_unparseable(column: str, parsed: Column) -> Column:
    """Check whether an optional field is non-blank but cannot be parsed."""
    return ~is_blank(column) & parsed.isNull()
