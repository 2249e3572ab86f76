"""Strict parsers for raw text. Each returns null for invalid input instead of failing the job.

Spark's casts alone are too lenient (they accept ``4e0`` and ``2020-2-9``), so a regex guards each one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, trim, when

from bindery.functions.text import is_full_match
from bindery.schemas import MAX_SCORE, MAX_VOTES, MIN_SCORE, MIN_YEAR


def is_valid_score(column: str) -> Column:
    """Check whether the trimmed text is a plain decimal that is in range after rounding to two decimal places."""
    trimmed = trim(column)
    score = when(
        is_full_match(trimmed, "[0-9]+([.][0-9]+)?"), trimmed.try_cast("decimal(4,2)")
    )
    return coalesce((score >= MIN_SCORE) & (score <= MAX_SCORE), lit(False))


def parse_date(column: str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in the years 1000 to 9999. Surrounding whitespace is rejected."""
    return when(
        is_full_match(column, "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"),
        col(column).try_cast("date"),
    )


def parse_votes(column: str) -> Column:
    """Parse a digits-only count that fits the model's vote columns."""
    count = col(column).try_cast("bigint")
    return when(is_full_match(column, "[0-9]+") & (count <= MAX_VOTES), count)


def parse_year(column: str, pattern: str, current_year: int) -> Column:
    """Parse a publication year from text matching ``pattern``. Next year is allowed, for announced books."""
    year = substring(column, 1, 4).try_cast("int")
    return when(
        is_full_match(column, pattern) & year.between(MIN_YEAR, current_year + 1), year
    )
