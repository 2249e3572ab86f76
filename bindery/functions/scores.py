"""Exact score arithmetic.

Scores are summed as integer tenths. These sums can be merged in any order and cannot overflow, and a mean
computed from them is rounded once; ``round(avg(score), 2)`` is rounded twice and can be off by 0.01.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

POSITIVE_SCORE_THRESHOLD = Decimal("4.0")


def is_positive(threshold: Decimal | float = POSITIVE_SCORE_THRESHOLD) -> Column:
    """Check whether ``score`` meets the threshold, comparing decimals to allow Parquet predicate pushdown."""
    return col("score") >= lit(
        Decimal(str(threshold)).quantize(Decimal("0.1"), ROUND_CEILING)
    )


def to_tenths(score_column: str = "score") -> Column:
    """Convert a score to integer tenths."""
    return (col(score_column) * 10).cast("bigint")


def score_aggregates() -> list[Column]:
    """Return the ``rating_count`` and ``score_tenths`` aggregate expressions for rating rows."""
    return [count("*").alias("rating_count"), F.sum(to_tenths()).alias("score_tenths")]


def sum_columns(*columns: str) -> list[Column]:
    """Return expressions that sum partial aggregates, preserving the column names."""
    return [F.sum(column).alias(column) for column in columns]


def mean_score(
    tenths_column: str = "score_tenths", count_column: str = "rating_count"
) -> Column:
    """Compute the mean score from totals, rounded half up to two decimal places, or null if there are no ratings."""
    total = col(tenths_column).cast("decimal(19,0)")
    divisor = (col(count_column) * 10).cast("decimal(19,0)")
    return try_divide(total, divisor).cast("decimal(4,2)")
