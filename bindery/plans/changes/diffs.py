"""Change detection between two rating loads or two versions of the book table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from bindery.functions.text import concat_or_null
from bindery.operators.ranking import first_per_group
from bindery.plans.resolve.ratings import RATING_KEY

RATING_FIELDS = (
    "score",
    "review_time",
    "review_summary",
    "helpful_yes",
    "helpful_total",
)
BOOK_FIELDS = (
    "title",
    "description",
    "published_year",
    "language_code",
    "metadata_source",
)


def diff_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ratings added, removed or changed between two deduplicated runs."""

    def coalesce_new_old(name: str) -> Column:
        return coalesce(f"new.{name}", f"old.{name}").alias(name)

    return _diff_by_key(old, new, RATING_KEY, RATING_FIELDS).select(
        coalesce_new_old("staging_rating_id"),
        "change_type",
        "isbn10",
        coalesce_new_old("source_user_id"),
        col("old.score").alias("old_score"),
        col("new.score").alias("new_score"),
    )


def diff_books(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed books by ISBN, deduplicating ``old`` to the lowest id per ISBN."""
    return _diff_by_key(
        first_per_group(old, ["isbn10"], ["book_id"]), new, ["isbn10"], BOOK_FIELDS
    ).select(
        "isbn10",
        "change_type",
        "changed_fields",
        col("old.title").alias("old_title"),
        col("new.title").alias("new_title"),
    )


def _diff_by_key(
    old: DataFrame, new: DataFrame, join_keys: list[str], fields: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ under null-safe comparison, with the two sides aliased ``old`` and ``new``."""
    before = old.withColumn("in_old", lit(True))
    after = new.withColumn("in_new", lit(True))
    changed_fields = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in fields
    ]
    change_type = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(col("changed_fields").isNotNull(), "changed")
    )
    return (
        before.alias("old")
        .join(after.alias("new"), join_keys, "full")
        .withColumn(
            "changed_fields",
            when(col("in_old") & col("in_new"), concat_or_null(",", *changed_fields)),
        )
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
    )
