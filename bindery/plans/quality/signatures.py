"""Model signatures (row counts and checksums) that are independent of row order and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, concat_ws, count, crc32, lit

from bindery.operators.joins import lookup_join
from bindery.plans.quality.integrity import LINK_TABLE_PARENTS
from bindery.schemas import RATING_ID
from bindery.sources.tables import Model, union_all

COUNTED_TABLES = ("book", "reader", "rating", "book_author", "book_genre")
# The fields in each checksum, in order, and how a row is serialized before computing its CRC-32.
CHECKSUM_FIELDS = {
    "book": ("isbn10", "title", "published_year", "language_code", "metadata_source"),
    "rating": (
        "isbn10",
        "source_user_id",
        "score",
        "review_time",
        "helpful_yes",
        "helpful_total",
    ),
    "book_author": ("isbn10", "author_key"),
    "book_genre": ("isbn10", "genre_name"),
}
FIELD_SEPARATOR = "\x1f"
NULL_PLACEHOLDER = "<null>"

_BUSINESS_KEYS = {
    "book": "isbn10",
    "reader": "source_user_id",
    "author": "author_key",
    "genre": "genre_name",
}


def compute_model_signatures(model: Model) -> DataFrame:
    """Compute five row counts and four checksums.

    Pairs of identical rows cancel out in an XOR checksum, so compare the counts too.
    """
    counts = [
        model[name].agg(
            lit(f"{name}_count").alias("metric"), count("*").alias("metric_value")
        )
        for name in COUNTED_TABLES
    ]
    return union_all(
        counts + [_compute_table_signature(model, name) for name in CHECKSUM_FIELDS]
    )


def compare_signatures(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compare two ``compute_model_signatures`` results; the models agree if ``matches`` is true for every metric."""
    joined = first.toDF("metric", "first_run").join(
        second.toDF("metric", "second_run"), "metric"
    )
    return joined.withColumn("matches", col("first_run") == col("second_run"))


def get_mismatched_metrics(comparison: DataFrame) -> list[str]:
    """Return the sorted names of the metrics that differ in a ``compare_signatures`` result."""
    return sorted(row.metric for row in comparison.filter(~col("matches")).collect())


def _compute_table_signature(model: Model, table_name: str) -> DataFrame:
    df = model[table_name]
    parents = LINK_TABLE_PARENTS.get(table_name, ())
    for parent, other_parent in zip(parents, reversed(parents)):
        key_lookup = model[parent].select(f"{parent}_id", _BUSINESS_KEYS[parent])
        salt_column = RATING_ID if table_name == "rating" else f"{other_parent}_id"
        df = lookup_join(
            df, key_lookup, f"{parent}_id", salt_column, like=model[table_name]
        )
    string_fields = [
        coalesce(col(field).cast("string"), lit(NULL_PLACEHOLDER))
        for field in CHECKSUM_FIELDS[table_name]
    ]
    checksum = bit_xor(crc32(concat_ws(FIELD_SEPARATOR, *string_fields).cast("binary")))
    return df.agg(
        lit(f"{table_name}_signature").alias("metric"),
        coalesce(checksum, lit(0)).alias("metric_value"),
    )
