"""Column expressions and joins shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from bindery.operators.joins import fits_broadcast

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Key bitmap limits: its size in 64-bit words (8 MB), and roughly the most keys per word at which it is still selective.
_MAX_BITMAP_WORDS = 1 << 20
_MAX_KEYS_PER_WORD = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced, aliased as ``text``."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased as ``text``."""
    return text_or_empty().cast("binary").alias("text")


def split_words(text: Column) -> Column:
    """Split a text into words, in order and without normalization."""
    return regexp_extract_all(text, lit(WORD), 0)


def row_key(*extra_columns: str) -> Column:
    """Build the key for joining results to documents: the id plus a checksum of the text and ``extra_columns``.

    The checksum distinguishes rows that share an id, and the struct makes the id comparison null-safe. The
    checksum has 64 bits because 32 would collide among 100,000 rows without ids. Spark hashes skip nulls, so
    null flags are hashed too. The cast matches the exact type of a stored key, so joins can reuse its partitioning.
    """
    checksum = xxhash64(text_or_empty(), *extra_columns, *map(isnull, extra_columns))
    return (
        struct("doc_id", checksum)
        .cast("struct<doc_id: bigint, checksum: bigint>")
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, which avoids column name collisions."""
    return docs.select(row_key(*extra_columns), struct("*").alias("row"))


def join_by_key(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows on ``key`` to a stored table with a subset of their keys. ``how`` is inner, left or left_anti.

    If the table is too large to broadcast, a bounded-size bitmap of its keys is broadcast instead, and only rows
    that pass this filter are shuffled. If there are too many keys for the bitmap, all rows are shuffled.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), "key", how)
    n_keys = table.count()
    if n_keys > _MAX_BITMAP_WORDS * _MAX_KEYS_PER_WORD:
        return rows.join(table, "key", how)

    word_index = pmod(
        shiftright(xxhash64("key"), 6), lit(min(n_keys + 1, _MAX_BITMAP_WORDS))
    )
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap = broadcast(
        table.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    joined = rows.join(bitmap, is_set, "left_semi").join(table, "key", how)
    if how == "inner":
        return joined
    return joined.unionByName(
        rows.join(bitmap, is_set, "left_anti"), allowMissingColumns=True
    )


def drop_rows_by_key(
    docs: DataFrame, excluded: DataFrame, *extra_columns: str
) -> DataFrame:
    """Drop documents whose ``row_key(*extra_columns)`` matches a ``key`` in ``excluded``, preserving all columns."""
    return join_by_key(
        to_keyed_rows(docs, *extra_columns), excluded.select("key"), "left_anti"
    ).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]
