"""Surrogate ids for business keys that can be added to fact rows without a shuffle.

An id is a 60-bit hash of the key followed by a three-bit collision index. Collisions are rare, so most
ids can be computed directly from the fact row, and only keys with a nonzero collision index need a
lookup. Ids are stable across rebuilds unless a colliding key is added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from bindery.operators.joins import lookup_join

HASH_BITS = 60
_KEYS_PER_HASH = 8


def assign_ids(
    entities: DataFrame,
    key: str,
    id_column: str,
    taken: DataFrame | None = None,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Add a surrogate id to a table that has one row per ``key``, avoiding ids already used in ``taken``."""
    hashed = entities.withColumn("_first_id", _hash_to_base_id(col(key), hash_bits))
    collision_index = (
        row_number().over(Window.partitionBy("_first_id").orderBy(key)) - 1
    )
    if taken is not None:
        used_index = pmod(id_column, lit(_KEYS_PER_HASH))
        offsets = taken.groupBy((col(id_column) - used_index).alias("_first_id")).agg(
            F.max(used_index + 1).alias("_used")
        )
        hashed = hashed.join(offsets, "_first_id", "left")
        collision_index += coalesce("_used", lit(0))
    overflow_error = raise_error(
        f"More than {_KEYS_PER_HASH} keys share one hash for {id_column}"
    )
    new_id = when(
        collision_index < _KEYS_PER_HASH, col("_first_id") + collision_index
    ).otherwise(overflow_error)
    return hashed.select(*entities.columns, new_id.alias(id_column))


def attach_ids(
    df: DataFrame,
    entities: DataFrame,
    key: str,
    id_column: str,
    spread_by: str,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Add to each row the id that ``assign_ids`` gave its key in ``entities``; null for a null key."""
    base_id = when(col(key).isNotNull(), _hash_to_base_id(col(key), hash_bits))
    collisions = entities.filter(col(id_column) % _KEYS_PER_HASH != 0).select(
        key, id_column
    )
    if collisions.isEmpty():
        return df.withColumn(id_column, base_id)
    return lookup_join(df, collisions, key, spread_by, "left").withColumn(
        id_column, coalesce(id_column, base_id)
    )


def _hash_to_base_id(key: Column, hash_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - hash_bits) * _KEYS_PER_HASH
