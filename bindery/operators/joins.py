"""Skew-aware joins that broadcast small tables and salt hot keys."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from bindery.sources.scratch import estimated_bytes, is_plain_scan

ROWS_PER_SHARD_CONFIG_KEY = "spark.bindery.rowsPerShard"
_DEFAULT_ROWS_PER_SHARD = 50_000
_SAMPLED_ROWS_PER_SHARD = 100
# Deliberately low row size estimate, used to detect tables that fit in a single shard.
_BYTES_PER_ROW = 20
_MAX_HOT_KEYS = 10_000
# Skip measuring a plain scan whose estimated size exceeds this multiple of the broadcast threshold.
_LARGE_SCAN_FACTOR = 10

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys]] = (
    WeakKeyDictionary()
)


def is_broadcastable_by_file_size(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, based only on its input file sizes."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Check a table's size against ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes settle it for small inputs and for plain scans of huge ones. They say little about a filtered
    or joined table, so that is computed and measured; it should be cheap to compute.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    estimated_size = estimated_bytes(df)
    if estimated_size <= threshold:
        return True
    if estimated_size > _LARGE_SCAN_FACTOR * threshold and is_plain_scan(df):
        return False
    row_bytes = lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size that has few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted using the ``spread_by`` column, which
    should vary within a key. ``how`` is inner, left, left_semi or left_anti. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``like`` to sample instead. Set ``partitions`` to fix
    the partition count when the join makes rows much wider.
    """
    if fits_broadcast(lookup_df):
        partitioned = (
            df
            if partitions is None
            else df.repartition(partitions, join_key, spread_by)
        )
        return partitioned.join(broadcast(lookup_df), join_key, how)
    return HotKeys.find(df if like is None else like, join_key).join(
        df, lookup_df, spread_by, how, partitions
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of shards (salt buckets) each needs.

    The choice of hot keys affects only partitioning, never the join result.
    """

    keys: tuple[str, ...]
    shard_counts: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect hot keys from a sample. The list is capped; any key beyond the cap holds under 0.01% of the rows.

        Results are cached, so a DataFrame is sampled once for the same keys however often it is joined.
        """
        rows_per_shard = int(
            df.sparkSession.conf.get(
                ROWS_PER_SHARD_CONFIG_KEY, str(_DEFAULT_ROWS_PER_SHARD)
            )
        )
        cache = _hot_keys_cache.setdefault(df, {})
        if (keys, rows_per_shard) not in cache:
            cache[keys, rows_per_shard] = cls._sample(df, keys, rows_per_shard)
        return cache[keys, rows_per_shard]

    @classmethod
    def _sample(
        cls, df: DataFrame, keys: tuple[str, ...], rows_per_shard: int
    ) -> HotKeys:
        if estimated_bytes(df) < rows_per_shard * _BYTES_PER_ROW:
            return cls(keys, None)
        fraction = min(1.0, _SAMPLED_ROWS_PER_SHARD / rows_per_shard)
        shard_counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(struct(*keys).alias("_key"))
            .agg(ceil(count("*") / (fraction * rows_per_shard)).alias("_shards"))
            .filter(col("_shards") > 1)
            .orderBy(desc("_shards"))
            .limit(_MAX_HOT_KEYS)
            .toArrow()
        )
        return cls(
            keys,
            (
                df.sparkSession.createDataFrame(shard_counts)
                if shard_counts.num_rows
                else None
            ),
        )

    def __bool__(self) -> bool:
        return self.shard_counts is not None

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of ``spread`` and ``replicate``."""
        return [*self.keys, "_shard"] if self else list(self.keys)

    def spread(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to one shard of its key. The salt is hash-based, so task retries are deterministic."""
        if not self:
            return df
        return (
            self._with_shards(df)
            .withColumn("_shard", pmod(xxhash64(spread_by), "_shards"))
            .drop("_shards")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row across all shards of its key."""
        if not self:
            return lookup_df
        shard_ids = explode(sequence(lit(0), col("_shards") - 1))
        return (
            self._with_shards(lookup_df).withColumn("_shard", shard_ids).drop("_shards")
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
        partitions: int | None = None,
    ) -> DataFrame:
        """Perform a salted join on the keys. Spark chooses the partition count unless ``partitions`` is set."""
        left, right = self.spread(df, spread_by), self.replicate(lookup_df)
        if partitions is not None:
            left, right = (
                side.repartition(partitions, *self.join_columns)
                for side in (left, right)
            )
        return left.join(right, self.join_columns, how).drop("_shard")

    def summarize(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        partitions: int | None = None,
    ) -> DataFrame:
        """Apply aggregations and windows that all group by the keys, with extra grouping columns in early steps.

        Non-hot keys are repartitioned once to avoid a shuffle per step. Hot keys are processed separately,
        distributed by the extra grouping columns and pre-aggregated. Set ``partitions`` if ``aggregate``
        multiplies the row count, because Spark otherwise sizes partitions by shuffle bytes.
        """
        repartition_args = self.keys if partitions is None else (partitions, *self.keys)
        if not self:
            return aggregate(df.repartition(*repartition_args))
        non_hot_df, hot_df = (
            self._listed(df, how) for how in ("left_anti", "left_semi")
        )
        return aggregate(non_hot_df.repartition(*repartition_args)).unionByName(
            aggregate(hot_df)
        )

    def _with_shards(self, df: DataFrame) -> DataFrame:
        return self._listed(df, "left").drop("_key").fillna(1, ["_shards"])

    def _listed(self, df: DataFrame, how: str) -> DataFrame:
        # Null is often the hottest key, so wrap the keys in a struct to make the comparison null-safe.
        return df.join(
            broadcast(self.shard_counts), struct(*self.keys) == col("_key"), how
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit or "b"))
