"""Global and per-group ranking, with support for skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, spark_partition_id, struct

from bindery.operators.joins import HotKeys
from bindery.session import get_shuffle_partitions
from bindery.sources.scratch import checkpoint

GroupKeys = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: GroupKeys, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``place``. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: GroupKeys, order_by: GroupKeys, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(df: DataFrame, keys: GroupKeys, order_by: GroupKeys) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: GroupKeys,
    id_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``rank`` within its group and ``first_id``, the id of the group's first row.

    A plain window would sort a whole group in one task. If any group is too large for that, the rows are
    range-partitioned, ranked within each partition, and offset by the group's row count in earlier partitions.
    Pass ``like`` to estimate group sizes from a cheaper table with the same hot keys.
    """
    if not HotKeys.find(df if like is None else like, *keys):
        return _rank_with_window(df, keys, order_by, id_column)

    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    sliced = checkpoint(
        partitioned.withColumn(
            "_slice", struct(*keys, spark_partition_id().alias("_number"))
        )
    )
    ranked = _rank_with_window(sliced, ["_slice"], order_by, id_column)
    offset_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._number"
    )
    offsets = (
        ranked.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("first_id").alias("first_id"))
        .select(
            "_slice",
            (F.sum("size").over(offset_window) - col("size")).alias("_before"),
            first("first_id").over(offset_window).alias("first_id"),
        )
    )
    with_offsets = ranked.drop("first_id").join(offsets, "_slice")
    return with_offsets.select(
        *df.columns, (col("rank") + col("_before")).alias("rank"), "first_id"
    )


def _rank_with_window(
    df: DataFrame, keys: GroupKeys, order_by: GroupKeys, id_column: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "rank": F.row_number().over(window).cast("bigint"),
            "first_id": first(id_column).over(window),
        }
    )
