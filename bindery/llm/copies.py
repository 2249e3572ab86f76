"""Salting for exact duplicate rows, which hash partitioning on their columns cannot separate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from bindery.session import get_shuffle_partitions
from bindery.sources.scratch import write_table

_BLOCK_ROWS = 20_000


def assign_row_identities(rows: DataFrame) -> DataFrame:
    """Assign each ``row`` its own ``identity`` by counting duplicates and re-expanding them in numbered blocks."""
    row_counts = write_table(
        rows.groupBy("row").agg((count("*") - 1).alias("last")), "repeated-rows"
    )
    blocks = row_counts.withColumns(
        {
            "digest": xxhash64(col("row").cast("string")),
            "first": explode(sequence(lit(0), "last", lit(_BLOCK_ROWS))),
        }
    )
    copy_indices = sequence("first", least(col("first") + _BLOCK_ROWS - 1, "last"))
    # The blocks are small until exploded, so set an explicit partition count to stop AQE from coalescing them.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(rows.sparkSession), "digest", "first"
    )
    copies = repartitioned.withColumn("copy", explode(copy_indices))
    return copies.select(xxhash64("digest", "copy").alias("identity"), "row")
