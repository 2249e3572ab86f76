"""Seeded shuffling and sharding for a corpus of any size, using only DataFrame functions.

The shuffle takes two passes: seeded hashes distribute the rows evenly over buckets that fit in memory, then
each bucket is permuted with Fisher-Yates and written. Concatenating the buckets gives a uniformly
random permutation (Rao, 1961; Sandelius, 1962). Document text is sent over the network only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lead,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bindery.llm.copies import assign_row_identities
from bindery.llm.documents import evaluate_once, text_or_empty
from bindery.operators.joins import broadcast_if_small
from bindery.sources.scratch import new_scratch_folder, write_table

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 20_000
# Minimum bucket count, so that even a small corpus uses all cores.
_MIN_BUCKETS = 256
_BUCKETS_PER_BLOCK = 4096
# A bucket above twice its expected row count plus this margin indicates a heavily duplicated id, not random variation.
_CHANCE_ROWS = 64


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Shard row counts differ by at most one. The order depends on the rows and the arguments, but not on
    the input partitioning. Rows are bucketed by id, or by text if the id is null, so duplicate texts with
    different ids are placed independently. Rows with the same id each get their own slot. If there are enough
    to skew a bucket, they get distinct identities and are bucketed individually, even if all columns are equal.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    total_rows, total_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    num_buckets = max(
        _MIN_BUCKETS,
        math.ceil((total_bytes or 0) / bucket_bytes),
        math.ceil(total_rows / bucket_rows),
    )
    identity = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    rows = docs.drop("shard", "slot").select(
        identity.alias("identity"), struct("*").alias("row")
    )
    bucketed, sizes = assign_random_buckets(rows, total_rows, num_buckets, seed)

    permutations = fisher_yates(sizes, seed).join(
        _compute_bucket_offsets(sizes), "bucket"
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "row.doc_id", xxhash64(col("row").cast("string"))
    )
    indexed = bucketed.withColumn("step", row_number().over(bucket_window) - 1).join(
        permutations.hint("merge"), "bucket"
    )

    position = col("first_position") + col("places")[col("step")]
    shard = _integer_divide(position * num_shards, max(total_rows, 1))
    slot = position - _integer_divide(shard * total_rows + num_shards - 1, num_shards)
    return indexed.select("row.*", shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(
    docs: DataFrame, num_shards: int, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a shuffled corpus to new ``target/shard=N`` directories, each file sorted by slot, and read it back."""
    spark = docs.sparkSession
    target = target or new_scratch_folder(spark, "shards")
    shuffled = shuffle_into_shards(docs, num_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target
    )
    return spark.read.schema(shuffled.schema).parquet(target)


def assign_random_buckets(
    rows: DataFrame, total_rows: int, num_buckets: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``row`` a ``bucket`` by hashing its ``identity``, and return the rows and each bucket's ``size``."""
    bucket = pmod(
        xxhash64(lit("scatter"), lit(seed), "identity"), lit(num_buckets)
    ).alias("bucket")

    def compute_bucket_sizes(df: DataFrame) -> DataFrame:
        return write_table(
            df.groupBy(bucket).agg(count("*").alias("size")), "bucket-sizes"
        )

    sizes = compute_bucket_sizes(rows)
    skewed_buckets = sizes.filter(
        col("size") > 2 * total_rows / num_buckets + _CHANCE_ROWS
    ).select("bucket")
    if not skewed_buckets.isEmpty():
        bucketed, skewed_buckets = rows.select("*", bucket), broadcast_if_small(
            skewed_buckets
        )
        regular_rows, skewed_rows = (
            bucketed.join(skewed_buckets, "bucket", how)
            for how in ("left_anti", "left_semi")
        )
        # Rehash the other rows too; otherwise none of them would be assigned to the previously skewed buckets.
        rows = regular_rows.select(xxhash64("identity").alias("identity"), "row").union(
            assign_row_identities(skewed_rows)
        )
        sizes = compute_bucket_sizes(rows)
    return rows.select(bucket, "row"), sizes


def draw_swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom index in ``[0, step]`` to swap with index ``step`` when shuffling a bucket."""
    return pmod(xxhash64(lit("swap"), lit(seed), bucket, step), step + 1).cast("int")


def fisher_yates(sizes: DataFrame, seed: int) -> DataFrame:
    """Compute a Fisher-Yates permutation of ``size`` rows per ``bucket``, with row i ending at ``places[i]``.

    Swapping in an immutable array takes quadratic time, so each row's moves are traced instead. Step i puts
    row i at its swap index and moves the displaced row to index i. From either index, a row moves again only
    when a later step draws that index, which sends it to that step's index. Pointer doubling resolves all
    these chains in O(n log n) and gives exactly the same result as applying the swaps sequentially.
    """
    steps = sizes.repartition("bucket").select(
        "bucket", explode(sequence(lit(0), col("size").cast("int") - 1)).alias("step")
    )
    step = col("step")
    swap_positions = array(
        struct(step.alias("place"), lit(False).alias("drawn")),
        struct(
            draw_swap_index(seed, col("bucket"), step).alias("place"),
            lit(True).alias("drawn"),
        ),
    )
    next_swap_step = lead("step").over(
        Window.partitionBy("bucket", "place").orderBy("step", "drawn")
    )
    moves = steps.select("*", inline(swap_positions)).withColumn(
        "moved_to", next_swap_step
    )

    def collect_sorted_moves(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("step", "place", "moved_to")))
        )

    bucket_moves = moves.groupBy("bucket").agg(
        collect_sorted_moves(col("drawn")).alias("entering"),
        collect_sorted_moves(~col("drawn")).alias("displaced"),
    )
    resolved_pointers = aggregate(
        sequence(lit(0), ceil(log2(size("displaced"))).cast("int")),
        transform("displaced", lambda move: coalesce(move["moved_to"], move["place"])),
        lambda pointers, _: transform(pointers, lambda pointer: pointers[pointer]),
    )
    permutation = evaluate_once(
        resolved_pointers,
        lambda pointers: transform(
            "entering", lambda move: coalesce(pointers[move["moved_to"]], move["place"])
        ),
    )
    return bucket_moves.select("bucket", permutation.alias("places"))


def _compute_bucket_offsets(sizes: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset with a blockwise prefix sum, so no task processes all buckets."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(window) - col("size")

    buckets = sizes.withColumn(
        "block", _integer_divide(col("bucket"), _BUCKETS_PER_BLOCK)
    )
    block_sizes = buckets.groupBy("block").agg(F.sum("size").alias("size"))
    block_offsets = block_sizes.select(
        "block", exclusive_prefix_sum(Window.orderBy("block")).alias("block_start")
    )
    offset_in_block = exclusive_prefix_sum(
        Window.partitionBy("block").orderBy("bucket")
    )
    return buckets.join(block_offsets, "block").select(
        "bucket", (col("block_start") + offset_in_block).alias("first_position")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
