"""Helpers for backfilling a streaming job from stored data.

All rows are written to a landing folder in two rounds. After each, the job processes the available data and
stops, so the second round is handled by a new query that must resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from bindery.sources.csv_feeds import split_into_parts, write_parts
from bindery.sources.scratch import new_scratch_folder
from bindery.streaming.sinks import run_available_now

REPLAY_ROUNDS = 2
BATCHES_PER_ROUND = 2


def replay_table(
    df: DataFrame,
    id_column: str,
    build_writers: Callable[[DataFrame], Sequence[DataStreamWriter]],
) -> None:
    """Replay a table through a streaming job. Rows are batched by a hash of their ID, so many arrive late."""
    spark = df.sparkSession
    landing_dir = new_scratch_folder(spark, "landing")
    bucketed_df = df.withColumn(
        "slot", pmod(xxhash64(id_column), lit(REPLAY_ROUNDS * BATCHES_PER_ROUND))
    )
    for round_index in range(REPLAY_ROUNDS):
        round_dir = f"{landing_dir}/wave-{round_index}"
        bucketed_df.filter(
            floor(col("slot") / BATCHES_PER_ROUND) == round_index
        ).write.partitionBy("slot").parquet(round_dir)
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", _files_per_batch(df, round_dir)
        )
        run_available_now(
            *build_writers(reader.parquet(landing_dir, recursiveFileLookup=True))
        )


def replay_delivery(
    records_df: DataFrame, build_writer: Callable[[str, int], DataStreamWriter]
) -> None:
    """Replay one feed's records as CSV files. ``build_writer`` receives the landing folder and files per batch."""
    landing_dir = new_scratch_folder(records_df.sparkSession, "landing")
    parts_df = split_into_parts(records_df, min_parts=REPLAY_ROUNDS)
    for round_index in range(REPLAY_ROUNDS):
        round_dir = f"{landing_dir}/wave-{round_index}"
        write_parts(
            parts_df.filter(pmod("part", lit(REPLAY_ROUNDS)) == round_index), round_dir
        )
        run_available_now(
            build_writer(landing_dir, _files_per_batch(records_df, round_dir))
        )


def _files_per_batch(df: DataFrame, folder: str) -> int:
    files = (
        df.sparkSession.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .inputFiles()
    )
    return max(1, len(files) // BATCHES_PER_ROUND)
