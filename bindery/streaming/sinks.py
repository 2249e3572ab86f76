"""Exactly-once sinks for the streaming jobs, and a runner that uses the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bindery.sources.snapshots import DraftSnapshot, open_snapshot

BatchUpdate = Callable[[DataFrame, DraftSnapshot], None]

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for the session's future streaming queries, unless a provider is already set."""
    if spark.conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass", None) is None:
        spark.conf.set(f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER)
        spark.conf.set(
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )


def append_to_table(stream_df: DataFrame, root: str, name: str) -> DataStreamWriter:
    """Append a stream to the Parquet table ``root/name``. Spark's file sink commits each micro-batch exactly once."""
    options = {
        "path": f"{root}/{name}",
        "checkpointLocation": f"{root}/progress/{name}",
    }
    return stream_df.writeStream.format("parquet").options(**options)


def update_snapshot(
    stream_df: DataFrame, root: str, process_batch: BatchUpdate
) -> DataStreamWriter:
    """Apply each micro-batch to the tables under ``root`` with ``process_batch``, then publish them atomically."""
    return stream_df.writeStream.foreachBatch(
        make_batch_publisher(root, process_batch)
    ).option("checkpointLocation", f"{root}/progress")


def make_batch_publisher(
    root: str, process_batch: BatchUpdate
) -> Callable[[DataFrame, int], None]:
    """Build an idempotent ``foreachBatch`` function that commits the batch ID with the tables to detect replays."""
    snapshot = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        snapshot = snapshot or open_snapshot(batch_df.sparkSession, root)
        if batch_id <= snapshot.properties.get("batch_id", -1):
            # Upstream stateful operators commit their state only if the replayed batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = snapshot.draft()
        process_batch(batch_df, draft)
        snapshot = draft.publish(batch_id=batch_id)

    return publish_batch


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
