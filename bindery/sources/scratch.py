"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bindery.session import session_settings
from bindery.sources.files import Folder

# Size estimates above one exabyte are unrealistic for any table.
_MAX_PLAUSIBLE_SIZE_ESTIMATE = 10**18
# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step job needs only as much
    disk space as its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(table for table, _ in self._tables))

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize rows as a temporary table that is deleted when the context exits."""
        path = new_scratch_folder(self._spark, name)
        table = self._write(rows, path)
        self._tables.append((table, path))
        return table

    def result(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize rows as a table that outlives the context and is deleted when the application exits."""
        return self._write(rows, new_scratch_folder(self._spark, name))

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early, as recommended in loops. DataFrames not created by ``table`` are ignored."""
        ids_to_release = {id(table) for table in tables}
        for table, path in self._tables:
            if id(table) in ids_to_release:
                Folder(self._spark, path).remove()
        self._tables = [
            (table, path)
            for table, path in self._tables
            if id(table) not in ids_to_release
        ]

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="bindery-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with narrow rows and truncate its lineage.

    The optimizer multiplies size estimates at every join, and checkpoints inherit them, so in a loop they
    would grow until planning stalls. A DataFrame with an implausibly large estimate is written as a table instead.
    """
    if estimated_bytes(rows) > _MAX_PLAUSIBLE_SIZE_ESTIMATE:
        return write_table(rows, "checkpoint")
    return transient_checkpoint(rows)


def transient_checkpoint(rows: DataFrame) -> DataFrame:
    """Always create a native checkpoint, which Spark's ContextCleaner can delete after use.

    Jobs that run indefinitely depend on this cleanup.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


def write_table(rows: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a new Parquet table ``name`` under ``target`` (scratch storage by default) and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    Raises an error if the table already exists; nothing is overwritten.
    """
    spark = rows.sparkSession
    path = f"{target}/{name}" if target else new_scratch_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the plan is an unfiltered file scan, for which ``estimated_bytes`` is reasonably accurate."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


@cache
def _application_folder(shared: str) -> str:
    return Folder(SparkSession.active(), shared).create_temporary("bindery")
