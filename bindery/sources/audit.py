"""Append-only audit tables with one row per job run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from bindery.schemas import MAX_ERROR_LENGTH
from bindery.sources.files import Folder
from bindery.sources.tables import create_inline_table


@dataclass
class Run:
    """Context manager for an active run. On exit, it logs ``results`` or marks the run as failed with the error."""

    id: int
    opened: dict[str, Any]
    close: Callable[..., None]
    results: dict[str, Any] = field(default_factory=dict)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.close(**self.results)
        else:
            self.close(
                status="failed",
                error_message=f"{error_type.__name__}: {error}"[:MAX_ERROR_LENGTH],
            )


class RunLog:
    """A JSON audit log that appends one record when a run starts and another when it ends.

    Records are immutable, so a killed job cannot corrupt the log; its run remains open indefinitely.
    The first column of ``schema`` is the run id.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        open_status: str,
        done_status: str,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._id_column = self._columns[0]
        self._open_status = open_status
        self._done_status = done_status

    def open(self, **fields: Any) -> Run:
        """Assign the next run id and record the start of the run."""
        run_id = 1 + max(
            (int(name.partition("-")[0]) for name in self._folder.json_files()),
            default=0,
        )
        start_record = {
            self._id_column: run_id,
            **fields,
            "status": self._open_status,
            "started_at": utc_now(),
        }
        self._folder.create_json(f"{run_id:010d}-opened.json", start_record)

        def close_run(**outcome: Any) -> None:
            end_record = {
                **start_record,
                "status": self._done_status,
                "finished_at": utc_now(),
                **outcome,
            }
            self._folder.create_json(f"{run_id:010d}-closed.json", end_record)

        return Run(run_id, start_record, close_run)

    def row_of(self, run: Run) -> DataFrame:
        """Return an active run and its current results as a single-row DataFrame."""
        record = {
            **run.opened,
            **run.results,
            "started_at": datetime.fromisoformat(run.opened["started_at"]),
        }
        return create_inline_table(
            self._spark, [[record.get(name) for name in self._columns]], self._schema
        )

    def table(self) -> DataFrame:
        """Return the latest record for each run as of this call."""
        if not self._folder.exists():
            return create_inline_table(self._spark, [], self._schema)
        records = self._spark.read.schema(self._schema).json(
            self._folder.location, mode="FAILFAST"
        )
        latest_record = max_by(struct("*"), col("finished_at").isNotNull())
        return (
            records.groupBy(self._id_column)
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string that Spark can parse as ``timestamp_ntz``."""
    return (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )
