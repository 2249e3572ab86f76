"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bindery.operators.joins import ROWS_PER_SHARD_CONFIG_KEY
from bindery.schemas import (
    FEED_RECORD_SCHEMA,
    FEEDS,
    INGESTION_RUN_SCHEMA,
    MODEL_TABLE_SCHEMAS,
    OPERATIONS_TABLE_SCHEMAS,
)

# Exercise the large-dataset code paths on small inputs: disable auto broadcast joins and lower the hot-key threshold.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SHARD_CONFIG_KEY: "20",
}
EXPORT_SCHEMAS = {
    "ingestion_run": INGESTION_RUN_SCHEMA,
    "feed_record": FEED_RECORD_SCHEMA,
    **{feed.staging_table: feed.staging_schema for feed in FEEDS},
    **{
        f"core_{name}": schema
        for name, schema in MODEL_TABLE_SCHEMAS.items()
        if name != "publisher"
    },
    **{f"ops_{name}": schema for name, schema in OPERATIONS_TABLE_SCHEMAS.items()},
}


def make_isbn(number: int) -> str:
    """Build a valid ISBN-10 by zero-padding ``number`` to nine digits and appending the check digit."""
    digits = f"{number:09d}"
    return (
        digits
        + "0123456789X"[
            sum(weight * int(digit) for weight, digit in enumerate(digits, start=1))
            % 11
        ]
    )


def create_arrow_table(records: Iterable[Mapping], ddl: str) -> pa.Table:
    """Create an Arrow table from dicts and a DDL schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(ddl)))


def write_export(export_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each export table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def run_sql(
    export_dir: str, query: str, tables: Iterable[str] = EXPORT_SCHEMAS
) -> list[dict]:
    """Run a DuckDB query against the tables in an export directory."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Compare as multisets on the expected columns. Floats use a tolerance because summation order can vary."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    actual_rows, expected_rows = (
        sort_rows(tuple(row[col] for col in columns) for row in data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def row_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` in a ``with`` block, using the Spark event log."""
    metric_labels = {
        "input.recordsRead": "read",
        "shuffle.write.recordsWritten": "shuffled",
        "output.recordsWritten": "written",
    }
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    row_counts = Counter()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield row_counts
        listener_bus.waitUntilEmpty()
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                for accumulator in json.loads(line)["Stage Info"]["Accumulables"]:
                    if label := metric_labels.get(
                        accumulator.get("Name", "").removeprefix("internal.metrics.")
                    ):
                        row_counts[label] += accumulator["Value"]
