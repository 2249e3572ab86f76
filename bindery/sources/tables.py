"""Accessors for the staging and model tables, and readers for their Parquet exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bindery.schemas import (
    FEED_RECORD_SCHEMA,
    FEEDS,
    INGESTION_RUN_SCHEMA,
    MODEL_TABLE_SCHEMAS,
    OPERATIONS_TABLE_SCHEMAS,
    Feed,
)

# Queries over an export use this as the current year, so that their results are reproducible.
EXPORT_YEAR = 2025

RunIds = Mapping[Feed, int | None]
FeedRows = Mapping[Feed, DataFrame]


@dataclass(frozen=True)
class Staging:
    """The ingestion audit table and the staged rows of every run. Each run is a full snapshot of its feed."""

    runs: DataFrame
    table: Callable[[Feed], DataFrame]

    def loaded_runs(self, feed: Feed) -> DataFrame:
        """Return the ``ingestion_run_id`` of each successful load of a feed."""
        is_loaded = (col("source_name") == feed.source_name) & (
            col("status") == "loaded"
        )
        return self.runs.where(is_loaded).select("ingestion_run_id")

    def recent_runs(self, feed: Feed) -> tuple[int | None, int | None]:
        """Return a feed's two highest loaded run IDs in descending order, padded with None."""
        latest_runs = self.loaded_runs(feed).orderBy(desc("ingestion_run_id")).take(2)
        current, previous, *_ = [row.ingestion_run_id for row in latest_runs] + [
            None,
            None,
        ]
        return current, previous

    def current_runs(self) -> RunIds:
        """Return each feed's highest loaded run ID, or None. Newer failed and unfinished runs are ignored."""
        max_run_ids = [
            F.max(when(col("source_name") == feed.source_name, col("ingestion_run_id")))
            for feed in FEEDS
        ]
        return dict(
            zip(
                FEEDS,
                self.runs.where(col("status") == "loaded").agg(*max_run_ids).first(),
            )
        )

    def previous_runs(self) -> RunIds:
        """Return each feed's second-highest loaded run ID, falling back to the current one."""
        runs_by_feed = {feed: self.recent_runs(feed) for feed in FEEDS}
        return {
            feed: current if previous is None else previous
            for feed, (current, previous) in runs_by_feed.items()
        }

    def run_rows(self, feed: Feed, run_id: int | None) -> DataFrame:
        """Return one run's rows (empty if ``run_id`` is None). The literal filter lets the scan prune other runs."""
        return self.table(feed).where(col("ingestion_run_id") == lit(run_id))

    def feed_rows(self, run_ids: RunIds | None = None) -> FeedRows:
        """Return the rows of one run per feed, defaulting to the current runs."""
        return {
            feed: self.run_rows(feed, run_id)
            for feed, run_id in (run_ids or self.current_runs()).items()
        }

    def current_rows(self, feed: Feed) -> DataFrame:
        """Return the rows of a feed's latest loaded run."""
        return self.run_rows(feed, self.recent_runs(feed)[0])


@dataclass(frozen=True)
class Model:
    """The tables of the normalized model, accessed by name (``model["book"]``) and opened lazily."""

    table: Callable[[str], DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def read_staging(spark: SparkSession, folder: str) -> Staging:
    """Read ``ingestion_run.parquet`` and the three ``stg_*.parquet`` tables from an export folder."""
    return Staging(
        runs=_read_parquet(spark, folder, "ingestion_run", INGESTION_RUN_SCHEMA),
        table=cache(
            lambda feed: _read_parquet(
                spark, folder, feed.staging_table, feed.staging_schema
            )
        ),
    )


def read_model(spark: SparkSession, folder: str) -> Model:
    """Read the ``core_*.parquet`` tables from an export folder. No integrity constraints are assumed."""
    return Model(
        cache(
            lambda name: _read_parquet(
                spark, folder, f"core_{name}", MODEL_TABLE_SCHEMAS[name]
            )
        )
    )


def read_operations(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``ops_<name>.parquet`` from an export of a site's audit, staging and issue log tables."""
    return _read_parquet(spark, folder, f"ops_{name}", OPERATIONS_TABLE_SCHEMAS[name])


def read_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``feed_record.parquet``, which stores a feed delivery as one row per CSV record."""
    return _read_parquet(spark, folder, "feed_record", FEED_RECORD_SCHEMA)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def _read_parquet(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
