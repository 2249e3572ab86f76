"""Staging loader. Every delivered record is stored as raw text so that invalid values can be audited later."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from bindery.schemas import OPERATIONS_TABLE_SCHEMAS, SHA256_PATTERN, Feed
from bindery.session import run_concurrently
from bindery.sources.audit import Run, RunLog
from bindery.sources.csv_feeds import (
    MalformedDeliveryError,
    fixed_splits,
    read_delivery,
)
from bindery.sources.csv_records import CsvDialect
from bindery.sources.files import Folder
from bindery.sources.snapshots import WriteListener
from bindery.sources.tables import Staging, create_inline_table

# Each run has its own range of staging ids, so it does not depend on what earlier or unfinished runs wrote.
IDS_PER_RUN = 10**13


@dataclass(frozen=True)
class Delivery:
    """A CSV file or folder of CSV files. A single file of up to 2 GB may include a checksum to verify."""

    location: str
    dialect: CsvDialect = CsvDialect()
    sha256: str | None = None

    def __post_init__(self) -> None:
        if self.sha256 is not None and not re.fullmatch(SHA256_PATTERN, self.sha256):
            raise ValueError("A SHA-256 digest has 64 hexadecimal digits")

    def verify(self, spark: SparkSession) -> None:
        """If a checksum is set, raise ``MalformedDeliveryError`` unless the delivery is one file that matches it."""
        if self.sha256 is not None:
            files = spark.read.format("binaryFile").load(
                self.location, recursiveFileLookup=True
            )
            if (
                len(files.inputFiles()) != 1
                or files.filter(sha2("content", 256) != self.sha256.lower()).count()
            ):
                raise MalformedDeliveryError(
                    f"{self.location} is not a file with the digest {self.sha256}"
                )


class StagingArea:
    """The three staging tables under ``root``, partitioned by run, and their ingestion audit log."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        schema = OPERATIONS_TABLE_SCHEMAS["ingestion_run"]
        self._log = RunLog(
            spark, f"{root}/audit/ingestion_run", schema, "loading", "loaded"
        )

    def load(
        self,
        deliveries: Mapping[Feed, Delivery],
        on_written: WriteListener | None = None,
    ) -> dict[Feed, int]:
        """Stage each delivery under a new run and return the run ids. Earlier runs are left unchanged.

        Runs are numbered in input order, then load concurrently and can fail independently.
        ``on_written`` is called with the staging table name after its rows are written, before the run is closed.
        """
        runs = {
            feed: self._log.open(
                source_name=feed.source_name,
                source_file=delivery.location,
                source_sha256=delivery.sha256,
                rows_loaded=0,
                rows_rejected=0,
            )
            for feed, delivery in deliveries.items()
        }
        load_tasks = [
            partial(self._stage, feed, deliveries[feed], run, on_written)
            for feed, run in runs.items()
        ]
        with fixed_splits(self._spark):
            run_concurrently(self._spark, load_tasks)
        return {feed: run.id for feed, run in runs.items()}

    def read(self) -> Staging:
        """Return the audit log and the staged rows, including their ``source_file`` and ``record_no``."""
        return Staging(self._log.table(), cache(self._table))

    def _stage(
        self, feed: Feed, delivery: Delivery, run: Run, on_written: WriteListener | None
    ) -> None:
        with run:
            delivery.verify(self._spark)
            records = read_delivery(
                self._spark, feed, delivery.location, delivery.dialect
            )
            staging_id = (col("position") + run.id * IDS_PER_RUN).alias(feed.id_column)
            staged = records.select(
                staging_id, "source_file", "record_no", *feed.raw_columns
            )
            partition_path = f"{self._location(feed)}/ingestion_run_id={run.id}"
            staged.write.parquet(partition_path)
            if on_written:
                on_written(feed.staging_table)
            run.results["rows_loaded"] = (
                self._spark.read.schema(staged.schema).parquet(partition_path).count()
            )

    def _table(self, feed: Feed) -> DataFrame:
        schema = f"{feed.staging_schema}, source_file string, record_no bigint"
        if not Folder(self._spark, self._location(feed)).exists():
            return create_inline_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._location(feed))

    def _location(self, feed: Feed) -> str:
        return f"{self._root}/staging/{feed.staging_table}"
