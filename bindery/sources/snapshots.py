"""Atomic, versioned publishing of multiple Parquet tables.

Each job writes its tables to a unique folder and commits them by creating a small versioned manifest.
Readers use the latest manifest, so they never see partial writes or mixed output from concurrent jobs. Files
are never overwritten or deleted; orphan files from a failed job are harmless because no manifest lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from copy import deepcopy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bindery.sources.files import Folder
from bindery.sources.tables import create_inline_table

MAX_PARTS = 16
# A part is compacted with the newer parts only if its size is at most this multiple of their combined size.
_MERGE_RATIO = 2

WriteListener = Callable[[str], None]


class NotPublishedError(LookupError):
    """Raised when the requested table or version has not been published."""


class Snapshot:
    """One version of a set of tables. Version 0 is the empty state before anything is published."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = str(root)
        self.version: int = manifest["version"]
        self.properties: dict[str, Any] = manifest["properties"]
        self._tables: dict[str, Any] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the table's Parquet folders, or an empty list if the table does not exist."""
        parts = self._tables[name]["parts"] if name in self else {}
        return [f"{self.root}/{path}" for path in parts.values()]

    def read(self, name: str, empty_schema: str | None = None) -> DataFrame:
        """Read all parts of a table. A missing table raises, or reads as empty if ``empty_schema`` is given."""
        if name not in self:
            if empty_schema:
                return create_inline_table(self.spark, [], empty_schema)
            raise NotPublishedError(
                f"No table {name} has been published in {self.root}"
            )
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*self.paths(name))

    def draft(self, on_written: WriteListener | None = None) -> DraftSnapshot:
        """Create a draft of the next version, which inherits every table it does not overwrite."""
        manifest = {
            "version": self.version + 1,
            "properties": {},
            "tables": deepcopy(self._tables),
        }
        return DraftSnapshot(self.spark, self.root, manifest, on_written)


class DraftSnapshot(Snapshot):
    """An uncommitted snapshot. It can be read and validated, but is invisible to other readers until ``publish``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest: dict[str, Any],
        on_written: WriteListener | None,
    ):
        super().__init__(spark, root, manifest)
        self._folder = f"data/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        self._on_written = on_written

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        self._tables.pop(name, None)
        return self.write_part(name, "all", df)

    def write_part(
        self,
        name: str,
        part: str,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add or replace one named part of a table using the given writer options, and read that part back."""
        path = f"{self._folder}/{name}/{part}"
        df.write.options(**(options or {})).parquet(f"{self.root}/{path}")
        table_metadata = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        table_metadata["parts"][part] = path
        if self._on_written:
            self._on_written(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{path}")

    def append(
        self,
        name: str,
        df: DataFrame,
        compact: Callable[
            [DataFrame, bool], DataFrame
        ] = lambda df, is_full_compaction: df,
        max_parts: int = MAX_PARTS,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append rows to a table and read them back. Call at most once per table in each draft.

        Once a table has ``max_parts`` parts, its newest parts are first compacted by ``compact``, which also
        receives a full-compaction flag. Large old parts are skipped until the newer parts reach a comparable size.
        """
        paths = self.paths(name)
        if len(paths) >= max_parts:
            sizes = [Folder(self.spark, path).size() for path in paths]
            merge_start = len(sizes) - 2
            while merge_start and sizes[merge_start - 1] <= _MERGE_RATIO * sum(
                sizes[merge_start:]
            ):
                merge_start -= 1
            recent_parts_df = self.spark.read.schema(df.schema).parquet(
                *paths[merge_start:]
            )
            self._tables[name]["parts"] = dict(
                list(self._tables[name]["parts"].items())[:merge_start]
            )
            self.write_part(
                name,
                f"before-{self.version}",
                compact(recent_parts_df, merge_start == 0),
                options,
            )
        return self.write_part(name, f"version-{self.version}", df, options)

    def publish(self, **properties: Any) -> Snapshot:
        """Commit this version. Raises ``FileExistsError`` if another job published first."""
        manifest = {
            "version": self.version,
            "properties": properties,
            "tables": self._tables,
        }
        _manifest_folder(self.spark, self.root).create_json(
            f"{self.version:010d}.json", manifest
        )
        return Snapshot(self.spark, self.root, manifest)


def open_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot:
    """Open the latest published snapshot under ``root``, or the given ``version``."""
    manifest_folder = _manifest_folder(spark, root)
    file_names = [
        name
        for name in manifest_folder.json_files()
        if version is None or name == f"{version:010d}.json"
    ]
    if version and not file_names:
        raise NotPublishedError(f"No version {version} has been published in {root}")
    manifest = (
        manifest_folder.read_json(file_names[-1])
        if file_names
        else {"version": 0, "properties": {}, "tables": {}}
    )
    return Snapshot(spark, root, manifest)


def _manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/manifests")
