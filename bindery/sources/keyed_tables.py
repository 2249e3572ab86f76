"""Snapshot tables that support upserts by key without a full rewrite for each change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64
from pyspark.sql.types import StructType

from bindery.functions.scores import sum_columns
from bindery.operators.joins import broadcast_if_small, is_broadcastable_by_file_size
from bindery.operators.ranking import first_per_group
from bindery.sources.snapshots import MAX_PARTS, DraftSnapshot, Snapshot

# Maximum number of keys to push down to the Parquet reader, which then skips pages that cannot contain them.
MAX_LOOKUP_KEYS = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Writes append only the changed rows, and reads select the latest version of each key. Rows are sorted by
    a hash of ``sought_by`` (all ``keys`` by default), so point lookups read only a few Parquet pages.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    sought_by: tuple[str, ...] = ()
    max_parts: int = MAX_PARTS

    def read(
        self, snapshot: Snapshot, key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to the materialized ``key_filter`` on its key columns."""
        history = snapshot.read(
            self.name, f"{self.schema}, _version bigint, _deleted boolean"
        )
        if key_filter is not None:
            lookup_keys = key_filter.select(
                *(key for key in self.keys if key in key_filter.columns)
            )
            if self.name in snapshot and not is_broadcastable_by_file_size(history):
                key_hashes = (
                    lookup_keys.select(self._slot())
                    .distinct()
                    .take(MAX_LOOKUP_KEYS + 1)
                )
                if len(key_hashes) <= MAX_LOOKUP_KEYS:
                    history = history.filter(
                        " OR ".join(f"_slot = {key_hash}" for (key_hash,) in key_hashes)
                        or "false"
                    )
                lookup_keys = broadcast_if_small(lookup_keys)
            history = history.join(lookup_keys, lookup_keys.columns, "left_semi")
        if len(snapshot.paths(self.name)) > 1:
            history = self._newest(history)
        return history.filter(~col("_deleted")).select(*self._columns())

    def upsert(
        self, draft: DraftSnapshot, updates: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key. Call at most once per draft.

        ``updates`` is read twice because the sort samples it first.
        """

        def compact(parts: DataFrame, whole: bool) -> DataFrame:
            return (
                self._newest(parts)
                .filter("NOT _deleted" if whole else "true")
                .orderBy("_slot")
            )

        changes = updates.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ),
            lit(draft.version).cast("bigint").alias("_version"),
            (lit(False) if delete_if is None else delete_if).alias("_deleted"),
            self._slot(),
        )
        draft.append(
            self.name,
            changes.orderBy("_slot"),
            compact,
            self.max_parts,
            _SMALL_PAGE_OPTIONS,
        )

    def add(self, draft: DraftSnapshot, increments: DataFrame) -> None:
        """Increment each key's counters, starting from zero for new keys. ``increments`` may contain duplicate keys."""
        counter_sums = sum_columns(
            *(name for name in self._columns() if name not in self.keys)
        )
        deltas = increments.groupBy(*self.keys).agg(*counter_sums)
        self.upsert(
            draft,
            self.read(draft, deltas)
            .unionByName(deltas)
            .groupBy(*self.keys)
            .agg(*counter_sums),
        )

    def _slot(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        return xxhash64(
            *(
                col(key).cast(schema[key].dataType)
                for key in self.sought_by or self.keys
            )
        ).alias("_slot")

    def _newest(self, history: DataFrame) -> DataFrame:
        return first_per_group(history, self.keys, [desc("_version")])

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
