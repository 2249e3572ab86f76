"""Archive the staged rows and issues of ingestion runs that are no longer needed, without data loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from bindery.operators.joins import lookup_join
from bindery.schemas import FEEDS
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint
from bindery.sources.snapshots import DraftSnapshot, Snapshot

_RUN_ID = "ingestion_run_id"


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived copy does not match the source rows. The live table is left unchanged."""


def archive_table_name(table: str) -> str:
    """Return the archive table name for a live table."""
    return f"archived_{table}"


def find_archivable_runs(loads: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Return the IDs of loaded or failed ingestion runs that are no longer in use.

    Excludes each source's latest loaded run and the inputs of running refreshes and of the last successful refresh.
    """
    status = col("status")
    finished = loads.groupBy(_RUN_ID).agg(
        bool_and(status.isin("loaded", "failed").eqNullSafe(True)).alias("ended")
    )
    loaded = loads.filter((status == "loaded") & col("source_name").isNotNull())
    current = (
        loaded.groupBy("source_name").agg(F.max(_RUN_ID).alias(_RUN_ID)).select(_RUN_ID)
    )
    last_success = (
        refreshes.filter(status == "succeeded")
        .agg(F.max("transformation_run_id"))
        .first()[0]
    )
    in_use = (status == "running") | (status == "succeeded") & (
        col("transformation_run_id") == lit(last_success)
    )
    inputs = refreshes.filter(in_use).select(
        explode(array([feed.run_column for feed in FEEDS])).alias(_RUN_ID)
    )
    return (
        finished.filter("ended")
        .select(_RUN_ID)
        .join(current.union(inputs), _RUN_ID, "left_anti")
    )


def archive_runs(
    snapshot: Snapshot, tables: Sequence[str], runs: DataFrame
) -> Snapshot:
    """Move all rows of the given runs from each live table to its archive.

    The copy is read back and verified, then both tables are committed atomically, so each row is always in
    exactly one of them. If there is nothing to move, nothing is written. Files of earlier versions are retained.
    """
    draft, runs = snapshot.draft(), checkpoint(runs)
    moved = run_concurrently(
        snapshot.spark,
        [partial(_move_to_archive, draft, table, runs) for table in tables],
    )
    return draft.publish(**snapshot.properties) if any(moved) else snapshot


def _move_to_archive(draft: DraftSnapshot, table: str, runs: DataFrame) -> bool:
    live = draft.read(table)
    keyed = live.select(_RUN_ID, struct("*").alias("row"))
    to_archive = lookup_join(
        keyed, runs, _RUN_ID, spread_by="row", how="left_semi"
    ).select("row.*")
    to_retain = lookup_join(
        keyed, runs, _RUN_ID, spread_by="row", how="left_anti"
    ).select("row.*")
    count, checksum = _compute_signature(to_archive)
    if count:
        archived = draft.write_part(
            archive_table_name(table), f"version-{draft.version}", to_archive
        )
        if _compute_signature(archived) != (count, checksum):
            raise ArchiveMismatchError(
                f"The archive of {table} does not hold the {count} rows that were to be moved"
            )
        draft.write(table, to_retain)
    return count > 0


def _compute_signature(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum that is sensitive to duplicates."""
    return tuple(
        df.agg(
            F.count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)"))
        ).first()
    )
