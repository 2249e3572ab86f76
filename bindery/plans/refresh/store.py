"""Refresh the model: validate and resolve one run of each feed, check constraints, and publish the result."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.operators.constraints import enforce
from bindery.plans.normalize.tables import write_model
from bindery.plans.quality.audit_trail import check_refresh_audit
from bindery.plans.quality.integrity import check_before_publishing
from bindery.plans.refresh.issue_log import (
    ISSUE_TABLE,
    merge_audit_counts,
    count_rows_per_run,
    replace_issues,
)
from bindery.plans.resolve.resolution import resolve_feeds
from bindery.schemas import FEEDS, RATINGS, TRANSFORMATION_RUN_SCHEMA, Feed
from bindery.session import run_concurrently
from bindery.sources.audit import RunLog
from bindery.sources.snapshots import (
    DraftSnapshot,
    Snapshot,
    WriteListener,
    open_snapshot,
)
from bindery.sources.tables import FeedRows, Model, RunIds, Staging

_COUNT_TABLE = "ingestion_run_counts"


class RunNotLoadedError(ValueError):
    """Raised when an input run of a refresh is missing, unfinished, failed or belongs to another feed."""


@dataclass(frozen=True)
class Publication:
    """A snapshot of the model, issue log and rejected row counts produced by one refresh."""

    snapshot: Snapshot

    @cached_property
    def model(self) -> Model:
        return Model(cache(self.snapshot.read))

    @property
    def issues(self) -> DataFrame:
        """The issues of every run that has ever been refreshed."""
        return self.snapshot.read(ISSUE_TABLE)

    @property
    def run_ids(self) -> RunIds:
        """The IDs of the ingestion runs that the model was built from."""
        return {feed: self.snapshot.properties[feed.run_column] for feed in FEEDS}

    def ingestion_audit(self, staging: Staging) -> DataFrame:
        """Return the ingestion audit with each run's rejected row count, as recorded by refreshes."""
        return merge_audit_counts(staging.runs, self.snapshot.read(_COUNT_TABLE))


class ModelStore:
    """Versioned storage for the model under ``root``, with an audit log of all refresh attempts."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._location = f"{root}/model"
        self._log = RunLog(
            spark,
            f"{root}/audit/transformation_run",
            TRANSFORMATION_RUN_SCHEMA,
            "running",
            "succeeded",
        )

    def published(self, version: int | None = None) -> Publication:
        """Return the given published version, or the current one by default. Later refreshes do not affect it."""
        return Publication(open_snapshot(self._spark, self._location, version))

    def transformation_runs(self) -> DataFrame:
        """Return one audit row per refresh attempt."""
        return self._log.table()

    def refresh(
        self,
        staging: Staging,
        run_ids: Mapping[Feed, int] | None = None,
        current_year: int | None = None,
        on_written: WriteListener | None = None,
    ) -> Publication:
        """Replace the whole model atomically. On any error, the previous version stays live and the error propagates.

        Nothing is published unless the model, the new issues and the audit row meet all their constraints.
        Feeds missing from ``run_ids`` use their latest loaded run. ``current_year`` bounds publication years
        and defaults to the system clock's year. ``on_written`` is called with each table's name after it is written.
        """
        input_run_ids = resolve_run_ids(staging, run_ids or {})
        lineage = {feed.run_column: run_id for feed, run_id in input_run_ids.items()}
        with self._log.open(**lineage, books_loaded=0, ratings_loaded=0) as run:
            draft = self.published().snapshot.draft(on_written)
            feeds = staging.feed_rows(input_run_ids)
            resolution = resolve_feeds(feeds, current_year or date.today().year)

            def build_model() -> None:
                write_model(resolution, draft.write)
                model = Publication(draft).model
                enforce(check_before_publishing(model, feeds[RATINGS]))
                run.results.update(
                    books_loaded=model["book"].count(),
                    ratings_loaded=model["rating"].count(),
                )

            def log_issues() -> None:
                issues = replace_issues(draft, input_run_ids, resolution)
                enforce(
                    check_refresh_audit(staging.runs, self._log.row_of(run), issues)
                )
                _replace_counts(draft, feeds, input_run_ids)

            run_concurrently(self._spark, [build_model, log_issues])
            return Publication(draft.publish(transformation_run_id=run.id, **lineage))


def resolve_run_ids(staging: Staging, requested: Mapping[Feed, int]) -> RunIds:
    """Return the requested run IDs, defaulting to the current ones. Each must be a successful load of its feed."""
    current = staging.current_runs()
    run_ids = {**current, **requested}
    for feed, run_id in run_ids.items():
        if run_id is None:
            raise RunNotLoadedError(f"No load of {feed.source_name} has finished")
        if (
            run_id != current[feed]
            and staging.loaded_runs(feed)
            .filter(col("ingestion_run_id") == run_id)
            .isEmpty()
        ):
            raise RunNotLoadedError(
                f"Run {run_id} is not a finished load of {feed.source_name}"
            )
    return run_ids


def _replace_counts(draft: DraftSnapshot, feeds: FeedRows, run_ids: RunIds) -> None:
    counts = count_rows_per_run(feeds, run_ids, draft.read(ISSUE_TABLE))
    if _COUNT_TABLE in draft:
        counts = counts.unionByName(
            draft.read(_COUNT_TABLE).filter(
                ~col("ingestion_run_id").isin(*run_ids.values())
            )
        )
    draft.write(_COUNT_TABLE, counts)
