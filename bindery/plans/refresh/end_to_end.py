"""End-to-end pipeline from CSV deliveries to a validated, published model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from bindery.plans.ingest.loader import Delivery, StagingArea
from bindery.plans.quality.report import build_quality_report
from bindery.plans.refresh.store import ModelStore, Publication
from bindery.schemas import Feed
from bindery.sources.scratch import write_table


def load_and_refresh(
    spark: SparkSession,
    deliveries: Mapping[Feed, Delivery],
    root: str,
    current_year: int | None = None,
) -> Publication:
    """Stage the deliveries under ``root``, refresh the model from them and write its quality report.

    A feed without a delivery uses its current run. The report is written to ``quality_report/version=N``.
    """
    staging_area = StagingArea(spark, root)
    run_ids = staging_area.load(deliveries)
    staging = staging_area.read()
    published = ModelStore(spark, root).refresh(staging, run_ids, current_year)
    report = build_quality_report(
        staging, published.model, published.issues, published.run_ids
    )
    write_table(report, f"quality_report/version={published.snapshot.version}", root)
    return published
