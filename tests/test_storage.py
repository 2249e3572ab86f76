"""Tests for snapshots, keyed tables, run logs and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from bindery.sources.audit import RunLog
from bindery.sources.keyed_tables import KeyedTable
from bindery.sources.scratch import (
    Scratch,
    checkpoint,
    estimated_bytes,
    new_scratch_folder,
    get_checkpoint_folder,
    write_table,
)
from bindery.sources.snapshots import NotPublishedError, open_snapshot
from bindery.sources.tables import create_inline_table
from tests.support import rows


def test_publish_is_atomic_and_retains_old_versions(spark, tmp_path):
    first_draft = open_snapshot(spark, tmp_path).draft()
    first_draft.write("a", spark.range(1))
    first_draft.write("b", spark.range(2))
    assert "a" not in open_snapshot(spark, tmp_path)

    second_draft = first_draft.publish().draft()
    second_draft.write("a", spark.range(3))
    assert open_snapshot(spark, tmp_path).read("a").count() == 1
    second_draft.publish()

    assert [open_snapshot(spark, tmp_path).read(name).count() for name in "ab"] == [
        3,
        2,
    ]
    assert open_snapshot(spark, tmp_path, version=1).read("a").count() == 1
    with pytest.raises(NotPublishedError):
        open_snapshot(spark, tmp_path, version=3)


def test_conflicting_concurrent_publish_is_rejected(spark, tmp_path):
    first_draft, second_draft = (
        open_snapshot(spark, tmp_path).draft() for _ in range(2)
    )
    first_draft.write("a", spark.range(1))
    second_draft.write("a", spark.range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert open_snapshot(spark, tmp_path).read("a").count() == 1


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable("totals", "key string, total bigint", ("key",), max_parts=3)
    snapshot = open_snapshot(spark, tmp_path)
    for step in range(7):
        draft = snapshot.draft()
        if step == 2:
            table.upsert(
                draft,
                create_inline_table(spark, [("k0", None), ("k1", 50)], table.schema),
                col("total").isNull(),
            )
        else:
            table.add(
                draft,
                create_inline_table(
                    spark, [("all", 1), ("all", 1), (f"k{step}", step)], table.schema
                ),
            )
        snapshot = draft.publish()
        assert len(snapshot.paths(table.name)) <= 3
    assert dict(rows(table.read(snapshot))) == {
        "all": 12,
        "k1": 50,
        "k3": 3,
        "k4": 4,
        "k5": 5,
        "k6": 6,
    }


def test_small_upserts_do_not_rewrite_large_base_and_compaction_preserves_deletes(
    spark, tmp_path
):
    table = KeyedTable("totals", "key bigint, total bigint", ("key",), max_parts=3)
    draft = open_snapshot(spark, tmp_path).draft()
    table.upsert(draft, spark.range(20_000).selectExpr("id AS key", "id AS total"))
    (base_path,) = draft.paths(table.name)
    for key in range(5):
        draft = draft.publish().draft()
        table.upsert(
            draft,
            create_inline_table(spark, [(key, 0)], table.schema),
            delete_if=lit(True),
        )
    assert draft.paths(table.name)[0] == base_path and len(draft.paths(table.name)) <= 3
    assert table.read(draft).count() == 19_995


def test_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    with Scratch(spark) as scratch:
        intermediate = scratch.table(spark.range(3), "step")
        result = scratch.result(intermediate.filter("id > 0"), "result")
        files = [Path(urlparse(file).path) for file in intermediate.inputFiles()]
        assert all(file.exists() for file in files)
    assert result.count() == 2 and not any(file.exists() for file in files)


def test_run_log_records_finished_failed_and_abandoned_runs(spark, tmp_path):
    timestamp_fields = "started_at timestamp_ntz, finished_at timestamp_ntz"
    schema = f"id bigint, status string, total bigint, error_message string, {timestamp_fields}"
    log = RunLog(spark, tmp_path / "log", schema, "running", "done")
    assert log.table().isEmpty()
    with log.open(total=0) as run:
        run.results["total"] = 5
    with pytest.raises(ValueError), log.open(total=0) as run:
        run.results["total"] = 6
        raise ValueError("long " * 500)
    log.open(total=0)

    actual = log.table().selectExpr(
        "id", "status", "total", "length(error_message)", "finished_at >= started_at"
    )
    assert rows(actual) == [
        (1, "done", 5, None, True),
        (2, "failed", 0, 1000, True),
        (3, "running", 0, None, None),
    ]


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert new_scratch_folder(spark, "x").startswith(get_checkpoint_folder(spark))


def test_checkpoint_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    existing = write_table(spark.range(3), "numbers", str(tmp_path))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), "numbers", str(tmp_path))
    assert existing.count() == 3


def test_checkpoint_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(10)
    for _ in range(10):
        df = checkpoint(df.join(df.distinct(), "id"))
    assert df.count() == 10
    assert estimated_bytes(df) < 10**100
