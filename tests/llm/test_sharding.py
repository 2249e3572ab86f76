"""Tests for external shuffle invariants, and for its Fisher-Yates step against an in-memory implementation."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from bindery.llm import queries
from bindery.llm.sharding import (
    fisher_yates,
    assign_random_buckets,
    shuffle_into_shards,
    draw_swap_index,
    write_shards,
)
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import get_physical_plan, rows


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert {sizes[shard] for shard in range(num_shards)} <= {
        len(assignments) // num_shards,
        len(assignments) // num_shards + 1,
    }


def test_fisher_yates_matches_in_memory_shuffle(spark):
    sizes_df = create_inline_table(
        spark, enumerate([1, 2, 3, 17, 2000]), "bucket long, size long"
    )
    steps_df = sizes_df.select(
        "bucket", explode(sequence(lit(0), col("size").cast("int") - 1)).alias("step")
    )
    permutations = {}
    for bucket, step, swap_index in rows(
        steps_df.withColumn("partner", draw_swap_index(7, col("bucket"), col("step")))
    ):
        permutation = permutations.setdefault(bucket, [])
        permutation.append(step)
        permutation[step], permutation[swap_index] = (
            permutation[swap_index],
            permutation[step],
        )
    assert rows(fisher_yates(sizes_df, 7)) == [
        (bucket, np.argsort(permutation).tolist())
        for bucket, permutation in permutations.items()
    ]


def test_bucket_permutations_are_uniformly_distributed(spark):
    sizes_df = spark.range(6000).select(col("id").alias("bucket"), lit(3).alias("size"))
    counts = [
        count for _, count in rows(fisher_yates(sizes_df, 0).groupBy("places").count())
    ]
    assert counts == pytest.approx([1000] * 6, abs=120)


@pytest.mark.parametrize("shards", [3, 40])
def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path, shards):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    written_df = write_shards(
        docs_df.withColumn("slot", lit("replaced")), shards, str(tmp_path / "shards")
    )
    assert rows(written_df, *docs_df.columns) == rows(docs_df)
    assert_shards_balanced_and_contiguous(rows(written_df, "shard", "slot"), shards)


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return rows(
            shuffle_into_shards(df, 7, seed, bucket_rows=1), "doc_id", "shard", "slot"
        )

    docs_df = spark.range(9000).select(
        col("id").alias("doc_id"), lit("one text").alias("text")
    )
    assignments = collect_assignments(docs_df, 1)
    assert (
        assignments
        == collect_assignments(docs_df.repartition(5), 1)
        != collect_assignments(docs_df, 2)
    )
    assert_shards_balanced_and_contiguous([row[1:] for row in assignments], 7)
    assert np.abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.05
    assert not re.search(
        "Python|Arrow", get_physical_plan(shuffle_into_shards(docs_df, 7))
    )


def test_duplicate_rows_and_ids_do_not_skew_buckets(spark):
    """One third of the rows are exact duplicates, and another third share an ID."""
    row_type = col("id") % 3
    skewed_df = spark.range(75_000).select(
        when(row_type < 2, row_type).otherwise(col("id")).alias("identity"),
        struct(when(row_type > 0, col("id")).alias("value")).alias("row"),
    )
    bucketed_df, sizes_df = assign_random_buckets(skewed_df, 75_000, 50, 0)
    assert rows(sizes_df) == rows(bucketed_df.groupBy("bucket").count())
    assert [size for _, size in rows(sizes_df)] == pytest.approx([1500] * 50, abs=200)
    assert rows(bucketed_df, "row.value") == rows(skewed_df, "row.value")


def test_duplicates_are_evenly_distributed_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [*((doc_id, "own") for doc_id in range(1200)), *[(None, "copy")] * 600]
    )
    columns = ("shard", "slot", *docs_df.columns)
    sharded_rows = rows(shuffle_into_shards(docs_df, 4), *columns)
    assert sharded_rows == rows(
        shuffle_into_shards(docs_df.repartition(5), 4), *columns
    )
    assert Counter(row[2:] for row in sharded_rows) == Counter(rows(docs_df))
    assert_shards_balanced_and_contiguous([row[:2] for row in sharded_rows], 4)
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id, *_ in sharded_rows if doc_id is None
    )
    assert list(duplicates_per_shard.values()) == pytest.approx([150] * 4, abs=45)


def test_empty_input_returns_no_rows(spark):
    assert write_shards(create_documents_df(spark, []), 4).isEmpty()


def test_query_reports_sizes_and_checksums(spark, tmp_path):
    create_documents_df(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.shuffled_shards(spark, str(tmp_path))
    assert rows(result_df.drop("shard")) == [
        (1, 18, 0x0E048D3E, "rows", 0, None),
        (2, 16, 0, "rows", 0, None),
    ]
