"""Tests for partitioning texts across training tasks."""

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from bindery.llm.context_mixing import build_training_shards
from bindery.llm.documents import row_key, valid_utf8_text
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import rows


def test_duplicate_rows_are_balanced_across_shards_without_data_loss(spark):
    corpus = [(doc_id, generate_text(doc_id, 15)) for doc_id in range(1000)] + [
        (None, generate_text(5000, 15))
    ] * 1000
    texts_df = create_documents_df(spark, corpus).select(row_key(), valid_utf8_text())
    sharded_rows, coalesced_rows = (
        rows(
            build_training_shards(input_df, 20_000).select(
                spark_partition_id(), "draw", col("text").cast("string")
            )
        )
        for input_df in (texts_df, texts_df.coalesce(1))
    )
    assert sharded_rows == coalesced_rows and Counter(
        text for *_, text in sharded_rows
    ) == Counter(text for _, text in corpus)
    shard_sizes = Counter(shard for shard, *_ in sharded_rows)
    assert max(shard_sizes.values()) < 1.5 * len(corpus) / len(shard_sizes)
