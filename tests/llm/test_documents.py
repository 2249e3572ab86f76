"""Tests for joining results back to documents by row key."""

import pytest
from pyspark.sql.functions import col, lit, sha1

from bindery.llm import documents as joining
from bindery.llm.documents import join_by_key, row_key, drop_rows_by_key
from bindery.sources.scratch import write_table
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import row_traffic, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "bitmap_words, most_shuffled", [(1 << 20, 400), (4, 800), (1, 2200)]
)
def test_bitmap_prefilter_reduces_shuffle_without_changing_results(
    spark, as_if_large, monkeypatch, how, bitmap_words, most_shuffled
):
    monkeypatch.setattr(joining, "_MAX_BITMAP_WORDS", bitmap_words)
    docs_df = create_documents_df(
        spark,
        [*((doc_id, "text") for doc_id in range(2000)), *make_edge_case_documents()],
    )
    keyed_df = write_table(docs_df.select(row_key(), "doc_id"), "keyed")
    lookup_df = write_table(
        keyed_df.filter("coalesce(doc_id, 0) < 40").selectExpr("key", "1 AS mark"),
        "marks",
    )
    with row_traffic(spark) as metrics:
        actual = rows(join_by_key(keyed_df, lookup_df, how).drop("key"))
    assert (
        actual == rows(keyed_df.join(lookup_df, "key", how).drop("key"))
        and metrics["shuffled"] < most_shuffled
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_drop_rows_by_key_keeps_other_rows_with_same_doc_id(spark, shared_id):
    text = sha1(col("id").cast("string")).alias("text")
    docs_df = spark.range(400_000).select(
        "id", lit(shared_id).cast("long").alias("doc_id"), text
    )
    drop_keys_df = write_table(
        docs_df.filter("id % 2 = 0").select(row_key()), "unwanted"
    )
    assert drop_rows_by_key(docs_df, drop_keys_df).count() == 200_000


def test_row_key_distinguishes_nulls_in_different_columns(spark):
    schema = "doc_id long, text string, lang string, source string"
    docs_df = create_inline_table(
        spark, [(1, "text", "en", None), (1, "text", None, "en")], schema
    )
    assert docs_df.select(row_key("lang", "source")).distinct().count() == 2
