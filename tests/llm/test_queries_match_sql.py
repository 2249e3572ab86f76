"""Tests for the corpus queries against their reference SQL, on sample data and edge cases."""

import pyarrow.parquet as pq
import pytest

from bindery.llm import queries, sql
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_as_dicts,
    run_sql,
)

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.quality_verdicts: sql.TEXT_STATISTICS,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, (_, text) in enumerate(make_edge_case_documents())
    ]
    benchmark_texts = [
        None,
        "",
        "ONE!",
        generate_text(901, 20),
        generate_text(901, 20),
        "again again",
        generate_text(904, 13),
    ]
    benchmark_items = [
        {"item_id": 3 * index, "text": text}
        for index, text in enumerate(benchmark_texts)
    ]
    docs_table = create_arrow_table(
        docs, "doc_id long, text string, lang string, source string"
    )
    pq.write_table(docs_table, corpus_dir / "documents.parquet")
    pq.write_table(
        create_arrow_table(benchmark_items, "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_rows(
        collect_as_dicts(query(spark, corpus_dir)),
        run_sql(corpus_dir, REFERENCE_SQL[query], ["documents", "benchmark"]),
    )
