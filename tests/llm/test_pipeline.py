"""Tests for the corpus pipeline using documents with injected defects."""

import pytest

import corpus_pipeline
from bindery.llm.bpe import decode
from bindery.llm.documents import read_table
from bindery.sources.scratch import write_table
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import rows

QUESTION = generate_text(700, 30)
PASSAGE = generate_text(701, 55)


@pytest.fixture
def folder(spark, tmp_path):
    create_inline_table(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(
    spark, folder
):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)} | {
        60: generate_text(60, 3000)
    }
    defective_docs = {
        100: "$$$ ".join(words(generate_text(100, 200))),
        101: clean_docs[1].upper().replace("É", "é"),
        102: clean_docs[60] + " postscript",
        103: f"{generate_text(103, 150)}\n{PASSAGE}",
        104: f"{PASSAGE} {generate_text(104, 150)}",
        105: f"{generate_text(105, 150)} {QUESTION}",
    }
    docs_df = write_table(
        create_documents_df(
            spark,
            [*clean_docs.items(), *defective_docs.items(), *make_edge_case_documents()],
        ),
        "documents",
    )
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, write_table(
            stage(spark, docs_df, folder), "documents"
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in rows(
                    input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
                )
            ]
        )
    assert dropped_ids_by_stage == [
        [None, -9, -8, -7, -4, -3, -2, -1, 100],
        [-5, 101, 102],
        [],
        [105],
    ]

    texts = dict(rows(docs_df, "doc_id", "text"))
    assert clean_docs.items() <= texts.items() and (texts[103], texts[104]) == (
        generate_text(103, 150) + "\n",
        generate_text(104, 150),
    )
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert rows(decode(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))) == rows(
        docs_df, "doc_id", "text"
    )


def test_downstream_stages_handle_edge_cases(spark, folder):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    assert [
        stage(spark, docs_df, folder).count() for _, stage in corpus_pipeline.STAGES[2:]
    ] == [11, 14, 14]


def test_pipeline_handles_empty_corpus(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        read_table(spark, folder, "documents").isEmpty()
        and corpus_pipeline.run(spark, folder).isEmpty()
    )
