"""Tests for benchmark contamination detection, compared against a brute-force sliding-window reference."""

import hashlib
import math
import re
from collections import defaultdict

from bindery.llm import queries
from bindery.llm.decontamination import drop_contaminated, find_contamination
from bindery.llm.documents import read_table
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, rows

QUESTION = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Two words"),
    (4, "ONE"),
    (5, "a b a b a"),
    (6, None),
    (7, "?!"),
]
BENCHMARK_ITEMS += [(None, "no id at all"), (8, "again " * 14)]


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def meets_containment_threshold(doc_ngram, benchmark_ngram, containment):
    width = min(3, len(benchmark_ngram))
    shingle_starts = range(len(benchmark_ngram) - width + 1)
    aligned_matches = sum(
        doc_ngram[start : start + width] == benchmark_ngram[start : start + width]
        for start in shingle_starts
    )
    return aligned_matches >= math.ceil(containment * len(shingle_starts))


def compute_expected_contamination(docs, items, containment=1.0):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tuple(words(text))
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index[item_words[start : start + 13]].add(item_id)
    for doc_id, text in docs:
        doc_words = tuple(words(text))
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc_words) - length + 1):
                doc_ngram = doc_words[start : start + length]
                for benchmark_ngram in (
                    ngram_index.keys() & {doc_ngram}
                    if containment == 1
                    else ngram_index
                ):
                    if len(benchmark_ngram) == length and meets_containment_threshold(
                        doc_ngram, benchmark_ngram, containment
                    ):
                        matched_positions.update(range(start, start + length))
                        matched_ids.update(ngram_index[benchmark_ngram])
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words)


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_inline_table(spark, items, "item_id long, text string")


def build_corpus():
    question_words = QUESTION.split()
    texts = [
        QUESTION.upper().replace("É", "é"),
        "_-".join(question_words[:13]),
        " ".join(question_words[:12]),
        " ".join(question_words[12:]),
    ]
    texts += [
        f"{generate_text(2, num_words)} {' '.join(question_words[3:16])}"
        for num_words in (247, 248)
    ]
    texts += [
        " ".join([*question_words[:9], "changed", *question_words[10:]]),
        "b a b a b a b; two-WORDS, no id at all",
    ]
    return list(enumerate(texts))


def test_contamination_matches_brute_force_on_injected_overlaps_and_edge_cases(
    spark, as_if_large
):
    docs = build_corpus() + make_edge_case_documents()
    assert rows(
        find_contamination(create_documents_df(spark, docs), create_benchmark_df(spark))
    ) == sort_rows(compute_expected_contamination(docs, BENCHMARK_ITEMS))


def test_partial_containment_prefix_join_matches_brute_force(spark):
    actual = rows(
        find_contamination(
            create_documents_df(spark, build_corpus()),
            create_benchmark_df(spark),
            containment=0.7,
        )
    )
    assert (
        actual
        == list(compute_expected_contamination(build_corpus(), BENCHMARK_ITEMS, 0.7))
        and actual[6][2] == 20
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = create_documents_df(
        spark, [*build_corpus(), (None, QUESTION), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.dtypes == docs_df.dtypes and rows(clean_df, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert rows(
        find_contamination(
            create_documents_df(spark, [(1, "one")]), create_benchmark_df(spark, [])
        )
    ) == [(1, 1, 0, [], False)]


def test_query_matches_brute_force_on_sample_data(spark, sample):
    docs = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    items = rows(read_table(spark, sample, "benchmark"))
    assert rows(queries.benchmark_contamination(spark, sample)) == [
        (
            *id_and_counts,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, matched_ids, is_contaminated in compute_expected_contamination(
            docs, items
        )
    ]
