"""Tests for byte- and word-level substring deduplication against brute-force sliding window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bindery.llm import bwt, queries
from bindery.llm.batches import flatten_binary_array
from bindery.llm.documents import read_table
from bindery.llm.suffix_arrays import remove_repeated_bytes
from bindery.llm.suffix_trees import (
    Leaf,
    iter_internal_nodes,
    remove_repeated_words,
    strip_repeated_passages,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import sort_rows, rows


def compute_expected_repeats(sequences, window_size):
    """For each sequence, yield the maximal spans covered by repeated windows and the remaining symbols."""
    windows_by_sequence = [
        [
            seq[start : start + window_size]
            for start in range(len(seq) - window_size + 1)
        ]
        for seq in sequences
    ]
    counts = Counter(window for windows in windows_by_sequence for window in windows)
    for sequence, windows in zip(sequences, windows_by_sequence):
        removal_mask = [False] * len(sequence)
        for start, window in enumerate(windows):
            if counts[window] > 1:
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(sequence)), removal_mask.__getitem__
            )
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], [
            symbol
            for symbol, is_removed in zip(sequence, removal_mask)
            if not is_removed
        ]


def build_corpus():
    """Build a corpus with a shared passage, excerpts of increasing length, small-vocabulary texts and edge cases."""
    rng = random.Random(0)
    passage = words(generate_text(1, 60))
    texts = [
        f"{generate_text(seed, 15)} {' '.join(passage)} {generate_text(-seed - 500, 15)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"{generate_text(size + 100, 9)}\t{' '.join(passage[5 : 5 + size])}"
        for size in range(1, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(12)]
    return [*enumerate(texts), *make_edge_case_documents()]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("ab\x00ÿ", max_size=30).map(str.encode), min_size=1, max_size=4
        ),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 40),
)
def test_bwt_merge_sorts_suffixes_and_finds_common_prefixes(shards, depth):
    shards = [[*texts, texts[0] * 3] for texts in shards]
    texts = [text for shard in shards for text in shard]
    merged = bwt.merge(
        [bwt.transform(*flatten_binary_array(pa.array(shard))) for shard in shards],
        depth,
    )
    prefixes = [
        texts[text_index][len(texts[text_index]) - length :][:depth]
        for text_index, length in zip(merged.text, merged.length)
    ]
    assert prefixes == sorted(
        text[start:][:depth] for text in texts for start in range(len(text) + 1)
    )
    for prev_prefix, prefix, reported_lcp in zip(
        prefixes, prefixes[1:], merged.common[1:]
    ):
        exact_lcp = len(os.path.commonprefix([prev_prefix, prefix]))
        assert reported_lcp <= exact_lcp and (reported_lcp == depth) == (
            exact_lcp == depth
        )


def test_bwt_matches_textbook_example():
    symbols, terminators = bwt.transform(*flatten_binary_array(pa.array([b"banana"])))
    assert (symbols.tobytes(), terminators.tolist()) == (b"annb\x00aa", [4])


def test_internal_nodes_are_suffix_branch_points():
    leaves = [
        Leaf(tuple(text), (), occurrences=count)
        for text, count in [("abcd", 1), ("abce", 1), ("abx", 2), ("ay", 1)]
    ]
    assert sorted(
        (depth, len(subtree_leaves))
        for depth, subtree_leaves in iter_internal_nodes(leaves)
    ) == [(1, 4), (2, 3), (3, 1), (3, 2)]


@pytest.mark.parametrize("min_bytes, bucket_bytes", [(400, 256 << 10), (25, 400)])
def test_repeated_bytes_match_brute_force_including_split_groups(
    spark, as_if_large, min_bytes, bucket_bytes
):
    docs = build_corpus()
    texts = [(text or "").encode() for _, text in docs]
    docs_with_repeats = zip(docs, texts, compute_expected_repeats(texts, min_bytes))
    expected = [
        (doc_id, len(text), spans, bytes(remaining))
        for (doc_id, _), text, (spans, remaining) in docs_with_repeats
    ]
    assert rows(
        remove_repeated_bytes(create_documents_df(spark, docs), min_bytes, bucket_bytes)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "min_words, subtree_bytes", [(35, 256 << 10), (12, 300), (1, 300)]
)
def test_repeated_words_match_brute_force_including_split_groups(
    spark, min_words, subtree_bytes
):
    docs = build_corpus()
    texts = [tuple(words(text)) for _, text in docs]
    expected = [
        (doc_id, len(text), *result)
        for (doc_id, _), text, result in zip(
            docs, texts, compute_expected_repeats(texts, min_words)
        )
    ]
    actual = rows(
        remove_repeated_words(
            create_documents_df(spark, docs), min_words, subtree_bytes
        )
    )
    assert sort_rows((*row[:3], words(row[3])) for row in actual) == sort_rows(expected)


def test_stripping_preserves_whitespace_and_other_columns_and_drops_emptied_documents(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [
            (1, " Top\n\na b c d\tend "),
            (2, "a  b c d"),
            (3, " clean\r\n text "),
            (4, None),
            (5, ""),
        ],
    )
    stripped_df = strip_repeated_passages(docs_df, 4, length_column="n_chars")
    assert stripped_df.dtypes == docs_df.dtypes
    assert rows(stripped_df, "doc_id", "text", "n_chars", "kept") == [
        (1, " Top\n\nend ", 10, "kept"),
        (3, " clean\r\n text ", 14, "kept"),
        (4, None, None, "kept"),
        (5, "", 0, "kept"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).isEmpty()


def test_queries_match_brute_force_on_sample_data(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    doc_ids, texts = zip(
        *rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    byte_sequences = [text.encode() for text in texts]
    word_sequences = [tuple(words(text)) for text in texts]
    assert rows(queries.suffix_array_dedup(spark, corpus_dir)) == [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, byte_sequences, compute_expected_repeats(byte_sequences, 400)
        )
    ]
    assert rows(queries.substring_dedup(spark, corpus_dir)) == [
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, text, (_, remaining) in zip(
            doc_ids, word_sequences, compute_expected_repeats(word_sequences, 35)
        )
    ]
