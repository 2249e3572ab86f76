"""Tests for BPE encoding, decoding and cached token counts against the reference tokenizer libraries."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from tokenizers import Tokenizer

from bindery.llm import bpe, queries
from bindery.llm.documents import read_table
from bindery.llm.token_counts import CACHE_SCHEMA, count_tokens, tokenizer_digest
from bindery.llm.vocabulary import (
    UnsupportedTokenizer,
    Vocabulary,
    resolve_tokenizer_path,
)
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import sort_rows, rows

TOKENIZER_PATH = Path(resolve_tokenizer_path())
FRAGMENTS = st.sampled_from(
    [
        *" \n\t'stmd1a!é\u00a0\u2003\x1c\x85",
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|",
        "aaa",
        "----",
    ]
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(Vocabulary(TOKENIZER_PATH.read_bytes()))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == texts


def test_long_word_encoding_matches_library(codec, library):
    letters = np.random.default_rng(0).choice(list("aeinrst"), 5000)
    texts = ["".join(letters), "a" * 1001, " " * 300, "=" * 777, "漢字" * 200]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


def test_token_pair_is_compatible_iff_its_bytes_merge_to_same_pair(codec):
    left_ids, right_ids = np.random.default_rng(1).integers(0, 3000, (2, 20_000))
    left_ids, right_ids = np.append(left_ids, np.arange(3000)), np.append(
        right_ids, np.arange(3000)
    )
    token_bytes = codec.vocabulary.spellings.to_pylist()
    pair_bytes = pa.array(
        [
            token_bytes[left] + token_bytes[right]
            for left, right in zip(left_ids, right_ids)
        ]
    )
    tokens, pair_indices = codec.merge(pair_bytes, np.arange(len(pair_bytes)))
    merged = np.split(tokens, np.flatnonzero(np.diff(pair_indices)) + 1)
    expected = [
        merged_ids.tolist() == [left, right]
        for merged_ids, left, right in zip(merged, left_ids, right_ids)
    ]
    assert codec.compatible(left_ids, right_ids).tolist() == expected and 0 < sum(
        expected
    ) < len(expected)


def test_edge_case_documents_round_trip(spark, library):
    encoded_df = bpe.encode(create_documents_df(spark, make_edge_case_documents()))
    assert rows(encoded_df) == sort_rows(
        (doc_id, library(text)) for doc_id, text in make_edge_case_documents()
    )
    assert rows(bpe.decode(encoded_df)) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = library("🙂")[:1]
    encoded_df = create_inline_table(
        spark,
        [(1, None), (2, [None, -4, 10**7, *library("hi")]), (3, truncated_ids)],
        "doc_id long, ids array<int>",
    )
    assert rows(bpe.decode(encoded_df)) == [
        (1, ""),
        (2, "hi"),
        (3, Tokenizer.from_file(str(TOKENIZER_PATH)).decode(truncated_ids)),
    ]


def test_unsupported_tokenizer_raises_error():
    config = json.loads(TOKENIZER_PATH.read_bytes()) | {"normalizer": {"type": "NFC"}}
    with pytest.raises(UnsupportedTokenizer):
        Vocabulary(json.dumps(config).encode())


def test_token_counts_match_library_on_edge_cases(spark, library, as_if_large):
    expected = [
        (doc_id, len((text or "").encode()), len(library(text)))
        for doc_id, text in make_edge_case_documents()
    ]
    assert rows(
        count_tokens(create_documents_df(spark, make_edge_case_documents()))
    ) == sort_rows(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    # Seed the cache with a fake count to distinguish a cache hit from a recomputed value.
    cache_path = str(tmp_path / "cache")
    entry = (hashlib.sha256(b"seen").digest(), 999, tokenizer_digest(TOKENIZER_PATH))
    create_inline_table(spark, [entry, entry], CACHE_SCHEMA).write.partitionBy(
        "tokenizer_digest"
    ).parquet(cache_path)
    docs_df = create_documents_df(
        spark, [(1, "seen"), (2, "new text"), (3, "new text"), (4, " seen ")]
    )
    for _ in range(2):
        counts_df = count_tokens(docs_df, cache=cache_path, normalise=trim)
        assert rows(counts_df, "doc_id", "n_tokens") == [
            (1, 999),
            (2, 2),
            (3, 2),
            (4, 999),
        ]
        assert spark.read.parquet(cache_path).count() == 3


def test_shared_cache_isolates_entries_by_tokenizer(spark, tmp_path):
    text = "Überraschung, Straße 1234!"
    sentencepiece_path = TOKENIZER_PATH.with_name("piece_bpe_32k.model")
    word_bpe_path = TOKENIZER_PATH.with_name("word_bpe_49k.json")
    expected = {
        sentencepiece_path: len(
            sentencepiece.SentencePieceProcessor(
                model_file=str(sentencepiece_path)
            ).encode(text)
        ),
        word_bpe_path: len(
            Tokenizer.from_file(str(word_bpe_path)).encode(
                text, add_special_tokens=False
            )
        ),
    }
    for path, count in expected.items():
        counts_df = count_tokens(
            create_documents_df(spark, [(1, text), (2, None)]),
            path,
            str(tmp_path / "cache"),
        )
        assert rows(counts_df, "doc_id", "n_tokens") == [(1, count), (2, 0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_documents_df(spark, [])).isEmpty()
        and bpe.decode(bpe.encode(create_documents_df(spark, []))).isEmpty()
    )


def test_queries_match_library_on_sample_data(spark, data_dir, library):
    def compute_sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = str(data_dir / "sf0.001")
    docs = [
        (doc_id, text, library(text))
        for doc_id, text in rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    ]
    assert rows(queries.bpe_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(token_ids),
            compute_sha256(",".join(map(str, token_ids))),
            compute_sha256(text),
        )
        for doc_id, text, token_ids in docs
    ]
    assert rows(queries.token_counts(spark, corpus_dir)) == [
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        for doc_id, text, token_ids in docs
    ]
