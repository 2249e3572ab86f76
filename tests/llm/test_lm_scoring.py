"""Tests for the unigram baseline against brute force, and for context mixing invariants and held-out performance."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, median

from bindery.llm import queries
from bindery.llm.context_mixing import (
    ContextMixer,
    NgramCounts,
    compute_code_lengths,
    iter_event_batches,
    train,
)
from bindery.llm.documents import row_key, valid_utf8_text
from bindery.llm.lm_scoring import in_fold, score_documents
from bindery.llm.unigrams import compute_unigram_scores
from bindery.sources.scratch import Scratch
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_as_dicts, rows

DOCS = [
    *((doc_id, generate_text(doc_id, 150)) for doc_id in range(60)),
    *make_edge_case_documents(),
]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def compute_expected_scores(docs):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in docs
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
    ]


@pytest.fixture(scope="module")
def model():
    mixer = ContextMixer()
    for events in iter_event_batches(
        (generate_text(seed, 300).encode() for seed in range(100)), 1024
    ):
        mixer.learn(events)
    return mixer


@pytest.fixture(scope="module")
def scores(spark):
    return collect_as_dicts(
        score_documents(create_documents_df(spark, DOCS), in_fold(2, 7))
    )


def test_baseline_matches_brute_force_on_edge_cases(scores):
    assert_same_rows(
        scores,
        [
            row | {"held_out": is_held_out(row["doc_id"])}
            for row in compute_expected_scores(DOCS)
        ],
    )
    assert all(-math.inf < row["score"] < 0 < row["bits_per_byte"] for row in scores)


def test_infrequent_words_are_scored_via_join(spark, as_if_large):
    texts_df = create_documents_df(spark, DOCS[:60]).select(
        row_key(), valid_utf8_text()
    )
    train_df = texts_df.filter(crc32(col("key.doc_id").cast("string")) % 7 != 2)
    scores_df = compute_unigram_scores(texts_df, train_df, frequent_words=20).select(
        "key.doc_id", "*"
    )
    assert_same_rows(collect_as_dicts(scores_df), compute_expected_scores(DOCS[:60]))


def test_model_is_independent_of_held_out_texts_and_partitioning(spark, scores):
    modified_docs = [
        (doc_id, "leak " * 500 if is_held_out(doc_id) else text)
        for doc_id, text in reversed(DOCS)
    ]
    actual = collect_as_dicts(
        score_documents(
            create_documents_df(spark, modified_docs).repartition(5), in_fold(2, 7)
        ).filter("NOT held_out")
    )
    assert_same_rows(actual, [row for row in scores if not row["held_out"]])


def test_bit_counts_do_not_collide_across_contexts():
    # Synthetic random text produces many distinct contexts.
    seen, unseen = (
        bytes(random.Random(seed).choices(range(64, 128), k=30_000)) for seed in (0, 1)
    )
    mixer = ContextMixer()
    for events in iter_event_batches([seen], 1024):
        mixer.learn(events)

    def extract_contexts(event):
        bits = f"{event:040b}"
        return [
            (order, bits[32 - 8 * order : end], bits[end])
            for order in range(5)
            for end in range(32, 40)
        ]

    counts = Counter(
        entry
        for event in next(iter_event_batches([seen], 1 << 20)).tolist()
        for entry in extract_contexts(event)
    )
    query_events = next(iter_event_batches([seen[:200], unseen[:200]], 1 << 20))
    expected = [
        math.log(
            (counts[order, context, "1"] + 0.3) / (counts[order, context, "0"] + 0.3)
        )
        for event in query_events.tolist()
        for order, context, _ in extract_contexts(event)
    ]
    assert mixer.predict(query_events).inputs.swapaxes(
        0, 1
    ).ravel().tolist() == pytest.approx(expected, abs=1e-5)


def test_stored_counts_are_exact_and_grow_with_corpus(spark):
    table_sizes = []
    for num_docs in (5, 40):
        # Synthetic random text keeps introducing new contexts.
        corpus = [
            bytes(random.Random(seed).choices(range(64, 127), k=500))
            for seed in range(num_docs)
        ]
        texts_df = create_documents_df(
            spark, list(enumerate(map(bytes.decode, corpus)))
        ).select(row_key(), valid_utf8_text())
        with Scratch(spark) as scratch:
            stored_counts = dict(rows(train(texts_df, scratch).counts))
        assert stored_counts == Counter(
            order << 56 | int.from_bytes(padded[end - order : end + 1])
            for padded in (b"\xff" * 4 + text + b"\xfe" for text in corpus)
            for end in range(4, len(padded))
            for order in range(5)
        )
        table_sizes.append(len(stored_counts))
    assert table_sizes[1] > 5 * table_sizes[0]


def test_joining_infrequent_events_preserves_code_lengths(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("bindery.llm.context_mixing._EVENTS_PER_BLOCK", 500)
    texts_df = create_documents_df(spark, DOCS).select(row_key(), valid_utf8_text())
    with Scratch(spark) as scratch:
        trained_model = train(texts_df.filter("key.doc_id BETWEEN 0 AND 40"), scratch)
        local_mixer = ContextMixer(
            NgramCounts(*np.array(rows(trained_model.counts)).T),
            trained_model.parameters,
        )
        expected_bits = local_mixer.bits(
            [(text or "").encode() for _, text in DOCS]
        ).tolist()
        for frequent_events in (0, 500):
            actual = collect_as_dicts(
                compute_code_lengths(texts_df, trained_model, frequent_events).select(
                    "key.doc_id", "bits"
                )
            )
            assert_same_rows(
                actual,
                [
                    {"doc_id": doc_id, "bits": bits}
                    for (doc_id, _), bits in zip(DOCS, expected_bits)
                ],
            )


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"kato", b"\xff\xff\xff\xff", b"zzzz"):
        events = int.from_bytes(context) << 8 | np.arange(256)
        prob_one = 1 / (1 + np.exp(-model.predict(events).refined.astype(float)))
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
        assert np.where(bits, prob_one, 1 - prob_one).prod(
            axis=1
        ).sum() == pytest.approx(1)


def test_learned_weights_beat_uniform_and_prose_compresses_better_than_shuffled_text(
    model,
):
    unseen = generate_text(5000, 2000).encode()
    shuffled = bytes(random.Random(0).sample(unseen, len(unseen)))
    prose_bits, shuffled_bits = model.bits([unseen, shuffled])
    assert prose_bits < 0.98 * ContextMixer(model.counts).bits([unseen])[0]
    assert prose_bits < 2 * len(unseen) < 4 * len(unseen) < shuffled_bits


def test_events_are_independent_of_batch_size():
    texts = [
        b"",
        generate_text(1, 200).encode(),
        b"",
        b"x",
        generate_text(2, 50).encode(),
    ]
    all_events = np.concatenate(list(iter_event_batches(texts, 1 << 20)))
    assert len(all_events) == sum(len(text) + 1 for text in texts)
    for batch_size in (1, 7, 100):
        assert (
            np.concatenate(list(iter_event_batches(texts, batch_size))).tolist()
            == all_events.tolist()
        )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(create_documents_df(spark, [(1, "a b")]), lit(True))
    assert rows(scores_df, "n_tokens", "n_known", "base_score", "bits_per_byte") == [
        (3, 0, 0.0, pytest.approx(8))
    ]
    assert score_documents(create_documents_df(spark, []), lit(False)).isEmpty()


def test_held_out_sample_documents_compress_well(spark, data_dir):
    scores_df = queries.language_model_scores(spark, str(data_dir / "sf0.001"))
    assert scores_df.filter("held_out").agg(median("bits_per_byte")).first()[0] < 3
