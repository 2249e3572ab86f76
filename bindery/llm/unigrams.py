"""A word-level unigram model with add-one smoothing: a baseline that does not model case, spacing or spelling.

The vocabulary is stored as a table because it grows with the corpus. A bounded set of the most frequent words
is broadcast for map-side lookup, which keeps them out of the shuffle; all other words are joined to the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    octet_length,
)

from bindery.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    build_list_array,
    lengths_to_offsets,
    build_output_schema,
)
from bindery.operators.joins import lookup_join
from bindery.sources.scratch import Scratch

MAX_FREQUENT_WORDS = 1 << 19
_MAX_FREQUENT_WORD_BYTES = 32
_CHUNK_BYTES = 4 * CHUNK_BYTES


def compute_unigram_scores(
    texts: DataFrame,
    training_texts: DataFrame,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each distinct ``key`` in ``texts``.

    Each ``text`` is tokenized into ASCII-lowercased words plus one end-of-text token. Given N training tokens,
    V of them distinct, a token seen c times adds log10((c + 1) / (N + V + 1)) to the score.
    """
    with Scratch(texts.sparkSession) as scratch:
        counts = scratch.table(_count_words(training_texts), "word-counts")
        n_end_tokens = training_texts.count()
        n_distinct_words, n_words = counts.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        log_denominator = math.log10(
            n_words + n_end_tokens + n_distinct_words + (n_end_tokens > 0) + 1
        )

        short_word_counts = counts.filter(
            octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        )
        frequent_counts = (
            select_most_frequent(short_word_counts, frequent_words)
            .toArrow()
            .combine_chunks()
        )
        partial_scores = _look_up_frequent_words(texts, frequent_counts).dropDuplicates(
            ["key"]
        )
        partial_scores = scratch.table(partial_scores, "frequent-word-scores")
        rare_words = lookup_join(
            partial_scores.select("key", explode("rare").alias("word")),
            counts,
            "word",
            spread_by="key",
        )
        rare_words = rare_words.select(
            "key", lit(1).alias("known"), log10(col("count") + 1).alias("log_counts")
        )
        n_tokens = F.sum("words") + 1
        scores = (
            partial_scores.drop("rare")
            .unionByName(rare_words, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                n_tokens.alias("n_tokens"),
                (F.sum("known") + int(n_end_tokens > 0)).alias("n_known"),
                lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
                (
                    F.sum("log_counts")
                    + math.log10(n_end_tokens + 1)
                    - n_tokens * log_denominator
                ).alias("base_score"),
            )
        )
        return scratch.result(scores, "unigram-scores")


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent rows, bucketing by the bit length of ``count`` to avoid a sort."""
    counts = counts.withColumn("magnitude", length(F.bin("count")))
    histogram = counts.groupBy("magnitude").agg(count("*").alias("rows"))
    cumulative_histogram = histogram.withColumn(
        "rows", F.sum("rows").over(Window.orderBy(desc("magnitude")))
    )
    min_magnitude = (
        cumulative_histogram.filter(col("rows") <= limit)
        .agg(F.min("magnitude"))
        .first()[0]
    )
    return counts.filter(col("magnitude") >= lit(min_magnitude)).drop("magnitude")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(is_nonempty),
        word_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=_CHUNK_BYTES):
            words, _ = _tokenize(chunk["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _look_up_frequent_words(texts: DataFrame, frequent_counts: pa.Table) -> DataFrame:
    """Return each text's ``words`` and ``known`` counts, summed ``log_counts`` and unmatched ``rare`` words."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(frequent_counts)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_counts.value["word"].combine_chunks()
        vocab_log_counts = np.log10(broadcast_counts.value["count"].to_numpy() + 1)
        for chunk in split_batches(batches, size=_CHUNK_BYTES):
            words, text_indices = _tokenize(chunk["text"])
            word_ids = (
                pc.index_in(words, vocab.cast(words.type)).fill_null(-1).to_numpy()
            )
            is_known = word_ids >= 0
            n_words, n_known = (
                np.bincount(indices, minlength=len(chunk))
                for indices in (text_indices, text_indices[is_known])
            )
            log_counts = np.bincount(
                text_indices[is_known], vocab_log_counts[word_ids[is_known]], len(chunk)
            ).astype(np.float64)
            rare_words = build_list_array(
                words.filter(~is_known), lengths_to_offsets(n_words - n_known)
            )
            yield pa.record_batch(
                [chunk["key"], n_words, n_known, log_counts, rare_words], schema.names
            )

    schema = build_output_schema(
        texts, "key", "words long, known long, log_counts double, rare array<string>"
    )
    return texts.mapInArrow(score_batches, schema)
