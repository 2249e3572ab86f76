"""Document scoring with a language model trained on the corpus itself."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from bindery.llm import context_mixing
from bindery.llm.documents import row_key, valid_utf8_text
from bindery.llm.unigrams import compute_unigram_scores
from bindery.sources.scratch import Scratch


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Returns ``doc_id``, ``held_out`` (null is treated as false), the columns of ``compute_unigram_scores``, and
    the context-mixing model's ``score`` and ``bits_per_byte``. ``score`` is the log10 probability of the text and
    its end marker; ``bits_per_byte`` counts that marker as one byte.

    A null or empty text consists of just the end marker. Duplicate rows are each trained on and scored. Without
    training data, every byte costs eight bits.
    """
    texts = docs.select(
        row_key().withField("held_out", coalesce(held_out, lit(False))).alias("key"),
        valid_utf8_text(),
    )
    training_texts = texts.filter(~col("key.held_out"))
    baseline = compute_unigram_scores(texts, training_texts)
    with Scratch(docs.sparkSession) as scratch:
        code_lengths = context_mixing.compute_code_lengths(
            texts, context_mixing.train(training_texts, scratch)
        )
    return code_lengths.join(baseline, "key").select(
        "key.doc_id",
        "key.held_out",
        *baseline.drop("key").columns,
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )
