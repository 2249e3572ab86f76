"""The corpus operators with their production settings, over a folder that holds ``documents.parquet``.

Each query returns one row per document, with digests in place of long texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from bindery.llm import bpe
from bindery.llm.decontamination import find_contamination
from bindery.llm.documents import read_table, text_or_empty, split_words
from bindery.llm.lm_scoring import in_fold, score_documents
from bindery.llm.quality import evaluate_quality
from bindery.llm.sharding import write_shards
from bindery.llm.simhash import near_duplicate_classes
from bindery.llm.suffix_arrays import remove_repeated_bytes
from bindery.llm.suffix_trees import remove_repeated_words
from bindery.llm.token_counts import count_tokens

CONTEXT_TOKENS = 1024
NUM_SHARDS = 40
# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def token_counts(
    spark: SparkSession, sf_dir: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), cache=cache)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode(read_table(spark, sf_dir, "documents"), decoded=True).select(
        "doc_id", *round_trip_digests()
    )


def round_trip_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for an encode/decode round trip."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return removal counts and a digest of the remaining text."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _count_removed_bytes(),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in 13-word windows of ``benchmark.parquet``, and of which items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("long").alias("n_items"),
        _list_digest(col("items")).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, both trained on six of seven corpus folds."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), held_out=in_fold(2, 7)
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of at least 35 words and return removal counts and a digest of the remaining words."""
    digest = sha2(concat_ws(" ", split_words(col("kept"))), 256).alias("kept_sha256")
    return remove_repeated_words(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", _count_removed_bytes(), digest
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule-based and robust-distance filters."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus in random order to 40 shards balanced by row count and return each document's location."""
    return write_shards(
        read_table(spark, sf_dir, "documents"), NUM_SHARDS, target
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _count_removed_bytes() -> Column:
    total = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return total.cast("long").alias("n_removed")


def _list_digest(values: Column) -> Column:
    return sha2(concat_ws(",", values.cast("array<string>")), 256)
