"""Token counting with a cache keyed by content digest, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from bindery.llm.batches import split_batches
from bindery.llm.bpe import Codec
from bindery.llm.documents import text_or_empty
from bindery.llm.vocabulary import (
    UnsupportedTokenizer,
    Vocabulary,
    resolve_tokenizer_path,
)
from bindery.operators.joins import fits_broadcast, lookup_join
from bindery.sources.files import Folder
from bindery.sources.scratch import Scratch, new_scratch_folder
from bindery.sources.tables import create_inline_table

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

TokenCounter = Callable[[pa.Array], pa.Array]


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    cache: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, without adding special tokens or truncating.

    ``tokenizer`` is a ``tokenizers`` .json or a SentencePiece .model file. ``cache`` is a Parquet directory
    that can be shared across runs and tokenizers; it defaults to a new scratch directory. Only distinct
    uncached texts are encoded, and their counts are appended to the cache.

    Text is normalised before hashing and counting: nulls become empty strings, invalid UTF-8 is replaced, and
    ``normalise`` is applied if given. Empty texts have no tokens, and long texts are counted in full.
    """
    spark = docs.sparkSession
    path = Path(resolve_tokenizer_path(tokenizer))
    cache = cache or new_scratch_folder(spark, "token-cache")
    version = tokenizer_digest(path)
    content = make_valid_utf8(
        normalise(text_or_empty()) if normalise else text_or_empty()
    )
    digest = unhex(sha2(content, 256)).alias("content_digest")

    with Scratch(spark) as scratch:
        n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
        digests = scratch.result(docs.select("doc_id", n_bytes, digest), "digests")
        cached_counts = read_cached_counts(spark, cache, version)
        cache_misses = (
            digests.select("content_digest")
            .distinct()
            .join(cached_counts, "content_digest", "left_anti")
        )
        cache_misses = scratch.table(cache_misses, "misses")
        if not cache_misses.isEmpty():
            texts = _get_distinct_uncached_texts(
                docs.select(digest, content.alias("text")), cache_misses
            )
            counts = _compute_token_counts(texts, _load_token_counter(path)).withColumn(
                "tokenizer_digest", lit(version)
            )
            counts.write.mode("append").partitionBy("tokenizer_digest").parquet(cache)

    doc_counts = lookup_join(
        digests,
        read_cached_counts(spark, cache, version),
        "content_digest",
        spread_by="doc_id",
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def read_cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Read the cached counts for one tokenizer version, deduplicating entries written by concurrent runs."""
    exists = Folder(spark, cache).exists()
    entries = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache)
        if exists
        else create_inline_table(spark, [], CACHE_SCHEMA)
    )
    tokenizer_entries = entries.filter(col("tokenizer_digest") == version)
    return tokenizer_entries.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )


def tokenizer_digest(path: Path) -> str:
    """Return a version digest of the tokenizer file and its library release, since both determine the output."""
    library = sentencepiece if path.suffix == ".model" else tokenizers
    return hashlib.sha256(
        f"{library.__name__} {library.__version__}\n".encode() + path.read_bytes()
    ).hexdigest()


def _get_distinct_uncached_texts(
    texts: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Select distinct uncached texts. Broadcast the misses if they fit; otherwise deduplicate first to shuffle once."""
    if fits_broadcast(cache_misses):
        return texts.join(
            broadcast(cache_misses), "content_digest", "left_semi"
        ).dropDuplicates(["content_digest"])
    return texts.dropDuplicates(["content_digest"]).join(cache_misses, "content_digest")


def _compute_token_counts(texts: DataFrame, token_counter: TokenCounter) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            counts = token_counter(chunk["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"content_digest": chunk["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_batch_tokens, "content_digest binary, n_tokens long")


def _load_token_counter(path: Path) -> TokenCounter:
    if path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=path.read_bytes())
        return lambda texts: pa.array(
            map(len, processor.encode(texts.to_pylist(), num_threads=1))
        )
    try:
        codec = Codec(Vocabulary(path.read_bytes()))
    except UnsupportedTokenizer:
        fallback = tokenizers.Tokenizer.from_file(str(path))
        fallback.no_truncation()
        fallback.no_padding()
        return lambda texts: pa.array(
            len(fallback.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        )
    return lambda texts: codec.encode(texts).value_lengths()
