"""Byte-level substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Pieces that may contain repeats (see ``repeats``) are hash-partitioned into buckets, and each bucket into
shards. One stage computes the BWT of each shard. The next merges the BWTs of a bucket by refining their
interleave, then extracts repeats from the intervals of suffixes with a sufficiently long common prefix.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from bindery.llm import bwt
from bindery.llm.batches import (
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
)
from bindery.llm.repeats import REPEAT_SPAN_SCHEMA, Alphabet, RepeatSearch, iter_gaps

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 256 << 10
SHARDS_PER_BUCKET = 4

_BYTE_ALPHABET = Alphabet(
    split=bytes,
    codes=lambda symbols: np.frombuffer(symbols, np.uint8),
    join=bytes,
    without=lambda text, spans: b"".join(text[gap] for gap in iter_gaps(spans)),
)
_SHARD_SCHEMA = "bucket long, symbols binary, terminators array<long>, pieces array<binary>, copies array<long>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (half-open) and the remaining bytes as ``kept``,
    which may contain partial characters. All occurrences are removed, including those that overlap, share a
    document or come from duplicate rows. Matches never cross document boundaries, so nothing is removed from
    null, empty or short texts. ``bucket_bytes`` only affects work distribution.
    """

    def find_repeats(pieces: DataFrame, anchor_length: int) -> DataFrame:
        def merge_bucket(shards: pa.Table) -> pa.Table:
            return _find_repeated_spans(shards, min_bytes)

        total_bytes = pieces.agg(F.sum(length("text"))).first()[0] or 1
        sharded_pieces = pieces.select(
            pmod(xxhash64("anchor"), lit(math.ceil(total_bytes / bucket_bytes))).alias(
                "bucket"
            ),
            pmod(xxhash64("piece"), lit(SHARDS_PER_BUCKET)).alias("shard"),
            *("piece", "text", "copies"),
        )
        transforms = sharded_pieces.groupBy("bucket", "shard").applyInArrow(
            _compute_shard_bwt, _SHARD_SCHEMA
        )
        return transforms.groupBy("bucket").applyInArrow(
            merge_bucket, REPEAT_SPAN_SCHEMA
        )

    deduplicated = RepeatSearch(
        _BYTE_ALPHABET, min_bytes, bucket_bytes, find_repeats
    ).remove_from(docs, col("doc_id"))
    return deduplicated.toDF("doc_id", "n_bytes", "spans", "kept")


def _compute_shard_bwt(pieces: pa.Table) -> pa.Table:
    symbols, terminators = bwt.transform(
        *flatten_binary_array(pieces["text"].combine_chunks())
    )
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "terminators": [terminators],
            "pieces": build_list_array(
                pieces["piece"].combine_chunks(), [0, len(pieces)]
            ),
            "copies": build_list_array(
                pieces["copies"].combine_chunks(), [0, len(pieces)]
            ),
        }
    )


def _find_repeated_spans(shards: pa.Table, min_bytes: int) -> pa.Table:
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(symbols.as_buffer(), np.uint8), terminators.values.to_numpy()
        )
        for symbols, terminators in zip(shards["symbols"], shards["terminators"])
    ]
    pieces, copy_counts = (
        shards[column].combine_chunks().flatten() for column in ("pieces", "copies")
    )
    merged = bwt.merge(transforms, min_bytes)

    # Suffixes in an interval start with the same window. Weight each suffix by its piece's copy count.
    windows = np.flatnonzero(merged.length >= min_bytes)
    interval_ids = np.cumsum(merged.common[windows] < min_bytes)
    occurrences = np.bincount(
        interval_ids, copy_counts.to_numpy()[merged.text[windows]]
    )
    repeated_windows = windows[occurrences[interval_ids] > 1]

    offsets = lengths_to_offsets(np.bincount(merged.text))
    is_repeat_start = np.zeros(offsets[-1], bool)
    is_repeat_start[
        offsets[merged.text[repeated_windows] + 1] - 1 - merged.length[repeated_windows]
    ] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    starts = run_starts - offsets[piece_indices]
    ends = run_ends - 1 + min_bytes - offsets[piece_indices]
    return pa.table(
        {
            "piece": pieces.take(piece_indices),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )
