"""Partition a corpus into groups that fit in memory, keeping identical text windows in the same group.

A window's *anchor* is its minimizer: the substring of a fixed, shorter length with the smallest hash
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent
windows usually share one, so a text splits into a few overlapping *pieces* with one anchor each. Only
pieces whose anchor occurs more than once are extracted. They are deduplicated with a copy count, and a
suffix index searches the pieces of each anchor. Anchor hashes determine partitioning only, never matches.

Oversized groups are repartitioned by longer anchors, positioned by the same minimum hash so that they change
as rarely as possible (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). The final anchor length is the
window length, where each group is a single window, so the recursion always terminates without dropping data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    sort_array,
    struct,
    zip_with,
)

from bindery.llm.batches import split_batches, build_output_schema
from bindery.llm.documents import evaluate_once, join_by_key, row_key, text_bytes
from bindery.operators.joins import lookup_join
from bindery.sources.scratch import Scratch

# Number of windows per block when computing anchors. This also bounds the length of a piece.
_BLOCK_SIZE = 4096
# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Each longer anchor reduces the number of candidate positions in a window by roughly this factor.
_NARROWING = 6

REPEAT_SPAN_SCHEMA = "piece binary, start int, end int"

Span = tuple[int, int]


@dataclass(frozen=True)
class Alphabet:
    """Functions to split UTF-8 text into symbols, encode them as integers, rejoin them and remove spans."""

    split: Callable[[bytes], Sequence]
    codes: Callable[[Sequence], np.ndarray]
    join: Callable[[Sequence], bytes]
    without: Callable[[bytes, list[Span]], bytes]


@dataclass(frozen=True)
class RepeatSearch:
    """Finds substrings of ``window`` symbols that occur at two or more positions in a corpus.

    ``index`` takes pieces (``piece``, ``anchor``, the anchor's ``offset``, ``text``, ``copies``) in groups of
    at most ``group_bytes``, and the anchor length. It returns the repeated spans within each piece.
    """

    alphabet: Alphabet
    window: int
    group_bytes: int
    index: Callable[[DataFrame, int], DataFrame]

    def remove_from(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Remove repeated spans from each document.

        Returns ``passthrough`` as ``carried``, the original ``length`` in symbols, the merged repeated
        ``spans``, and the remaining bytes as ``kept``.
        """
        if self.window < 1:
            raise ValueError("A window must have at least one symbol")
        alphabet = self.alphabet

        def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                texts = chunk["text"].to_pylist()
                spans = [
                    [(span["start"], span["end"]) for span in doc_spans]
                    for doc_spans in chunk["spans"].to_pylist()
                ]
                deduplicated = [
                    alphabet.without(text, doc_spans) if doc_spans else text
                    for text, doc_spans in zip(texts, spans)
                ]
                lengths = pa.array(
                    [len(alphabet.split(text)) for text in texts], pa.int64()
                )
                columns = [
                    chunk["carried"],
                    lengths,
                    chunk["spans"],
                    pa.array(deduplicated, pa.binary()),
                ]
                yield pa.record_batch(columns, ["carried", "length", "spans", "kept"])

        anchor_lengths = [_min_anchor_length(self.window)]
        while anchor_lengths[-1] < self.window:
            anchor_lengths.append(
                self.window
                + 1
                - max(1, (self.window + 1 - anchor_lengths[-1]) // _NARROWING)
            )
        with Scratch(docs.sparkSession) as scratch:
            texts = docs.select(row_key(), text_bytes(), lit(1).alias("copies"))
            spans = scratch.result(
                self._find(texts, anchor_lengths, scratch), "repeated-spans"
            )
        rows = docs.select(row_key(), text_bytes(), passthrough.alias("carried"))
        rows = (
            join_by_key(rows, spans, "left")
            .drop("key")
            .withColumn("spans", coalesce("spans", array()))
        )
        schema = build_output_schema(
            rows,
            "carried",
            "length long, spans array<struct<start: int, end: int>>, kept binary",
        )
        return rows.mapInArrow(remove_spans, schema)

    def _find(
        self, texts: DataFrame, anchor_lengths: list[int], scratch: Scratch
    ) -> DataFrame:
        """Return the merged repeated ``spans`` per ``key``, counting each text ``copies`` times."""
        anchor_length, *remaining_lengths = anchor_lengths
        runs = scratch.table(self._runs(texts, anchor_length), "anchors")
        anchor_counts = runs.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
        repeated_anchors = scratch.table(
            anchor_counts.filter("total > 1").select("anchor"), "shared-anchors"
        )
        candidates = lookup_join(
            runs, repeated_anchors, "anchor", spread_by="key", how="left_semi"
        )
        candidates = candidates.groupBy("key").agg(
            collect_set(array("start", "windows", "offset", "anchor")).alias("runs")
        )
        candidates = scratch.table(candidates, "wanted-runs")
        scratch.release(runs, repeated_anchors)

        extracted = scratch.table(
            self._pieces(join_by_key(texts, candidates)), "placed-pieces"
        )
        pieces = extracted.groupBy("piece", "anchor", "offset", "text").agg(
            F.sum("copies").alias("copies")
        )
        pieces = scratch.table(pieces, "pieces")
        piece_offsets = scratch.table(
            extracted.select("key", "piece", col("start").alias("shift")), "places"
        )
        scratch.release(candidates, extracted)

        piece_spans = scratch.table(
            self._search(pieces, anchor_length, remaining_lengths, scratch),
            "piece-spans",
        )
        scratch.release(pieces)
        shifted_span = struct(
            [(col(bound) + col("shift")).alias(bound) for bound in ("start", "end")]
        )
        joined = lookup_join(piece_offsets, piece_spans, "piece", spread_by="key")
        return joined.groupBy("key").agg(
            _merge_spans(collect_set(shifted_span)).alias("spans")
        )

    def _search(
        self,
        pieces: DataFrame,
        anchor_length: int,
        remaining_lengths: list[int],
        scratch: Scratch,
    ) -> DataFrame:
        if not remaining_lengths:
            return self.index(pieces, anchor_length)
        sizes = pieces.groupBy("anchor").agg(F.sum(length("text")).alias("size"))
        skewed_anchors = scratch.table(
            sizes.filter(col("size") > self.group_bytes).select("anchor"),
            "crowded-anchors",
        )
        if skewed_anchors.isEmpty():
            return self.index(pieces, anchor_length)
        regular, skewed = (
            lookup_join(pieces, skewed_anchors, "anchor", "piece", how)
            for how in ("left_anti", "left_semi")
        )
        skewed_spans = self._find(
            skewed.select(col("piece").alias("key"), "text", "copies"),
            remaining_lengths,
            scratch,
        )
        return self.index(regular, anchor_length).unionByName(
            skewed_spans.selectExpr("key AS piece", "inline(spans)")
        )

    def _runs(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        alphabet = self.alphabet
        window = self.window
        finder = _AnchorFinder(self.window, anchor_length)

        def find_anchor_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                row_indices, blocks = [], []
                for row_index, symbols in enumerate(
                    map(alphabet.split, chunk["text"].to_pylist())
                ):
                    for start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
                        blocks.append(
                            finder.runs(
                                alphabet.codes(
                                    symbols[start : start + _BLOCK_SIZE + window - 1]
                                ),
                                start,
                            )
                        )
                        row_indices.append(row_index)
                if blocks:
                    row_indices = np.repeat(
                        row_indices, [len(block[0]) for block in blocks]
                    )
                    *columns, anchor_counts = map(np.concatenate, zip(*blocks))
                    occurrences = (
                        anchor_counts * chunk["copies"].to_numpy()[row_indices]
                    )
                    yield pa.record_batch(
                        [chunk["key"].take(row_indices), *columns, occurrences],
                        schema.names,
                    )

        schema = build_output_schema(
            texts,
            "key",
            "anchor long, start long, windows long, offset long, occurrences long",
        )
        return texts.mapInArrow(find_anchor_runs, schema)

    def _pieces(self, texts: DataFrame) -> DataFrame:
        alphabet, window = self.alphabet, self.window
        types = (
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.int64(),
            pa.binary(),
            pa.binary(),
        )

        def extract_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(split_batches(batches), "runs", _BLOCK_SIZE):
                pieces = []
                for row_index, (text, runs) in enumerate(
                    zip(chunk["text"].to_pylist(), chunk["runs"].to_pylist())
                ):
                    symbols = alphabet.split(text)
                    for start, num_windows, offset, anchor in sorted(runs):
                        piece = alphabet.join(
                            symbols[start : start + num_windows + window - 1]
                        )
                        digest = hashlib.blake2b(piece, digest_size=16).digest()
                        pieces.append((row_index, start, offset, anchor, digest, piece))
                row_indices, *columns = map(pa.array, zip(*pieces), types)
                copies = chunk["copies"].take(row_indices).cast(pa.int64())
                yield pa.record_batch(
                    [chunk["key"].take(row_indices), *columns, copies], schema.names
                )

        schema = build_output_schema(
            texts,
            "key",
            "start int, offset int, anchor long, piece binary, text binary, copies long",
        )
        return texts.mapInArrow(extract_pieces, schema)


def iter_gaps(spans: list[Span]) -> Iterator[slice]:
    """Return slices for the gaps before, between and after sorted spans."""
    return map(
        slice, [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a start exceeds the previous end only where there is a gap.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return evaluate_once(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_sorted_bounds
    )


def _min_anchor_length(window: int) -> int:
    return max(1, window // 3)


class _AnchorFinder:
    """Finds the anchors of a block of windows with a rolling hash and a sliding minimum."""

    def __init__(self, window: int, anchor_length: int):
        self._window = window
        self._length = anchor_length
        self._shortest = _min_anchor_length(window)
        size = _BLOCK_SIZE + window
        self._powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        ) * np.uint64(_HASH_MULTIPLIER)
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_bits = np.uint64(2 ** size.bit_length() - 1)

    def runs(self, codes: np.ndarray, block_offset: int) -> tuple[np.ndarray, ...]:
        """Group consecutive windows with the same anchor into runs.

        Returns arrays of each run's anchor hash, start, window count, first anchor offset and anchor count.
        """
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])
        num_hashes = len(codes) - self._shortest + 1
        hashes = (
            prefix_sums[self._shortest :] - prefix_sums[:num_hashes]
        ) * self._inverses[:num_hashes]

        minima = hashes & ~self._position_bits | self._positions[:num_hashes]
        width = 1
        while step := min(width, self._window - self._shortest + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = (minima & self._position_bits).view(np.int64)
        if self._length > self._shortest:
            window_starts = np.arange(len(positions))
            positions = window_starts + (positions - window_starts) % (
                self._window - self._length + 1
            )

        starts = _find_run_boundaries(positions)
        positions = positions[starts[:-1]]
        anchors = (
            (prefix_sums[positions + self._length] - prefix_sums[positions])
            * self._inverses[positions]
        ).view(np.int64)
        # Periodic text repeats an anchor at many positions. Merge these into one run, unless runs must be single windows.
        run_bounds = (
            _find_run_boundaries(anchors)
            if self._length < self._window
            else np.arange(len(starts))
        )
        lo, hi = run_bounds[:-1], run_bounds[1:]
        run_starts = starts[lo]
        return (
            anchors[lo],
            run_starts + block_offset,
            starts[hi] - run_starts,
            positions[lo] - run_starts,
            hi - lo,
        )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
