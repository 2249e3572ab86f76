"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their positions. A document
span that contains k of the window's n shingles must contain one of the n - k + 1 that are rarest in the
corpus, so only that prefix is joined. A candidate match must leave room for the window in the document
(length filter) and on both sides of the shingle (positional filter). Containment is then verified against
the actual words.

The corpus is scanned twice and never shuffled: a bounded-size bitmap prefilters its shingles during the scan,
and the subsequent join is exact regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    when,
    zip_with,
)

from bindery.llm.batches import (
    split_batches,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    build_output_schema,
)
from bindery.llm.documents import row_key, valid_utf8_text, drop_rows_by_key
from bindery.operators.joins import broadcast_if_small, lookup_join
from bindery.sources.scratch import Scratch

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least one in this many words matches the benchmark.
WORDS_PER_HIT = 20

_FILTER_BITS_PER_SHINGLE = 256
_MAX_FILTER_BITS = 1 << 27
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_hit``, matched item ids (``items``) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Each item is split into sliding windows of ``window_words`` words;
    a shorter item forms a single window. A window matches a document span of the same length if at least the
    fraction ``containment`` of its shingles (all by default) appear at the same positions. Every word in a
    matching span counts as a hit.

    Null texts and texts without words never match, on either side. Item ids are returned as sorted, distinct
    strings; an item with a null id contributes hits but is not listed.
    """
    results = _compute_contamination(docs, benchmark, window_words, containment)
    return results.select("key.doc_id", "n_words", "n_hit", "items", "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return drop_rows_by_key(
        docs,
        _compute_contamination(docs, benchmark, window_words, 1.0).filter(
            "contaminated"
        ),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = docs.select(row_key(), valid_utf8_text())
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.table(
            _build_benchmark_windows(benchmark, window_words, containment), "windows"
        )
        widths = [row.width for row in windows.select("width").distinct().collect()]
        tokens = windows.select(
            "*", posexplode("shingles").alias("offset", "shingle")
        ).drop("shingles")
        frequencies = scratch.table(
            _count_shingles(texts, _ShingleFilter(tokens, widths)),
            "shingle-frequencies",
        )

        ranked = lookup_join(
            tokens, frequencies, "shingle", spread_by="words", how="left"
        ).withColumn(
            "rarity",
            row_number().over(
                Window.partitionBy("words").orderBy("frequency", "shingle", "offset")
            ),
        )
        in_prefix = col("rarity") <= col("size") - col("needed") + 1
        prefixes = scratch.table(
            ranked.filter(in_prefix & col("frequency").isNotNull()), "prefixes"
        )

        doc_probes = scratch.table(
            _build_probes(texts, _ShingleFilter(prefixes, widths), window_words),
            "probes",
        )
        probes = doc_probes.select("key", "n_words", inline("probes"))
        hits = _verify_matches(
            lookup_join(probes, prefixes, "shingle", spread_by="key")
        )
        hits = hits.groupBy("key").agg(
            size(
                _collect_array_union(
                    sequence("start", col("start") + size("words") - 1)
                )
            )
            .cast("long")
            .alias("n_hit"),
            sort_array(_collect_array_union(col("items"))).alias("items"),
        )
        results = doc_probes.drop("probes").join(
            broadcast_if_small(scratch.table(hits, "hits")), "key", "left"
        )
        results = results.fillna(0, ["n_hit"]).withColumn(
            "items", coalesce("items", array())
        )
        is_contaminated = (col("n_hit") > 0) & (
            col("n_hit") * WORDS_PER_HIT >= col("n_words")
        )
        return scratch.result(
            results.withColumn("contaminated", is_contaminated), "contamination"
        )


class _ShingledChunk:
    """A tokenized chunk of texts, with its word hashes flattened into one array for shingle hashing."""

    def __init__(self, texts: pa.Array):
        self.words = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        self.offsets = lengths_to_offsets([len(words) for words in self.words])
        self._codes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64
        )
        self.owners = offsets_to_parent_indices(self.offsets)

    def hashes(self, width: int) -> np.ndarray:
        """Hash the shingle starting at each word. Hashes of shingles that run past the end of a text are invalid."""
        hashes = self._codes
        for offset in range(1, width):
            hashes = hashes * np.uint64(1_000_003) + np.roll(self._codes, -offset)
        return hashes.view(np.int64)


class _ShingleFilter:
    """A bitmap filter (at most 16 MB) on a table's ``shingle`` values: no false negatives, few false positives."""

    def __init__(self, table: DataFrame, widths: list[int]):
        self._widths = widths
        self._bits = min(
            _MAX_FILTER_BITS, _FILTER_BITS_PER_SHINGLE << table.count().bit_length()
        )
        bit_index = col("shingle").bitwiseAND(self._bits - 1)
        bitmap_words = (
            table.groupBy(shiftright(bit_index, 6))
            .agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
            .toArrow()
        )
        self._bitmap = np.zeros(self._bits // 64, np.int64)
        self._bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    def passing(self, shingled: _ShingledChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the shingles that pass the filter, sorted by position."""
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for width in self._widths:
            hashes = shingled.hashes(width)
            starts = np.flatnonzero(
                self._bitmap[(hashes & self._bits - 1) >> 6] >> (hashes & 63) & 1
            )
            starts = starts[
                starts + width <= shingled.offsets[shingled.owners[starts] + 1]
            ]
            candidates.append((starts, hashes[starts]))
        starts, hashes = map(np.concatenate, zip(*candidates))
        sort_indices = np.argsort(starts, kind="stable")
        return starts[sort_indices], hashes[sort_indices]


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return the distinct benchmark windows with their ``words``, ``items`` and ``shingles``.

    ``width`` is the words per shingle, ``size`` the shingle count, and ``needed`` the minimum overlap for a match.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=1 << 17):
            shingled, windows = _ShingledChunk(chunk["text"]), []
            hashes = {
                width: shingled.hashes(width) for width in range(1, SHINGLE_WORDS + 1)
            }
            for row_index, (words, offset) in enumerate(
                zip(shingled.words, shingled.offsets)
            ):
                length = min(window_words, len(words))
                width = min(SHINGLE_WORDS, length)
                for start in range(len(words) - length + 1 if words else 0):
                    shingles = hashes[width][offset + start :][: length - width + 1]
                    windows.append((row_index, words[start : start + length], shingles))
            if windows:
                row_indices, *columns = map(
                    pa.array,
                    zip(*windows),
                    (pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())),
                )
                yield pa.record_batch(
                    [chunk["item_id"].take(row_indices), *columns],
                    ["item_id", "words", "shingles"],
                )

    items = benchmark.select(col("item_id").cast("string"), valid_utf8_text())
    windows = items.mapInArrow(
        extract_windows, "item_id string, words array<string>, shingles array<long>"
    )
    n_shingles = size("shingles")
    return (
        windows.groupBy("words", "shingles")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumns(
            {
                "width": size("words") - n_shingles + 1,
                "size": n_shingles,
                "needed": ceil(n_shingles * containment - 1e-9),
            }
        )
    )


def _count_shingles(texts: DataFrame, shingle_filter: _ShingleFilter) -> DataFrame:
    """Return the corpus ``frequency`` of each ``shingle`` that passes the filter."""

    def count_partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            _, hashes = shingle_filter.passing(_ShingledChunk(chunk["text"]))
            yield pa.record_batch(
                list(np.unique_counts(hashes)), ["shingle", "frequency"]
            )

    counts = texts.select("text").mapInArrow(
        count_partition_shingles, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, window_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes``: candidate shingles with enough context to verify a window."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingled = _ShingledChunk(chunk["text"])
            starts, hashes = shingle_filter.passing(shingled)
            row_indices = shingled.owners[starts]
            positions = starts - shingled.offsets[row_indices]
            context_starts = np.maximum(positions - window_words + 1, 0)
            context_spans = zip(
                row_indices.tolist(),
                context_starts.tolist(),
                (positions + window_words).tolist(),
            )
            contexts = pa.array(
                [
                    b" ".join(shingled.words[row_index][start:end])
                    for row_index, start, end in context_spans
                ],
                pa.string(),
            )
            fields = {
                "shingle": hashes,
                "position": positions,
                "context_start": context_starts,
                "context": contexts,
            }
            probes = build_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.searchsorted(starts, shingled.offsets),
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_words": np.diff(shingled.offsets),
                    "probes": probes,
                }
            )

    probe_type = (
        "struct<shingle: long, position: long, context_start: long, context: string>"
    )
    return texts.mapInArrow(
        extract_probes,
        build_output_schema(texts, "key", f"n_words long, probes array<{probe_type}>"),
    )


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Keep the candidate pairs of probe and prefix token whose window matches the document at ``start``."""
    length, start = size("words"), col("start")
    aligned = candidates.withColumn(
        "start", (col("position") - col("offset")).cast("int")
    )
    aligned = aligned.filter(length <= col("n_words")).filter(
        start.between(0, col("n_words") - length)
    )
    span = F.slice(
        split("context", " "), (start - col("context_start") + 1).cast("int"), length
    )
    # A run of n matching words contributes max(n - width + 1, 0) matching shingles.
    match_mask = zip_with(
        span,
        "words",
        lambda doc_word, window_word: when(doc_word == window_word, "=").otherwise(" "),
    )
    overlap = aggregate(
        split(array_join(match_mask, ""), " "),
        lit(0),
        lambda acc, run: acc + greatest(F.length(run) - col("width") + 1, lit(0)),
    )
    return aligned.filter(overlap >= col("needed"))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
