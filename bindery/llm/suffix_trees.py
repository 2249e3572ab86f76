"""Word-level substring deduplication using a prefix-partitioned suffix tree.

The tree is built over words and is sparse: it holds only suffixes that start at an anchor (see ``repeats``),
and every repeated window contains one. The full tree is never materialized. Suffixes are grouped by a prefix
one third of a window long, and groups that exceed the memory budget are split by longer prefixes, up to a
full window. Each group is the subtree under its prefix and is built independently. An internal node is a
right-maximal repeat; extending it to the left for as long as two of its leaves match makes it maximal.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exists, size, struct, when

from bindery.llm.batches import iter_rows
from bindery.llm.repeats import (
    REPEAT_SPAN_SCHEMA,
    Alphabet,
    RepeatSearch,
    Span,
    iter_gaps,
)

MIN_REPEAT_WORDS = 35
SUBTREE_BYTES = 256 << 10
_ROWS_PER_BATCH = 10_000

Words = tuple[bytes, ...]


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_words``, the maximal removed ``spans`` (half-open, in words) and the remaining text as
    ``kept``, with each word's trailing whitespace preserved. All occurrences are removed, including those that
    overlap, share a document or come from duplicate rows. Matches never cross document boundaries, so nothing
    is removed from null, empty or short texts. ``subtree_bytes`` only affects work distribution.
    """
    deduplicated = _search(min_words, subtree_bytes).remove_from(docs, col("doc_id"))
    return deduplicated.toDF("doc_id", "n_words", "spans", "kept").withColumn(
        "kept", col("kept").cast("string")
    )


def strip_repeated_passages(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS, length_column: str | None = None
) -> DataFrame:
    """Remove repeated passages as in ``remove_repeated_words``, preserving all input columns.

    Documents without repeats are unchanged, including those with null text. Documents with every word removed
    are dropped. For the rest, ``length_column`` is updated to the new character count.
    """
    passthrough = struct("*").withField("text", when(col("text").isNotNull(), ""))
    deduplicated = _search(min_words, SUBTREE_BYTES).remove_from(docs, passthrough)
    is_fully_removed = exists(
        "spans", lambda span: span["end"] - span["start"] == col("length")
    )
    text = concat("carried.text", col("kept").cast("string"))
    row = col("carried").withField("text", text)
    if length_column:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, when(size("spans") > 0, length).otherwise(row[length_column])
        )
    return (
        deduplicated.filter(~is_fully_removed).select(row.alias("row")).select("row.*")
    )


@dataclass
class Leaf:
    """A suffix truncated to one window, its left context (nearest word first) and the positions where both occur."""

    words: Words
    before: Words
    places: list[tuple[bytes, int]] = field(default_factory=list)
    occurrences: int = 0
    # Number of words that this leaf's repeats extend to the left and right of its start position.
    left: int = 0
    right: int = 0


def iter_internal_nodes(leaves: list[Leaf]) -> Iterator[tuple[int, list[Leaf]]]:
    """Yield each internal node's depth and leaves, building the subtree top-down (Giegerich, Kurtz and Stoye, 2003).

    A suffix with multiple occurrences also ends in an internal node, where those occurrences branch.
    """
    stack = [leaves]
    while stack:
        node_leaves = stack.pop()
        if len(node_leaves) == 1 and node_leaves[0].occurrences == 1:
            continue
        suffixes = [leaf.words for leaf in node_leaves]
        depth = _common_prefix_length(min(suffixes), max(suffixes))
        yield depth, node_leaves
        children = defaultdict(list)
        for leaf in node_leaves:
            if len(leaf.words) > depth:
                children[leaf.words[depth]].append(leaf)
        stack.extend(children.values())


def find_maximal_repeats(
    leaves: list[Leaf], min_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Return the (piece, start, end) spans covered by a subtree's maximal repeats of at least ``min_words`` words."""
    for depth, node_leaves in iter_internal_nodes(leaves):
        candidates = sorted(
            (leaf for leaf in node_leaves if len(leaf.before) + depth >= min_words),
            key=attrgetter("before"),
        )
        left_contexts = [leaf.before for leaf in candidates]
        lcp_lengths = [
            0,
            *map(_common_prefix_length, left_contexts, left_contexts[1:]),
            0,
        ]
        for leaf, previous_lcp, next_lcp in zip(
            candidates, lcp_lengths, lcp_lengths[1:]
        ):
            extension = (
                len(leaf.before)
                if leaf.occurrences > 1
                else max(previous_lcp, next_lcp)
            )
            if extension + depth >= min_words:
                leaf.left, leaf.right = max(leaf.left, extension), max(
                    leaf.right, depth
                )

    spans_by_piece = defaultdict(list)
    for leaf in filter(attrgetter("right"), leaves):
        for piece, start in leaf.places:
            spans_by_piece[piece].append((start - leaf.left, start + leaf.right))
    return (
        (piece, *span)
        for piece, spans in spans_by_piece.items()
        for span in _merge_spans(spans)
    )


def _search(min_words: int, subtree_bytes: int) -> RepeatSearch:
    def find_repeats(pieces: DataFrame, prefix_words: int) -> DataFrame:
        def search_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaf_groups = (
                _build_leaves(group, prefix_words, min_words)
                for _, group in groupby(iter_rows(batches), itemgetter(0))
            )
            repeat_spans = (
                span
                for leaves in leaf_groups
                for span in find_maximal_repeats(leaves, min_words)
            )
            for spans in batched(repeat_spans, _ROWS_PER_BATCH):
                columns = map(
                    pa.array, zip(*spans), (pa.binary(), pa.int32(), pa.int32())
                )
                yield pa.record_batch(list(columns), ["piece", "start", "end"])

        partitioned = pieces.select(
            "anchor", "piece", "offset", "text", "copies"
        ).repartition("anchor")
        return partitioned.sortWithinPartitions("anchor").mapInArrow(
            search_subtrees, REPEAT_SPAN_SCHEMA
        )

    return RepeatSearch(
        Alphabet(bytes.split, _hash_words, b" ".join, _remove_word_spans),
        min_words,
        subtree_bytes,
        find_repeats,
    )


def _build_leaves(
    pieces: Iterable[tuple], prefix_words: int, min_words: int
) -> list[Leaf]:
    """Build leaves for the suffixes of a group's pieces that start with the group's prefix."""
    leaves: dict[tuple[Words, Words], Leaf] = {}
    for _, piece, offset, text, n_copies in pieces:
        words = tuple(text.split())
        prefix = words[offset : offset + prefix_words]
        for start in range(len(words) - prefix_words + 1):
            if (
                words[start] == prefix[0]
                and words[start : start + prefix_words] == prefix
            ):
                left_context = words[max(0, start + prefix_words - min_words) : start]
                leaf_key = words[start : start + min_words], left_context[::-1]
                leaf = leaves.get(leaf_key) or leaves.setdefault(
                    leaf_key, Leaf(*leaf_key)
                )
                leaf.places.append((piece, start))
                leaf.occurrences += n_copies
    return list(leaves.values())


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _common_prefix_length(first: Words, second: Words) -> int:
    min_length = min(len(first), len(second))
    if first[:min_length] == second[:min_length]:
        return min_length
    return next(index for index in range(min_length) if first[index] != second[index])


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    words = re.findall(rb"\S+\s*", text)
    return leading_whitespace + b"".join(
        b"".join(words[gap]) for gap in iter_gaps(spans)
    )
