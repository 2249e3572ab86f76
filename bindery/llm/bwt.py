"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without the original texts.

A BWT has one row per suffix, in sorted order, holding the symbol that precedes the suffix. Every
text ends in a unique terminator, so the first rows correspond to the ends of the texts, in input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from bindery.llm.batches import lengths_to_offsets

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


class BurrowsWheelerTransform(NamedTuple):
    """The byte in each BWT row, and the indices of the rows that hold a terminator instead."""

    symbols: np.ndarray
    terminators: np.ndarray


class MergedSuffixArray(NamedTuple):
    """Each suffix's text index, length and longest common prefix (LCP) with the previous suffix, in merged order.

    The LCP length in ``common`` is exact where it reaches the merge depth or the end of the suffix. Otherwise it
    is a lower bound: the depth of the last pass in which the two suffixes were still tied.
    """

    text: np.ndarray
    length: np.ndarray
    common: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the texts concatenated in ``data``, using a suffix array built by prefix doubling."""
    num_texts = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + num_texts, offsets[1:], np.arange(num_texts)
    )
    size = len(symbols)
    symbol_bits = (num_texts + 255).bit_length()
    depth = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for lookahead in range(depth):
        keys <<= symbol_bits
        keys[: size - lookahead] |= symbols[lookahead:]

    suffix_order = _TieBlocks(size, "quicksort")
    suffix_order.refine(keys)
    while len(suffix_order.open):
        suffix_order.refine(suffix_order.block[suffix_order.open_rows + depth])
        depth *= 2
    preceding_symbols = symbols[suffix_order.rows - 1] - num_texts
    return BurrowsWheelerTransform(
        np.maximum(preceding_symbols, 0).astype(np.uint8),
        np.flatnonzero(preceding_symbols < 0),
    )


def merge(
    transforms: Sequence[BurrowsWheelerTransform], depth: int
) -> MergedSuffixArray:
    """Merge BWTs by interleaving their rows on the first ``depth`` symbols of each suffix.

    The interleave starts as the concatenated BWTs and is refined on each pass (Holt and McMillan, 2014).
    Rows from the same BWT keep their relative order: a pass only merges the sorted runs within blocks
    that are still tied, and the pass that separates two adjacent rows determines their LCP (Egidi and Manzini,
    2017). Prefix doubling, rather than advancing one symbol at a time, takes log(depth) passes.
    """
    first_symbols, successors, end_rows = _build_successor_links(transforms)
    text_indices, suffix_lengths = _locate_suffixes(successors, end_rows)

    num_doublings = 0
    while depth >> num_doublings > _SYMBOLS_PER_KEY:
        num_doublings += 1
    sorted_depth = depth >> num_doublings
    keys = first_symbols.astype(np.int64)
    lookahead_rows = successors
    for _ in range(sorted_depth - 1):
        keys = keys << _SYMBOL_BITS | first_symbols.take(lookahead_rows)
        lookahead_rows = successors.take(lookahead_rows)

    interleave = _TieBlocks(len(first_symbols), "stable")
    lcp = np.zeros(len(first_symbols), np.int32)
    lcp[interleave.refine(keys)] = sorted_depth
    for remaining_doublings in reversed(range(num_doublings)):
        interleave.keep_open(suffix_lengths[interleave.open_rows] >= sorted_depth)
        keys = interleave.block[lookahead_rows[interleave.open_rows]]
        lookahead_rows = lookahead_rows.take(lookahead_rows)
        sorted_depth = depth >> remaining_doublings
        if sorted_depth % 2:
            keys = (
                keys << _SYMBOL_BITS
                | first_symbols[lookahead_rows[interleave.open_rows]]
            )
            lookahead_rows = successors.take(lookahead_rows)
        lcp[interleave.refine(keys)] = sorted_depth
    suffix_lengths = suffix_lengths[interleave.rows]
    return MergedSuffixArray(
        text_indices[interleave.rows], suffix_lengths, np.minimum(lcp, suffix_lengths)
    )


class _TieBlocks:
    """A row ordering partitioned into blocks of ties. ``open`` lists the positions in blocks that may still be split."""

    def __init__(self, size: int, sort_kind: str):
        self.rows = np.arange(size)
        self.open = np.arange(size)
        self.open_rows = np.arange(size)
        self.block = np.zeros(size, np.int64)
        self._key_bits = size.bit_length() + _SYMBOL_BITS
        self._sorting = sort_kind

    def refine(self, keys: np.ndarray) -> np.ndarray:
        """Split the open blocks by sort key and return the positions still tied with the previous row."""
        keys = self.block[self.open_rows] << self._key_bits | keys
        order = np.argsort(keys, kind=self._sorting)
        self.open_rows, keys = self.open_rows[order], keys[order]
        is_tied = np.zeros(len(keys) + 1, bool)
        is_tied[1:-1] = keys[1:] == keys[:-1]
        self.rows[self.open] = self.open_rows
        self.block[self.open_rows] = np.maximum.accumulate(self.open * ~is_tied[:-1])
        tied_positions = self.open.compress(is_tied[:-1])
        self.keep_open(is_tied[:-1] | is_tied[1:])
        return tied_positions

    def keep_open(self, mask: np.ndarray) -> None:
        indices = np.flatnonzero(mask)
        self.open, self.open_rows = self.open[indices], self.open_rows[indices]


def _build_successor_links(
    transforms: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's first symbol and next-suffix row, plus the end-of-text rows, which link to themselves."""
    first_symbols, successors, end_rows = [], [], []
    for (symbols, terminators), row_offset in zip(
        transforms, lengths_to_offsets([len(bwt.symbols) for bwt in transforms])
    ):
        symbols = symbols.astype(np.uint16) + 1
        symbols[terminators] = 0
        rows = np.argsort(symbols, kind="stable")
        first_symbols.append(symbols[rows])
        rows[: len(terminators)] = np.arange(len(terminators))
        successors.append(rows + row_offset)
        end_rows.append(successors[-1][: len(terminators)])
    return (
        np.concatenate(first_symbols),
        np.concatenate(successors),
        np.concatenate(end_rows),
    )


def _locate_suffixes(
    successors: np.ndarray, end_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's text index and suffix length by traversing all texts backwards in lockstep."""
    predecessors = np.full(len(successors), -1)
    non_end_rows = np.flatnonzero(successors != np.arange(len(successors)))
    predecessors[successors[non_end_rows]] = non_end_rows
    text_indices = np.empty(len(successors), np.int32)
    suffix_lengths = np.empty(len(successors), np.int32)
    rows = end_rows
    active_texts = np.arange(len(end_rows), dtype=np.int32)
    steps = 0
    while len(rows):
        text_indices[rows], suffix_lengths[rows] = active_texts, steps
        rows, steps = predecessors[rows], steps + 1
        has_predecessor = rows >= 0
        rows = rows[has_predecessor]
        active_texts = active_texts[has_predecessor]
    return text_indices, suffix_lengths
