"""Byte-level BPE encoding, using speculation and verification, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy longest match therefore proposes
tokens for every distinct word in a batch, all adjacent pairs are verified at once, and only words with an invalid
pair fall back to merging in rank order. There is no shuffle, and a task holds the vocabulary and a few MB of text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from bindery.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    split_batches,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from bindery.llm.documents import valid_utf8_text
from bindery.llm.vocabulary import NO_MERGE, Vocabulary, resolve_tokenizer_path
from bindery.llm.word_splitting import find_word_starts

# Vectorized passes need one iteration per byte of the longest word, so words longer than this are merged individually.
_LONG_WORD_THRESHOLD = 48

# Parallel arrays of token IDs and their word indices. Tokens are in order within each word.
Tokens = tuple[np.ndarray, np.ndarray]


def encode(
    docs_df: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, and optionally the round-tripped ``decoded`` text.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. No special tokens are added, but those that appear
    in the text are recognised. Null or empty text produces no IDs, and long text is never truncated.
    """
    codec = Codec(Vocabulary(Path(resolve_tokenizer_path(tokenizer_path)).read_bytes()))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            columns = {"doc_id": chunk["doc_id"], "ids": codec.encode(chunk["text"])}
            if decoded:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts_df = docs_df.select(col("doc_id").cast("long"), valid_utf8_text())
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if decoded else ""),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    Null lists decode to empty text, null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = Codec(Vocabulary(Path(resolve_tokenizer_path(tokenizer_path)).read_bytes()))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}
            )

    valid_ids = F.filter(
        "ids", lambda token: token.between(0, len(codec.vocabulary.spellings) - 1)
    )
    ids = coalesce(valid_ids, array()).cast("array<int>").alias("ids")
    return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class Codec:
    """Encodes and decodes Arrow arrays of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # A token may be proposed only if BPE-encoding its bytes produces that same token.
        token_bytes = vocabulary.spellings
        tokens, word_indices = self.merge(
            token_bytes, np.concatenate([vocabulary.byte_ids, vocabulary.merged])
        )
        reachable_tokens = tokens[tokens == word_indices]

        # The trie's root is node 0, and edge n, keyed by its parent and byte, leads to node n + 1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for byte_sequence in token_bytes.take(reachable_tokens).to_pylist():
            node = 0
            for byte in byte_sequence:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[terminal_nodes] = reachable_tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, offsets = flatten_binary_array(texts)
        starts = self._word_starts(data, offsets)
        words = build_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return build_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        data, offsets = flatten_binary_array(
            self.vocabulary.spellings.take(ids.flatten())
        )
        texts = build_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def propose(self, words: pa.Array, word_indices: np.ndarray) -> Tokens:
        """Tokenize the selected words from left to right using greedy longest match."""
        data, offsets = flatten_binary_array(words)
        token_chunks = []
        positions = offsets[word_indices]
        while len(word_indices):
            tokens = np.empty(len(word_indices), np.int32)
            ends = offsets[word_indices + 1]
            active = np.arange(len(word_indices))
            nodes = np.zeros(len(word_indices), np.int64)
            cursors = positions.copy()
            while len(active):
                nodes = self._edges.get_indexer(nodes << 8 | data[cursors]) + 1
                cursors += 1
                matched = np.flatnonzero(self._token_at[nodes] >= 0)
                tokens[active[matched]], positions[active[matched]] = (
                    self._token_at[nodes[matched]],
                    cursors[matched],
                )
                remaining = np.flatnonzero((nodes > 0) & (cursors < ends[active]))
                active = active[remaining]
                nodes = nodes[remaining]
                cursors = cursors[remaining]
            token_chunks.append((tokens, word_indices))
            word_indices = word_indices[positions < ends]
            positions = positions[positions < ends]
        return _sort_tokens_by_word(token_chunks)

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        The merges that produced the two tokens are undone in reverse rank order. A pair is incompatible if, at any
        step, the tokens on either side of the boundary have a merge that takes priority over the one just undone.
        """
        vocabulary = self.vocabulary
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        rank_limit = NO_MERGE
        while len(pair_indices):
            has_boundary_merge = vocabulary.ranks(left_ids, right_ids) < rank_limit
            is_compatible[pair_indices[has_boundary_merge]] = False
            last_ranks = np.maximum(
                vocabulary.made_by[left_ids], vocabulary.made_by[right_ids]
            )
            remaining = np.flatnonzero(~has_boundary_merge & (last_ranks >= 0))
            pair_indices = pair_indices[remaining]
            left_ids = left_ids[remaining]
            right_ids = right_ids[remaining]
            last_ranks = last_ranks[remaining]
            # Ties go to the leftmost merge, so a boundary merge also takes priority over an equal-rank one on the right.
            undo_right = vocabulary.made_by[right_ids] == last_ranks
            left_ids = np.where(undo_right, left_ids, vocabulary.rights[last_ranks])
            right_ids = np.where(undo_right, vocabulary.lefts[last_ranks], right_ids)
            rank_limit = last_ranks + undo_right
        return is_compatible

    def merge(self, words: pa.Array, selected_indices: np.ndarray) -> Tokens:
        """Encode the selected words with standard BPE, applying each word's lowest-rank merge on every pass."""
        data, offsets = flatten_binary_array(words.take(selected_indices))
        tokens = self.vocabulary.byte_ids[data]
        word_indices = selected_indices[offsets_to_parent_indices(offsets)]
        token_chunks = []
        while len(tokens):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            ranks = self.vocabulary.ranks(tokens, np.roll(tokens, -1))
            ranks[word_starts - 1] = NO_MERGE
            best_positions = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(tokens)), word_starts)
                & 0xFFFFFFFF
            )
            is_finished = ranks[best_positions] == NO_MERGE
            drop_mask = np.repeat(is_finished, np.diff(word_starts, append=len(tokens)))
            token_chunks.append((tokens[drop_mask], word_indices[drop_mask]))
            merge_positions = best_positions[~is_finished]
            tokens[merge_positions], drop_mask[merge_positions + 1] = (
                self.vocabulary.merged[ranks[merge_positions]],
                True,
            )
            tokens = tokens[~drop_mask]
            word_indices = word_indices[~drop_mask]
        return _sort_tokens_by_word(token_chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        special_tokens = self.vocabulary.specials
        special_indices = (
            pc.index_in(words, pa.array(special_tokens.keys(), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        is_regular = special_indices < 0
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_THRESHOLD

        tokens, word_indices = self.propose(
            words, np.flatnonzero(is_regular & ~is_long)
        )
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        is_verified = ~needs_fallback[word_indices]

        token_chunks = [
            (tokens[is_verified], word_indices[is_verified]),
            self.merge(words, np.flatnonzero(needs_fallback)),
        ]
        token_chunks.append(
            (
                np.fromiter(special_tokens.values(), np.int32)[
                    special_indices[~is_regular]
                ],
                np.flatnonzero(~is_regular),
            )
        )
        for word_index in np.flatnonzero(is_regular & is_long):
            tokens = self._merge_long(words[word_index].as_py())
            token_chunks.append((tokens, np.full(len(tokens), word_index)))
        tokens, word_indices = _sort_tokens_by_word(token_chunks)
        return build_list_array(
            tokens, lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        )

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Encode one word in O(n log n), using a heap of candidate merges over a linked list of tokens."""
        vocabulary, length = self.vocabulary, len(word)
        token_buffer = vocabulary.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = vocabulary.ranks(token_buffer[:-1], token_buffer[1:])
        heap = np.sort(
            (ranks << 32 | np.arange(length - 1))[ranks != NO_MERGE]
        ).tolist()
        tokens, prev_index, next_index = map(
            memoryview, (token_buffer, np.arange(-1, length), np.arange(1, length + 1))
        )
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_index[left]
            if (
                right == length
                or tokens[left] != vocabulary.lefts[rank]
                or tokens[right] != vocabulary.rights[rank]
            ):
                continue
            tokens[left], tokens[right] = int(vocabulary.merged[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                rank = (
                    vocabulary.rank(tokens[first], tokens[second])
                    if first >= 0 and second < length
                    else NO_MERGE
                )
                if rank != NO_MERGE:
                    heapq.heappush(heap, rank << 32 | first)
        return token_buffer[token_buffer >= 0]

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word start offsets, matching special tokens first and treating each as a separate word."""
        raw_bytes = data.tobytes()
        special_tokens = sorted(
            (token for token in self.vocabulary.specials if token in raw_bytes),
            key=len,
            reverse=True,
        )
        if not special_tokens:
            return find_word_starts(data, offsets)
        special_pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in special_pattern.finditer(raw_bytes, *bounds)
        ]
        in_special_token = np.zeros(len(data), bool)
        for start, end in spans:
            in_special_token[start + 1 : end] = True
        starts = find_word_starts(data, np.append(offsets, np.array(spans, np.int64)))
        return starts[~in_special_token[starts]]


def _sort_tokens_by_word(token_chunks: list[Tokens]) -> Tokens:
    tokens, word_indices = map(
        np.concatenate,
        zip((np.empty(0, np.int32), np.empty(0, np.int64)), *token_chunks),
    )
    order = np.argsort(word_indices, kind="stable")
    return tokens[order], word_indices[order]
