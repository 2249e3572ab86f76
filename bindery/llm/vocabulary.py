"""Tokenizer path resolution and lookup tables for byte-level BPE vocabularies."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NO_MERGE = 2**31 - 1


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer under ``TOKENIZER_DIR``."""
    return (
        str(path)
        if path
        else os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file does not describe plain byte-level BPE."""


class Vocabulary:
    """The tokens and merges of a ``tokenizers`` JSON file, as arrays indexed by token id or by merge rank."""

    def __init__(self, description: bytes):
        config = json.loads(description)
        if not _is_plain_byte_bpe(config):
            raise UnsupportedTokenizer(
                "Only byte-level BPE without a normalizer or further options is supported"
            )
        token_ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = np.array(
            [token_ids[character] for character in alphabet], np.int32
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merge_triples = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merges
        ]
        self.lefts, self.rights, self.merged = (
            np.array(merge_triples, np.int32).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(_pack_pair_keys(self.lefts, self.rights))

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        token_bytes = {token_id: text for text, token_id in self.specials.items()}
        for text, token_id in token_ids.items():
            if token_id not in token_bytes:
                token_bytes[token_id] = text.translate(byte_decoder).encode("latin-1")
        self.spellings = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 1)
            ],
            pa.large_binary(),
        )

        self.made_by = np.full(len(self.spellings), -1, np.int32)
        self.made_by[self.merged] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(
            self.made_by[self.lefts], self.made_by[self.rights]
        )
        if (self.made_by[self.merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise UnsupportedTokenizer(
                "Each token must come from one merge, of tokens that were made before it"
            )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` for pairs without a merge."""
        return self._pairs.get_indexer(_pack_pair_keys(left_ids, right_ids)) & NO_MERGE

    def rank(self, left_id: int, right_id: int) -> int:
        """Return the merge rank of a single token pair, or ``NO_MERGE``."""
        key = left_id << 32 | right_id
        return self._pairs.get_loc(key) if key in self._pairs else NO_MERGE


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    replacements = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(replacements)
        )
        for byte in range(256)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in added_token_options
        )
        and all(character in model["vocab"] for character in _byte_alphabet())
    )
