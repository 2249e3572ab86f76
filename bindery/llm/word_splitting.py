"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

A word is an English contraction suffix; a run of letters, digits or other symbols with an optional leading
space; or a run of whitespace, excluding its last character when more text follows.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A sample letter, digit and symbol. A character's class is the index of the sample it forms a single word with.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in valid UTF-8 ``data``.

    Words never cross ``boundaries``, which must include the start and end of the data.
    """
    offsets = np.flatnonzero((data & 0xC0) != 0x80)
    lead_bytes = data[offsets]
    num_chars = len(offsets)
    classes = _classify_code_points(np.arange(128))[lead_bytes & 0x7F]
    non_ascii = np.frombuffer(
        data[data >= 128].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points, inverse_indices = np.unique(non_ascii, return_inverse=True)
    classes[lead_bytes >= 128] = _classify_code_points(code_points)[inverse_indices]

    is_boundary = np.zeros(num_chars + 1, bool)
    is_boundary[np.searchsorted(offsets, boundaries)] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:num_chars] |= classes[1:] != classes[:-1]

    whitespace_ends = np.flatnonzero(
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_boundary[1:num_chars]
    )
    is_word_start[whitespace_ends] = True
    is_word_start[whitespace_ends[lead_bytes[whitespace_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_word_start[:num_chars])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[lead_bytes[matches + distance] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return offsets[is_word_start[:num_chars]]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points by probing ``tokenizers``, so the classes match the Unicode version it was built with."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        matches = (
            index
            for index, sample in enumerate(_CHAR_CLASS_SAMPLES)
            if len(pre_tokenize(sample + char)) == 1
        )
        return next(matches, _WHITESPACE_CLASS)

    return np.array(
        [classify(chr(code_point)) for code_point in code_points.tolist()], np.uint8
    )
