"""Text cleaning and case- and accent-insensitive comparison."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    collate,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_like,
    regexp_replace,
    trim,
    when,
)

# Combining classes of the marks that are letters rather than accents: viramas and the vowel signs of Telugu,
# Thai, Lao and Tibetan. Other vowel signs have class zero.
_LETTER_MARK_CLASSES = (0, 9, 84, 91, 103, 118, 129, 130, 132)
# Unicode name substrings that identify marks treated as accents despite having combining class zero.
_ACCENT_NAMES = (
    "CANDRABINDU",
    "ANUSVARA",
    "VISARGA",
    "VARIATION SELECTOR",
    "COMBINING",
)
# Letters that Unicode collation treats as variants of others, although they have no decomposition.
_VARIANT_LETTERS = {
    "ð": "d",
    "ø": "o",
    "đ": "d",
    "ħ": "h",
    "ł": "l",
    "ґ": "г",
    "æ": "ae",
    "œ": "oe",
}
_VARIANT_NAMES = re.compile(
    "((?:HEBREW|HIRAGANA|KATAKANA) LETTER) (?:FINAL|SMALL) (.+)"
)
# Letters that decompose but that Unicode collation treats as distinct: Cyrillic short i, Arabic hamzas.
_PRESERVED_LETTERS = "й\u0622\u0623\u0624\u0625\u0626"
_KATAKANA_TO_HIRAGANA = {
    code_point: code_point - 0x60 for code_point in range(0x30A1, 0x30F7)
}
# Hangul syllables combine 19 initials, 21 vowels and 28 finals, where final 0 means no final (Unicode, 3.12).
_HANGUL = range(0xAC00, 0xAC00 + 19 * 21 * 28)
_FIRST_INITIAL = 0x1100
_FIRST_VOWEL = 0x1161
_FIRST_FINAL = 0x11A7
# All of Unicode except ASCII, unified Han characters, Hangul syllables and the private-use and unassigned planes.
_FOLDED_BLOCKS = (
    (0x80, 0x3400),
    (0xA000, 0xAC00),
    (0xF900, 0x20000),
    (0x2F800, 0x2FA20),
    (0xE0000, 0xE01F0),
)
_HASH_TABLE_BUCKETS = 509
_ENTRY_MARK, _PAGE_MARK = "\uffff", "\ufffe"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces (U+0020 only), returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim spaces, then collapse each run of Unicode whitespace to one space."""
    return regexp_replace(trim(text), r"(?U)\s+", " ")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def match_key(text: Column | str) -> Column:
    """Fold text to lowercase base letters so that case and accent variants of a name share one key.

    The key substitutes for equality under the ``UNICODE_CI_AI`` collation. As a plain string, it can be hash
    aggregated, salted, stored and used in streaming state, and grouping by it is about three times as fast.
    """
    lowered = lower(text)
    folded = call_function("transform", array(lowered), _build_fold_lambda())[0]
    return when(octet_length(text) == length(text), lowered).otherwise(folded)


def collation_sort_key(text: Column | str) -> Column:
    """Return a case- and accent-insensitive Unicode collation sort key, so ``apple`` sorts before ``Zebra``."""
    return collate(text, "UNICODE_CI_AI")


def concat_or_null(separator: str, *parts: Column) -> Column:
    """Join the non-null parts with the separator, returning null if the result is empty."""
    joined = concat_ws(separator, *parts)
    return when(joined != "", joined)


@cache
def _build_fold_lambda() -> Column:
    """Build a SQL lambda that folds lowercase text to base letters, one ASCII run or other character at a time."""
    composed_sql = "lowered"
    for letter in _PRESERVED_LETTERS:
        composed_sql = f"replace({composed_sql}, '{unicodedata.normalize('NFD', letter)}', '{letter}')"
    pieces_sql = rf"regexp_extract_all({composed_sql}, r'(?s)\p{{ASCII}}+|.', 0)"
    return expr(
        f"lowered -> array_join(transform({pieces_sql}, piece -> {_base_form_sql()}), '')"
    )


def _base_form_sql() -> str:
    """Return SQL for the base form of ``piece``, using arithmetic for Hangul and a hash table lookup otherwise."""
    buckets = [""] * _HASH_TABLE_BUCKETS
    for character in (
        chr(code_point) for block in _FOLDED_BLOCKS for code_point in range(*block)
    ):
        if (
            character == character.lower()
            and (base_form := _fold_character(character)) != character
        ):
            buckets[ord(character) % _HASH_TABLE_BUCKETS] += (
                _ENTRY_MARK + character + base_form
            )
    hash_table = _PAGE_MARK.join(buckets).replace("\\", "\\\\").replace("'", "\\'")
    bucket_sql = (
        f"split('{hash_table}', '{_PAGE_MARK}')[ascii(piece) % {_HASH_TABLE_BUCKETS}]"
    )
    # The lookup uses the last matching entry, so prepend an identity mapping as the default.
    entry_sql = f"substring_index(concat('{_ENTRY_MARK}', piece, piece, {bucket_sql}), concat('{_ENTRY_MARK}', piece), -1)"

    syllable_index = f"(ascii(piece) - {_HANGUL.start})"
    jamo = (
        f"hex({_FIRST_INITIAL} + {syllable_index} div (21 * 28))",
        f"hex({_FIRST_VOWEL} + {syllable_index} div 28 % 21)",
        f"if({syllable_index} % 28 = 0, '', hex({_FIRST_FINAL} + {syllable_index} % 28))",
    )
    hangul_sql = f"decode(unhex(concat({', '.join(jamo)})), 'UTF-16BE')"
    is_hangul = f"{syllable_index} >= 0 AND {syllable_index} < {len(_HANGUL)}"
    return f"if({is_hangul}, {hangul_sql}, substring_index({entry_sql}, '{_ENTRY_MARK}', 1))"


def _fold_character(character: str) -> str:
    """Reduce a character to its base form by folding case, accents and compatibility variants."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if character in _PRESERVED_LETTERS:
        return character
    # Treat a standalone accent (Sk) as an ordinary symbol; NFKC would turn it into a space plus a combining mark.
    for form in ("NFD",) if category == "Sk" else ("NFKC", "NFD"):
        if (normalized := unicodedata.normalize(form, character)) != character:
            return "".join(map(_fold_character, normalized))
    if unicodedata.combining(character) not in _LETTER_MARK_CLASSES or category == "Cf":
        return ""
    if category.startswith("M") and any(
        keyword in unicodedata.name(character) for keyword in _ACCENT_NAMES
    ):
        return ""
    if (normalized := character.casefold().lower()) != character:
        return "".join(map(_fold_character, normalized))
    if category == "Lo" and (
        variant := _VARIANT_NAMES.match(unicodedata.name(character, ""))
    ):
        return _fold_character(unicodedata.lookup(" ".join(variant.groups())))
    return _VARIANT_LETTERS.get(character) or character.translate(_KATAKANA_TO_HIRAGANA)
