"""Validation and repair of book identifiers."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    length,
    lit,
    lpad,
    struct,
    substring,
    translate,
    trim,
    upper,
    when,
)

from bindery.functions.text import is_full_match


def normalize_identifier(identifier: Column | str) -> Column:
    """Trim and uppercase the identifier."""
    return upper(trim(identifier))


def is_asin(identifier: Column | str) -> Column:
    """Check whether the identifier is an Amazon ASIN (``B0`` prefix) rather than an ISBN."""
    return normalize_identifier(identifier).startswith("B0")


def isbn10_check_digit(digits: Column) -> Column:
    """Compute the ISBN-10 check digit, which brings the sum of the first nine digits, weighted 10 to 2, to 0 mod 11.

    This runs on every staged row, so it parses all digits with a single cast. Digit d hex-encodes as "3d", so
    subtracting 30 from each pair yields the same digits in base 100. Since 100^k = 1 + 99k (mod 99 * 11), that
    number times 100^2 is congruent to the unweighted digit sum (always below 99) plus 99 times the weighted sum.
    """
    base100_value = F.hex(substring(digits, 1, 9)).try_cast("bigint") - int("30" * 9)
    weighted_sum = floor(base100_value % (99 * 11) * 100**2 % (99 * 11) / 99).cast(
        "int"
    )
    return substring(lit("0X987654321"), weighted_sum + 1, 1)


def is_valid_isbn10(identifier: Column | str) -> Column:
    """Check whether the identifier is an ISBN-10 with a valid check digit. Null input returns false.

    Case and surrounding spaces are ignored. Hyphenated and 13-digit forms are not valid.
    """
    trimmed = trim(identifier)
    check_digit_matches = upper(substring(trimmed, 10, 1)) == isbn10_check_digit(
        trimmed
    )
    return when(
        is_full_match(trimmed, "[0-9]{9}[0-9Xx]"), check_digit_matches
    ).otherwise(False)


def register_isbn_function(spark: SparkSession) -> None:
    """Offer the check to ``spark.sql`` in this session, as ``is_valid_isbn10(text)``."""
    spark.sql(r"""
        CREATE OR REPLACE TEMPORARY FUNCTION is_valid_isbn10(text STRING) RETURNS BOOLEAN
        RETURN text IS NOT NULL AND trim(text) RLIKE r'^[0-9]{9}[0-9Xx]\z' AND aggregate(
            sequence(1, 10), 0,
            (total, place) -> total + place * (instr('0123456789X', upper(substr(trim(text), place, 1))) - 1)
        ) % 11 = 0
        """)


def isbn10_to_book_id(isbn10: Column | str) -> Column:
    """Derive a unique, stable book ID from a valid ISBN-10 without a lookup: its first nine digits plus one."""
    return substring(isbn10, 1, 9).try_cast("bigint") + 1


def book_id_to_isbn10(book_id_column: str) -> Column:
    """Convert a book ID back to its ISBN-10. Inverse of ``isbn10_to_book_id``."""
    digits = lpad((col(book_id_column) - 1).cast("string"), 9, "0")
    return concat(digits, isbn10_check_digit(digits))


def repair_isbn10(identifier: Column | str) -> Column:
    """Return a struct with the first ``repair`` that yields a valid ISBN-10 and the resulting ``isbn10``.

    The repairs strip punctuation, convert a 978-prefixed ISBN-13, and restore leading zeros lost in a numeric cast.
    """
    cleaned = translate(upper(identifier), "- \t", "")
    is_isbn13 = is_full_match(cleaned, "978[0-9]{10}") & _has_valid_isbn13_checksum(
        cleaned
    )
    isbn_body = substring(cleaned, 4, 9)
    padded = lpad(cleaned, 10, "0")

    def build_result(repair: str, isbn10: Column) -> Column:
        return struct(lit(repair).alias("repair"), isbn10.alias("isbn10"))

    return (
        when(is_valid_isbn10(cleaned), build_result("punctuation", cleaned))
        .when(
            is_isbn13,
            build_result("isbn13", concat(isbn_body, isbn10_check_digit(isbn_body))),
        )
        .when(
            length(cleaned).between(7, 9) & is_valid_isbn10(padded),
            build_result("lost_zeros", padded),
        )
        .otherwise(build_result("none", lit(None).cast("string")))
    )


def _has_valid_isbn13_checksum(digits: Column) -> Column:
    weighted_digits = (
        substring(digits, i + 1, 1).try_cast("int") * (3 if i % 2 else 1)
        for i in range(13)
    )
    return sum(weighted_digits) % 10 == 0
