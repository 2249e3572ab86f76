"""DuckDB SQL fragments shared by the ``sql`` modules, which provide reference queries for the tests."""


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def trim_to_null(text: str) -> str:
    """Return SQL that trims the text and converts blank values to null."""
    return f"nullif({trim(text)}, '')"


def normalize_whitespace(text: str) -> str:
    """Return SQL that trims the text and collapses each run of Unicode whitespace to one space."""
    return rf"regexp_replace({trim(text)}, '[\t-\r\x85\pZ]+', ' ', 'g')"


def fold_case_and_accents(text: str) -> str:
    """Return SQL that lowercases the text and strips accents."""
    return f"strip_accents(lower({text}))"


def is_isbn10(identifier: str) -> str:
    text = f"upper({trim(identifier)})"
    checksum = f"list_sum([(11 - place) * (strpos('0123456789X', ({text})[place]) - 1) FOR place IN range(1, 11)])"
    return f"coalesce(regexp_full_match({text}, '[0-9]{{9}}[0-9X]') AND {checksum} % 11 = 0, false)"


def mean(score: str) -> str:
    """Return a SQL aggregate for the exact mean score, rounded half up to two decimal places."""
    total = f"sum(({score} * 100)::BIGINT)"
    hundredths = f"sign({total}) * ((2 * abs({total}) + count({score})) // nullif(2 * count({score}), 0))"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(4, 2)"


def crc32(text: str) -> str:
    """Return SQL that computes the CRC-32 of the text's UTF-8 bytes, bit by bit."""
    octets = f"[('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode({text})), '..')]"
    bits = (
        f"flatten([[(octet >> shift) & 1 FOR shift IN range(8)] FOR octet IN {octets}])"
    )
    reducer = "lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384)"
    return f"xor(list_reduce({bits}, {reducer}, 4294967295::BIGINT), 4294967295)"


def labelled_counts(
    name_column: str, value_column: str, queries: dict[str, str]
) -> str:
    """Return SQL that produces one row per named scalar query, with its name and bigint result."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS {name_column}, ({query})::BIGINT AS {value_column}"
        for name, query in queries.items()
    )
