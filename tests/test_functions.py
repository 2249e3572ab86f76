"""Edge-case tests for column expressions. The malformed values are synthetic test data."""

import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, expr

from bindery.functions.genres import canonical_genre
from bindery.functions.isbn import (
    isbn10_to_book_id,
    is_valid_isbn10,
    book_id_to_isbn10,
    register_isbn_function,
    repair_isbn10,
)
from bindery.functions.parsing import (
    is_valid_score,
    parse_date,
    parse_votes,
    parse_year,
)
from bindery.functions.scores import is_positive, mean_score
from bindery.functions.text import (
    collation_sort_key,
    match_key,
    normalize_whitespace,
    trim_to_null,
)
from bindery.plans.validate.feed_rules import YEAR_PATTERNS
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS
from bindery.sources.tables import create_inline_table
from tests.support import make_isbn, rows


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on the ``text`` column and maps each input to its result."""

    def evaluate_expression(expression, texts):
        return dict(
            create_inline_table(spark, [[text] for text in texts], "text string")
            .select("text", expression)
            .collect()
        )

    return evaluate_expression


ISBN_CASES = {
    "100000001X": True,
    " 100000001x ": True,
    "0306406152": True,
    "0000000000": True,
    "9999999999": True,
    "1000000010": False,
    "X000000018": False,
    "0-306-40615-2": False,
    "9780306406157": False,
    "\t0306406152": False,
    "0306406152\n": False,
    "０306406152": False,
    "": False,
    None: False,
}


def test_validates_isbn_format_and_checksum(evaluate):
    assert evaluate(is_valid_isbn10("text"), ISBN_CASES) == ISBN_CASES


def test_isbn_sql_function_matches_column_expression(spark, evaluate):
    register_isbn_function(spark)
    assert evaluate(expr("is_valid_isbn10(text)"), ISBN_CASES) == ISBN_CASES


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(0, 10**9 - 1), min_size=20, max_size=20))
def test_single_digit_change_invalidates_isbn(evaluate, numbers):
    valid_isbns = {make_isbn(number) for number in numbers}
    variants = {
        isbn[:i] + digit + isbn[i + 1 :]
        for isbn in valid_isbns
        for i in range(10)
        for digit in "0123456789X"
    }
    assert evaluate(is_valid_isbn10("text"), variants) == {
        isbn: isbn in valid_isbns for isbn in variants
    }


def test_isbn_to_book_id_round_trip(spark):
    books_df = create_inline_table(
        spark,
        [[make_isbn(number)] for number in (0, 6, 100000001, 999999999)],
        "isbn10 string",
    )
    assert rows(
        books_df.withColumn("id", isbn10_to_book_id("isbn10")).select(
            book_id_to_isbn10("id")
        )
    ) == rows(books_df)


def test_repairs_recoverable_isbns(evaluate):
    expected = {
        "0-306 40615\t2": ("punctuation", "0306406152"),
        "978-0-306-40615-7": ("isbn13", "0306406152"),
        "9780306406158": ("none", None),
        "9791090636071": ("none", None),
        "306406152": ("lost_zeros", "0306406152"),
        "19": ("none", None),
        "junk": ("none", None),
    }
    assert evaluate(repair_isbn10("text"), expected) == expected


def test_scores_are_validated_at_two_decimal_places(evaluate):
    valid = [" 4 ", "1", "5", "0.995", "5.004", "04.0", "5." + "0" * 60]
    invalid = [
        None,
        "",
        "4.",
        ".5",
        "+4",
        "4e0",
        "4,5",
        "0.994",
        "5.005",
        "100",
        "9" * 50,
        "4\n",
        "NaN",
    ]
    assert evaluate(is_valid_score("text"), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_parse_date_rejects_invalid_dates_and_surrounding_whitespace(evaluate):
    valid = ["2020-02-29", "1000-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "1900-02-29",
        "2020-2-9",
        "0999-01-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-00-10",
        None,
    ]
    expected = {
        **{text: date.fromisoformat(text) for text in valid},
        **dict.fromkeys(invalid),
    }
    assert evaluate(parse_date("text"), expected) == expected


def test_parse_votes_accepts_only_unsigned_32_bit_integers(evaluate):
    expected = {
        "0": 0,
        "007": 7,
        "4294967295": 2**32 - 1,
        **dict.fromkeys(["4294967296", "9" * 25, "-1", "1.0", " 1"]),
    }
    assert evaluate(parse_votes("text"), expected) == expected


@pytest.mark.parametrize(
    "feed, with_decimals", [(AMAZON_BOOKS, None), (BX_BOOKS, 2005)]
)
def test_parse_year_accepts_1450_through_next_year(evaluate, feed, with_decimals):
    expected = {
        "1449": None,
        "1450": 1450,
        "2031": 2031,
        "2032": None,
        " 2005": None,
        "2005.0": with_decimals,
    }
    assert evaluate(parse_year("text", YEAR_PATTERNS[feed], 2030), expected) == expected


def test_trim_strips_only_spaces_and_normalize_collapses_all_whitespace(evaluate):
    assert evaluate(trim_to_null("text"), ["  ", " \ta "]) == {
        "  ": None,
        " \ta ": "\ta",
    }
    assert evaluate(normalize_whitespace("text"), [" \ta \xa0\nspace "]) == {
        " \ta \xa0\nspace ": " a space"
    }


def test_match_key_grouping_matches_unicode_collation(spark):
    words = "Émile emile Straße strasse Søren soren Łódź lodz Œuvre oeuvre Æsir aesir İzmir izmir Nguyễn nguyen"
    words += " Οδός οδοσ Ёлка елка мой мои Ｗide wide カタ かた がた कमल कमाल 李四 a-b ab a.b Þór thor"
    words += " 한국 소설 하국 क़ क கொடு கெடு কোন কেন ﬁre fire ĳs ijs … ... ٣ 3 آب اب ﺁب שלום שלומ きゃ きや ½ co\xadop coop"
    texts = [*words.split(), "a b", "a\xa0b", "a  b", "a\tb"]
    variants = {
        unicodedata.normalize(form, case_variant)
        for text in texts
        for case_variant in (text, text.upper())
        for form in ("NFC", "NFD")
    }
    df = create_inline_table(spark, [[text] for text in variants], "text string")

    def collect_groups(key):
        return {
            frozenset(row.texts)
            for row in df.groupBy(key)
            .agg(collect_list("text").alias("texts"))
            .collect()
        }

    assert collect_groups(match_key("text")) == collect_groups(
        collation_sort_key("text")
    )


def test_canonical_genre_uses_first_matching_keyword(evaluate):
    expected = {
        "science fiction": "sci-fi",
        "nonfiction": "fiction",
        "nineteenth century": "young-adult",
        "historical fiction": "history",
        "MÝSTERY": "mystery",
        "computer science": "technology-computers",
        "poetry": "other",
    }
    assert evaluate(canonical_genre(match_key("text")), expected) == expected


def test_mean_score_avoids_double_rounding_and_overflow(spark):
    totals = [
        (330, 8),
        (41_249_999, 1_000_000),
        (45 * 10**12, 10**12),
        (0, 0),
        (None, 0),
    ]
    means = (
        create_inline_table(spark, totals, "score_tenths bigint, rating_count bigint")
        .select(mean_score())
        .collect()
    )
    assert [row[0] for row in means] == [
        Decimal("4.13"),
        Decimal("4.12"),
        Decimal("4.50"),
        None,
        None,
    ]


def test_positive_threshold_rounds_up_to_next_tenth(spark):
    scores_df = create_inline_table(
        spark, [[Decimal("4.2")], [Decimal("4.3")]], "score decimal(2,1)"
    )
    assert rows(scores_df.filter(is_positive(4.25))) == [(Decimal("4.3"),)]
