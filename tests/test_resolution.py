"""Tests for tie-breaking and boundary cases in resolution, using hand-computed expected results."""

from decimal import Decimal

import pytest

from bindery.plans.normalize.names import (
    extract_author_mentions,
    extract_publisher_mentions,
)
from bindery.plans.resolve.catalogues import deduplicate_bx_records, build_title_map
from bindery.plans.resolve.ratings import (
    select_most_frequent_titles,
    get_superseded_ratings,
    deduplicate_ratings,
)
from bindery.plans.resolve.resolution import resolve_feeds
from bindery.plans.validate.feed_rules import parse_ratings
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS
from bindery.sources.tables import create_inline_table
from tests.support import create_arrow_table, make_isbn, rows

VALID_ROW = {
    "identifier": make_isbn(1),
    "title": "Title",
    "user_id": "ada",
    "score": "4.0",
}


@pytest.fixture(scope="module")
def staged(spark):
    """Return a factory for staging DataFrames. Each row is VALID_ROW with the given overrides, and ids start at 1."""

    def create_staging_df(feed, *overrides):
        raw_rows = [
            {f"{name}_raw": value for name, value in (VALID_ROW | override).items()}
            for override in overrides
        ]
        records = [
            {feed.id_column: row_id, "ingestion_run_id": 1, **row}
            for row_id, row in enumerate(raw_rows, start=1)
        ]
        return spark.createDataFrame(create_arrow_table(records, feed.staging_schema))

    return create_staging_df


def test_scores_are_parsed_from_raw_text_without_double_rounding(staged):
    parsed = parse_ratings(
        staged(
            RATINGS, *({"score": text} for text in ("4.25", "4.249", "0.995", " 5.004"))
        )
    )
    assert [score for _, score in rows(parsed, RATINGS.id_column, "score")] == [
        Decimal("4.3"),
        Decimal("4.2"),
        1,
        5,
    ]


def test_rating_deduplication_prefers_dated_rows_and_breaks_ties_by_highest_id(staged):
    ratings = staged(
        RATINGS,
        {"review_time": "2020-01-01"},
        {"review_time": "2020-01-01", "user_id": " ÁDA"},
        {"review_time": "2019-01-01"},
        {"review_time": None},
        {"review_time": "2024-01-01", "score": "bad"},
    )
    assert rows(deduplicate_ratings(ratings), RATINGS.id_column, "source_user_id") == [
        (2, "ÁDA")
    ]
    assert rows(get_superseded_ratings(ratings)) == [(1, 2, 2), (3, 3, 2), (4, 4, 2)]


def test_rejected_rating_still_makes_its_title_ambiguous(staged):
    ratings = staged(
        RATINGS,
        {},
        {"identifier": make_isbn(2), "title": "TÍTLE ", "score": "bad"},
        {"identifier": "junk"},
    )
    assert rows(
        build_title_map(ratings), "title_key", "isbn10", "identifier_count"
    ) == [("Title", make_isbn(1), 2)]


@pytest.mark.parametrize(
    "titles, winner",
    [
        (["Zebra", "apple"], ("apple", 1)),
        (["apple pie", "apple"], ("apple", 1)),
        (["apple", "zébra", "ZEBRA", None, None, None], ("zébra", 2)),
        ([None], (None, 0)),
    ],
)
def test_titles_are_selected_by_frequency_then_alphabetically(staged, titles, winner):
    ratings = staged(
        RATINGS,
        *(
            {"title": title, "user_id": str(user_id)}
            for user_id, title in enumerate(titles)
        ),
    )
    assert rows(
        select_most_frequent_titles(deduplicate_ratings(ratings)), "title", "votes"
    ) == [winner]


def test_catalogue_deduplication_prefers_most_complete_then_latest_row(staged):
    sparse_row = {"author": " ", "language": "en", "published_year": "1999"}
    books = staged(BX_BOOKS, {"author": "A"}, {"genre": "G"}, sparse_row)
    assert rows(
        deduplicate_bx_records(books, 2025),
        BX_BOOKS.id_column,
        "author_text",
        "genre_text",
    ) == [(2, None, "G")]


def test_overlong_title_has_no_fallback_and_row_can_have_multiple_issues(staged):
    ratings = staged(
        RATINGS,
        {"title": "📚" * 501},
        {"identifier": make_isbn(2), "title": "📚" * 500},
        {"user_id": "u" * 51, "score": "6"},
    )
    feeds = {
        RATINGS: ratings,
        AMAZON_BOOKS: staged(AMAZON_BOOKS),
        BX_BOOKS: staged(BX_BOOKS, {}),
    }
    resolution = resolve_feeds(feeds, 2025)
    assert rows(resolution.accepted_ratings(), RATINGS.id_column) == [(2,)]
    assert rows(resolution.issues(RATINGS), "source_record_id", "reason_code") == [
        (1, "title_too_long"),
        (3, "invalid_score"),
        (3, "invalid_user_id"),
    ]


def test_commas_split_authors_but_not_publishers(spark):
    names = "Ann  Lee, ann lee,, Bo"
    books = create_inline_table(
        spark,
        [(make_isbn(1), names, names)],
        "isbn10 string, author_text string, publisher_name string",
    )
    assert rows(extract_author_mentions(books), "name", "label") == [
        ("Ann Lee", "ann lee"),
        ("Bo", "bo"),
    ]
    assert rows(extract_publisher_mentions(books), "name") == [
        ("Ann Lee, ann lee,, Bo",)
    ]
