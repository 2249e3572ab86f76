"""Resolve one run of each feed into accepted ratings and books, and report issues for all other rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from bindery.operators.joins import lookup_join
from bindery.operators.rules import Rules, find_issues, passes_rules
from bindery.plans.resolve.catalogues import (
    deduplicate_amazon_records,
    deduplicate_bx_records,
    join_title_map,
    build_title_map,
    merge_books,
)
from bindery.plans.resolve.ratings import (
    ValidatedRatings,
    select_most_frequent_titles,
    deduplicate_ratings,
)
from bindery.plans.validate import reasons
from bindery.plans.validate.feed_rules import amazon_book_rules, bx_book_rules
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, MAX_TITLE_LENGTH, RATINGS, Feed
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import FeedRows


def title_rules() -> Rules:
    """Return the validation rules for a resolved title. An overlong title does not fall back to another feed's."""
    return {
        reasons.MISSING_BOOK_TITLE: col("title").isNull(),
        reasons.TITLE_TOO_LONG: length("title") > MAX_TITLE_LENGTH,
    }


def filter_eligible_books(books: DataFrame) -> DataFrame:
    """Return the resolved books that have a valid title and can be loaded into the model."""
    return books.filter(passes_rules(title_rules()))


def resolve_books(feeds: FeedRows, current_year: int) -> DataFrame:
    """Return only the merged book records. The ratings are not reused, so they are not materialized."""
    linked_amazon_books = join_title_map(
        feeds[AMAZON_BOOKS], build_title_map(feeds[RATINGS])
    )
    return _build_book_records(
        deduplicate_ratings(feeds[RATINGS]),
        linked_amazon_books,
        feeds[BX_BOOKS],
        current_year,
    )


def resolve_feeds(feeds: FeedRows, current_year: int) -> Resolution:
    """Resolve ratings and books, materializing both because most model tables are derived from them."""
    ratings, linked_amazon_books = run_concurrently(
        feeds[RATINGS].sparkSession,
        [
            lambda: ValidatedRatings.of(feeds[RATINGS]),
            lambda: join_title_map(
                feeds[AMAZON_BOOKS],
                checkpoint(build_title_map(feeds[RATINGS]).drop("title_key")),
            ),
        ],
    )
    books = write_table(
        _build_book_records(
            ratings.survivors(), linked_amazon_books, feeds[BX_BOOKS], current_year
        ),
        "resolved_books",
    )
    return Resolution(feeds, current_year, ratings, linked_amazon_books, books)


@dataclass(frozen=True)
class Resolution:
    """Result of ``resolve_feeds``. Every staged rating is either in ``accepted_ratings`` or rejected with an issue."""

    feeds: FeedRows
    current_year: int
    ratings: ValidatedRatings
    linked_amazon_books: DataFrame
    books: DataFrame

    def accepted_ratings(self) -> DataFrame:
        """Return the deduplicated ratings of eligible books."""
        return self._join_ineligible_books(
            self.ratings.survivors(), ["isbn10"], "left_anti"
        )

    def ratings_of_ineligible_books(self) -> DataFrame:
        """Return the deduplicated ratings of ineligible books, with the resolved ``title`` that failed validation."""
        ratings = self.ratings.survivors().select(
            "isbn10", "ingestion_run_id", RATINGS.id_column
        )
        return self._join_ineligible_books(ratings, ["isbn10", "title"], "inner")

    def issues(self, feed: Feed) -> DataFrame:
        """Return all issues for a feed's run, each referencing its staged row."""
        if feed == RATINGS:
            title_issues = find_issues(
                self.ratings_of_ineligible_books(), title_rules(), feed.id_column
            )
            feed_issues = self.ratings.issues().unionByName(title_issues)
        elif feed == AMAZON_BOOKS:
            feed_issues = find_issues(
                self.linked_amazon_books,
                amazon_book_rules(self.current_year),
                feed.id_column,
            )
        else:
            feed_issues = find_issues(
                self.feeds[feed], bx_book_rules(self.current_year), feed.id_column
            )
        return feed_issues.select(lit(feed.staging_table).alias("source_table"), "*")

    def _join_ineligible_books(
        self, ratings: DataFrame, columns: list[str], how: str
    ) -> DataFrame:
        """Join ratings to ineligible books. The books are the small side, so the ratings usually avoid a shuffle."""
        ineligible_books = self.books.filter(~passes_rules(title_rules())).select(
            *columns
        )
        return lookup_join(
            ratings, ineligible_books, "isbn10", spread_by=RATINGS.id_column, how=how
        )


def _build_book_records(
    latest_ratings: DataFrame,
    linked_amazon_books: DataFrame,
    bx_books: DataFrame,
    current_year: int,
) -> DataFrame:
    return merge_books(
        select_most_frequent_titles(latest_ratings),
        deduplicate_amazon_records(linked_amazon_books, current_year),
        deduplicate_bx_records(bx_books, current_year),
    )
