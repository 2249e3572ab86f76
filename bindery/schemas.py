"""Schema definitions for the feeds, the audit tables and the normalized model."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A CSV feed and the staging table that stores its records as unvalidated strings."""

    source_name: str
    staging_table: str
    id_column: str
    run_column: str
    raw_columns: tuple[str, ...]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.raw_columns)

    @property
    def staging_schema(self) -> str:
        return f"{self.id_column} bigint, ingestion_run_id bigint, {self.raw_schema}"


RATINGS = Feed(
    source_name="amazon_ratings",
    staging_table="stg_amazon_rating",
    id_column="staging_rating_id",
    run_column="amazon_rating_run_id",
    raw_columns=(
        "identifier_raw",
        "title_raw",
        "user_id_raw",
        "score_raw",
        "review_time_raw",
        "review_summary_raw",
        "helpful_yes_raw",
        "helpful_total_raw",
    ),
)
AMAZON_BOOKS = Feed(
    source_name="amazon_books",
    staging_table="stg_amazon_book",
    id_column="staging_amazon_book_id",
    run_column="amazon_book_run_id",
    raw_columns=(
        "title_raw",
        "description_raw",
        "author_raw",
        "publisher_raw",
        "genre_raw",
        "published_year_raw",
    ),
)
BX_BOOKS = Feed(
    source_name="bx_books",
    staging_table="stg_bx_book",
    id_column="staging_bx_book_id",
    run_column="bx_book_run_id",
    raw_columns=(
        "identifier_raw",
        "title_raw",
        "author_raw",
        "published_year_raw",
        "publisher_raw",
        "language_raw",
        "genre_raw",
    ),
)
FEEDS = (RATINGS, AMAZON_BOOKS, BX_BOOKS)

FEED_RECORD_SCHEMA = (
    "record_id bigint, source_name string, source_file string, record_text string"
)

INGESTION_RUN_SCHEMA = (
    "ingestion_run_id bigint, source_name string, source_file string, source_sha256 string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, status string, error_message string"
)
TRANSFORMATION_RUN_SCHEMA = (
    "transformation_run_id bigint, amazon_rating_run_id bigint, amazon_book_run_id bigint, "
    "bx_book_run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
    "books_loaded bigint, ratings_loaded bigint, error_message string"
)

# Schemas for a copy of a site's operational data, with the three staging tables combined into one.
OPERATIONS_TABLE_SCHEMAS = {
    "ingestion_run": f"{INGESTION_RUN_SCHEMA}, rows_loaded bigint, rows_rejected bigint",
    "transformation_run": TRANSFORMATION_RUN_SCHEMA,
    "staged_record": "staging_id bigint, source_table string, ingestion_run_id bigint, "
    + ", ".join(
        dict.fromkeys(f"{name} string" for feed in FEEDS for name in feed.raw_columns)
    ),
    "rejected_record": (
        "rejected_record_id bigint, ingestion_run_id bigint, source_table string, source_record_id bigint, "
        "reason_code string, disposition string, reason_detail string, created_at timestamp_ntz"
    ),
}

MODEL_TABLE_SCHEMAS = {
    "publisher": "publisher_id bigint, publisher_name string, publisher_key string",
    "author": "author_id bigint, author_name string, author_key string",
    "genre": "genre_id bigint, genre_name string, canonical_genre string",
    "reader": "reader_id bigint, source_user_id string",
    "book": (
        "book_id bigint, isbn10 string, publisher_id bigint, title string, description string, "
        "published_year int, language_code string, metadata_source string"
    ),
    "rating": (
        "source_staging_rating_id bigint, book_id bigint, reader_id bigint, score decimal(2,1), "
        "review_time date, review_summary string, helpful_yes bigint, helpful_total bigint"
    ),
    "book_author": "book_id bigint, author_id bigint",
    "book_genre": "book_id bigint, genre_id bigint",
}

# Primary key of the rating table, which also references the source row in staging.
RATING_ID = "source_staging_rating_id"

# Value constraints for the model. Lengths are measured in code points.
MAX_TITLE_LENGTH = 500
MAX_NAME_LENGTH = 500
MAX_GENRE_LENGTH = 255
MAX_CANONICAL_GENRE_LENGTH = 100
MAX_USER_ID_LENGTH = 50
MAX_LANGUAGE_LENGTH = 10
MAX_CODE_LENGTH = 64
MAX_ERROR_LENGTH = 1000
MAX_VOTES = 4_294_967_295
MIN_SCORE, MAX_SCORE = 1, 5
MIN_YEAR, MAX_YEAR = 1450, 2200
SHA256_PATTERN = "[0-9a-fA-F]{64}"
METADATA_SOURCES = ("ratings", "amazon_metadata", "bx_metadata", "combined")
