"""DuckDB SQL equivalents of the resolution queries."""

from bindery.functions.sql import trim_to_null, fold_case_and_accents, is_isbn10, trim
from bindery.plans.ingest.sql import run_rows
from bindery.plans.validate import sql as validate
from bindery.schemas import FEEDS, RATINGS

_CATALOGUE_FIELDS = f"""{trim_to_null("author_raw")} AS author_text, {trim_to_null("publisher_raw")} AS publisher_name,
    {trim_to_null("genre_raw")} AS genre_text"""


def ranked_ratings_sql(ratings: str) -> str:
    """Return SQL for typed ratings ranked per book and user."""
    return f"""
    SELECT *, row_number() OVER pair AS duplicate_rank, first_value(staging_rating_id) OVER pair AS kept_record_id
    FROM (SELECT *, {fold_case_and_accents("source_user_id")} AS user_key FROM ({validate.typed_ratings_sql(ratings)}))
    WINDOW pair AS (PARTITION BY isbn10, user_key ORDER BY review_time DESC NULLS LAST, staging_rating_id DESC)
    """


def latest(ratings: str) -> str:
    return f"SELECT * FROM ({ranked_ratings_sql(ratings)}) WHERE duplicate_rank = 1"


def resolution_sql(ratings: str, amazon_books: str, bx_books: str) -> str:
    """Return a WITH clause whose CTEs resolve one run of each feed into ``eligible`` books and ``issues``."""
    return f"""
    WITH ratings AS {ratings}, amazon_books AS {amazon_books}, bx_books AS {bx_books},
    ranked AS ({ranked_ratings_sql("ratings")}),
    latest AS (SELECT * FROM ranked WHERE duplicate_rank = 1),
    modal AS (
        SELECT * FROM (
            SELECT isbn10, arg_min(title, staging_rating_id) AS title, count(*) AS votes
            FROM latest WHERE title IS NOT NULL GROUP BY isbn10, {fold_case_and_accents("title")}
        )
        QUALIFY row_number() OVER (PARTITION BY isbn10 ORDER BY votes DESC, icu_sort_key({fold_case_and_accents("title")}, 'en')) = 1
    ),
    best_bx AS (
        SELECT upper({trim("identifier_raw")}) AS isbn10, staging_bx_book_id, {trim_to_null("title_raw")} AS title,
            {_CATALOGUE_FIELDS}, {validate.BX_YEAR} AS published_year, lower({trim_to_null("language_raw")}) AS language_code
        FROM bx_books WHERE {is_isbn10("identifier_raw")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY isbn10
            ORDER BY list_count([title, author_text, publisher_name, genre_text]) DESC, staging_bx_book_id DESC
        )
    ),
    best_amazon AS (
        SELECT isbn10, staging_amazon_book_id, {trim_to_null("title_raw")} AS title, {trim_to_null("description_raw")} AS description,
            {_CATALOGUE_FIELDS}, {validate.AMAZON_YEAR} AS published_year
        FROM {validate.join_title_map_sql("amazon_books", "ratings")} WHERE identifier_count = 1
        QUALIFY 1 = row_number() OVER (
            PARTITION BY isbn10
            ORDER BY list_count([description, author_text, publisher_name, genre_text]) DESC,
                staging_amazon_book_id DESC
        )
    ),
    resolved AS (
        SELECT isbn10, coalesce(m.title, a.title, b.title) AS title, a.description,
            coalesce(a.author_text, b.author_text) AS author_text,
            coalesce(a.publisher_name, b.publisher_name) AS publisher_name,
            coalesce(b.genre_text, a.genre_text) AS genre_text,
            coalesce(b.published_year, a.published_year) AS published_year, b.language_code,
            ['ratings', 'amazon_metadata', 'bx_metadata', 'combined'][
                1 + (staging_amazon_book_id IS NOT NULL)::INTEGER + 2 * (staging_bx_book_id IS NOT NULL)::INTEGER
            ] AS metadata_source
        FROM (SELECT DISTINCT isbn10 FROM latest)
        LEFT JOIN modal m USING (isbn10) LEFT JOIN best_amazon a USING (isbn10) LEFT JOIN best_bx b USING (isbn10)
    ),
    eligible AS (SELECT * FROM resolved WHERE length(title) <= 500),
    duplicates AS (
        SELECT staging_rating_id AS source_record_id, 'duplicate_user_book_rating' AS reason_code, ingestion_run_id,
            'reject_record' AS disposition, duplicate_rank, kept_record_id
        FROM ranked WHERE duplicate_rank > 1
    ),
    unusable AS (
        SELECT staging_rating_id AS source_record_id, isbn10,
            if(resolved.title IS NULL, 'missing_book_title', 'title_too_long') AS reason_code, ingestion_run_id,
            'reject_record' AS disposition
        FROM latest JOIN resolved USING (isbn10) ANTI JOIN eligible USING (isbn10)
    ),
    issues AS (
        SELECT 'amazon_ratings' AS source_name, 'stg_amazon_rating' AS source_table, * FROM (
            {validate.rating_issues_sql("ratings")}
            UNION ALL SELECT * EXCLUDE (duplicate_rank, kept_record_id) FROM duplicates
            UNION ALL SELECT * EXCLUDE (isbn10) FROM unusable
        )
        UNION ALL
        SELECT 'amazon_books', 'stg_amazon_book', * FROM ({validate.amazon_book_issues_sql("amazon_books", "ratings")})
        UNION ALL
        SELECT 'bx_books', 'stg_bx_book', * FROM ({validate.bx_book_issues_sql("bx_books")})
    )"""


CURRENT_RESOLUTION = resolution_sql(*map(run_rows, FEEDS))

TITLE_IDENTIFIER_MAP = validate.title_map_sql(run_rows(RATINGS))
LATEST_RATINGS = f"""
SELECT * EXCLUDE (ingestion_run_id, user_key, duplicate_rank, kept_record_id) FROM ({latest(run_rows(RATINGS))})
"""
DUPLICATE_RATINGS = (
    f"{CURRENT_RESOLUTION} SELECT * EXCLUDE (ingestion_run_id) FROM duplicates"
)
MODAL_TITLES = f"{CURRENT_RESOLUTION} SELECT * FROM modal"
BEST_BX_RECORDS = f"{CURRENT_RESOLUTION} SELECT * FROM best_bx"
BEST_AMAZON_RECORDS = f"{CURRENT_RESOLUTION} SELECT * FROM best_amazon"
RESOLVED_BOOKS = f"{CURRENT_RESOLUTION} SELECT * FROM resolved"
ELIGIBLE_BOOKS = f"{CURRENT_RESOLUTION} SELECT * FROM eligible"
UNUSABLE_TITLE_ISSUES = (
    f"{CURRENT_RESOLUTION} SELECT * EXCLUDE (ingestion_run_id) FROM unusable"
)
