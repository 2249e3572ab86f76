"""DuckDB SQL equivalents of the validation queries."""

from bindery.functions.sql import trim_to_null, fold_case_and_accents, is_isbn10, trim
from bindery.plans.ingest.sql import run_rows
from bindery.schemas import AMAZON_BOOKS, RATINGS

_IDENTIFIER = f"upper({trim('identifier_raw')})"
_IDENTIFIER_ISSUE = f"""CASE
    WHEN {trim_to_null("identifier_raw")} IS NULL THEN 'missing_identifier'
    WHEN {_IDENTIFIER} LIKE 'B0%' THEN 'unsupported_asin'
    WHEN NOT {is_isbn10("identifier_raw")} THEN 'invalid_isbn10'
END"""


def year(pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match(published_year_raw, '{pattern}')
        AND published_year_raw[:4] BETWEEN '1450' AND '2026' THEN published_year_raw[:4]::INTEGER END"""


AMAZON_YEAR = year("[0-9]{4}")
BX_YEAR = year(r"[0-9]{4}(\.0+)?")


def _vote_count_sql(column: str) -> str:
    """Return SQL that parses a vote count, yielding null if blank and -1 if invalid."""
    return f"""CASE
        WHEN {trim_to_null(column)} IS NULL THEN NULL
        WHEN regexp_full_match({column}, '[0-9]+') AND try_cast({column} AS BIGINT) < 2 ** 32 THEN {column}::BIGINT
        ELSE -1
    END"""


def judged_ratings(rows: str) -> str:
    """Return a subquery that validates staged ratings, adding a ``reasons`` list and an ``accepted`` flag."""
    return rf"""(
        SELECT *, list_filter([
            {_IDENTIFIER_ISSUE},
            CASE WHEN length({trim("user_id_raw")}) BETWEEN 1 AND 50 THEN NULL ELSE 'invalid_user_id' END,
            CASE WHEN regexp_full_match({trim("score_raw")}, '[0-9]+(\.[0-9]+)?')
                AND try_cast(score_raw AS DECIMAL(9, 2)) BETWEEN 1 AND 5 THEN NULL ELSE 'invalid_score' END,
            CASE WHEN {trim_to_null("review_time_raw")} IS NULL THEN NULL
                WHEN day::VARCHAR = review_time_raw AND year(day) BETWEEN 1000 AND 9999 THEN NULL
                ELSE 'invalid_review_date' END,
            CASE WHEN yes < 0 OR total < 0 OR yes > total THEN 'invalid_helpfulness' END
        ], lambda reason: reason IS NOT NULL) AS reasons, reasons IN ([], ['invalid_helpfulness']) AS accepted
        FROM (
            SELECT *, try_cast(review_time_raw AS DATE) AS day,
                {_vote_count_sql("helpful_yes_raw")} AS yes, {_vote_count_sql("helpful_total_raw")} AS total
            FROM {rows}
        )
    )"""


def _issues_sql(rows: str, id_column: str, reasons: str) -> str:
    return f"""
    SELECT source_record_id, reason_code, ingestion_run_id,
        if(reason_code IN ('invalid_helpfulness', 'invalid_published_year'), 'null_field', 'reject_record')
            AS disposition
    FROM (SELECT {id_column} AS source_record_id, ingestion_run_id, unnest({reasons}) AS reason_code FROM {rows})
    WHERE reason_code IS NOT NULL
    """


def _year_issue_sql(parsed_year: str) -> str:
    return f"CASE WHEN {trim_to_null('published_year_raw')} IS NOT NULL AND {parsed_year} IS NULL THEN 'invalid_published_year' END"


def rating_issues_sql(rows: str) -> str:
    return _issues_sql(judged_ratings(rows), "staging_rating_id", "reasons")


def bx_book_issues_sql(rows: str) -> str:
    return _issues_sql(
        rows, "staging_bx_book_id", f"[{_IDENTIFIER_ISSUE}, {_year_issue_sql(BX_YEAR)}]"
    )


def amazon_book_issues_sql(rows: str, ratings: str) -> str:
    title_issue = f"""CASE WHEN {trim_to_null("title_raw")} IS NULL THEN 'missing_title'
        WHEN identifier_count IS NULL THEN 'unmatched_title'
        WHEN identifier_count > 1 THEN 'ambiguous_title_mapping' END"""
    return _issues_sql(
        join_title_map_sql(rows, ratings),
        "staging_amazon_book_id",
        f"[{title_issue}, {_year_issue_sql(AMAZON_YEAR)}]",
    )


def title_map_sql(ratings: str) -> str:
    return f"""
    SELECT min({trim("title_raw")}) AS title_key, min({_IDENTIFIER}) AS isbn10,
        count(DISTINCT {_IDENTIFIER}) AS identifier_count
    FROM {ratings}
    WHERE {is_isbn10("identifier_raw")} AND {trim_to_null("title_raw")} IS NOT NULL
    GROUP BY {fold_case_and_accents(trim("title_raw"))}
    """


def join_title_map_sql(amazon_books: str, ratings: str) -> str:
    return f"""(
        SELECT * FROM {amazon_books} AS books
        LEFT JOIN ({title_map_sql(ratings)}) AS titles ON {fold_case_and_accents(trim("title_raw"))} = {fold_case_and_accents("title_key")}
    )"""


def typed_ratings_sql(rows: str) -> str:
    return f"""
    SELECT staging_rating_id, ingestion_run_id, {_IDENTIFIER} AS isbn10, {trim("user_id_raw")} AS source_user_id,
        {trim_to_null("title_raw")} AS title, try_cast(score_raw AS DECIMAL(2, 1)) AS score, day AS review_time,
        {trim_to_null("review_summary_raw")} AS review_summary,
        if(reasons = [], yes, NULL) AS helpful_yes, if(reasons = [], total, NULL) AS helpful_total
    FROM {judged_ratings(rows)}
    WHERE accepted
    """


ISBN10_VALIDATION = f"""
SELECT source_table, source_record_id, {is_isbn10("identifier_raw")} AS is_valid,
    if(is_valid, {_IDENTIFIER}, NULL) AS isbn10
FROM (
    SELECT 'stg_amazon_rating' AS source_table, staging_rating_id AS source_record_id, identifier_raw
    FROM stg_amazon_rating
    UNION ALL SELECT 'stg_bx_book', staging_bx_book_id, identifier_raw FROM stg_bx_book
)
"""
RATING_ISSUES = rating_issues_sql("stg_amazon_rating")
BX_BOOK_ISSUES = bx_book_issues_sql("stg_bx_book")
AMAZON_BOOK_ISSUES = amazon_book_issues_sql(run_rows(AMAZON_BOOKS), run_rows(RATINGS))
TYPED_RATINGS = typed_ratings_sql("stg_amazon_rating")
