"""DuckDB reference SQL for the matching queries with exact results, using brute force on small test data."""

from bindery.functions.sql import trim_to_null, fold_case_and_accents, is_isbn10, trim
from bindery.plans.ingest.sql import run_rows
from bindery.plans.resolve.sql import TITLE_IDENTIFIER_MAP
from bindery.plans.validate.sql import AMAZON_BOOK_ISSUES
from bindery.schemas import RATINGS

EDITION_CLUSTERS = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT upper({trim("identifier_raw")}) AS isbn10, {fold_case_and_accents(trim_to_null("title_raw"))} AS title
    FROM {run_rows(RATINGS)} WHERE {is_isbn10("identifier_raw")} AND title IS NOT NULL
),
tied(isbn10, other) AS (
    SELECT isbn10, isbn10 FROM claims
    UNION
    SELECT tied.isbn10, next.isbn10 FROM tied JOIN claims ON claims.isbn10 = other JOIN claims next USING (title)
)
SELECT tied.isbn10, min(other) AS cluster_isbn10, count(DISTINCT other) AS cluster_size,
    count(DISTINCT title) AS cluster_titles
FROM tied JOIN claims ON claims.isbn10 = other
GROUP BY 1
"""

# DuckDB's edit distance counts bytes, so each character in a pair is first mapped to a single byte.
UNMATCHED_TITLE_CANDIDATES = f"""
WITH pairs AS (
    SELECT staging_amazon_book_id, title_key, isbn10,
        regexp_extract_all(lower({trim("title_raw")}), '(?s).') AS typed,
        regexp_extract_all(lower(title_key), '(?s).') AS rated, list_distinct(typed || rated) AS alphabet
    FROM stg_amazon_book
    JOIN ({AMAZON_BOOK_ISSUES}) ON source_record_id = staging_amazon_book_id AND reason_code = 'unmatched_title'
    JOIN ({TITLE_IDENTIFIER_MAP}) ON identifier_count = 1
        AND abs(length(lower(title_key)) - length(lower({trim("title_raw")}))) <= 2
    WHERE levenshtein(lower({trim("title_raw")}), lower(title_key)) <= 8
)
SELECT staging_amazon_book_id, title_key, isbn10, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN typed], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN rated], '')
    )::INTEGER AS edit_distance
FROM pairs WHERE edit_distance <= 2
"""
