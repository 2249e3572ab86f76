"""DuckDB reference SQL for the profiling queries, including exact baselines for the approximate ones."""

from bindery.functions.sql import (
    trim_to_null,
    fold_case_and_accents,
    is_isbn10,
    normalize_whitespace,
    trim,
)
from bindery.plans.resolve.sql import CURRENT_RESOLUTION
from bindery.plans.serving.sql import BOOK_GENRES
from bindery.plans.validate.sql import judged_ratings, join_title_map_sql
from bindery.schemas import FEEDS

STAGING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{feed.staging_table}' AS source_table, ingestion_run_id, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({trim(name)} = '') AS blank_count,
        count({trim_to_null(name)}) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded_count,
        count(DISTINCT {name}) AS distinct_count, max(length({name}))::INTEGER AS max_length
    FROM {feed.staging_table} GROUP BY ingestion_run_id
    """ for feed in FEEDS for name in feed.raw_columns)

REPEATED_LOAD_DETECTION = " UNION ALL ".join(f"""
    SELECT '{feed.staging_table}' AS source_table, * EXCLUDE (contents),
        nullif(min(ingestion_run_id) OVER (PARTITION BY contents), ingestion_run_id) AS same_as_run
    FROM (
        SELECT ingestion_run_id, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
            count(*) FILTER (first_run < ingestion_run_id) AS rows_seen_before,
            list(content ORDER BY content) AS contents
        FROM (
            SELECT ingestion_run_id, to_json([{", ".join(feed.raw_columns)}])::VARCHAR AS content,
                min(ingestion_run_id) OVER (PARTITION BY content) AS first_run
            FROM {feed.staging_table}
        )
        GROUP BY 1
    )
    """ for feed in FEEDS)

REJECTION_DRIFT = f"""
SELECT ingestion_run_id, reason_code, count(*) AS staged_rows,
    count(*) FILTER (list_contains(reasons, reason_code)) AS affected_records,
    affected_records / staged_rows AS issue_share,
    lag(issue_share) OVER (PARTITION BY reason_code ORDER BY ingestion_run_id) AS previous_share
FROM (
    SELECT ingestion_run_id, reasons, unnest([
        'missing_identifier', 'unsupported_asin', 'invalid_isbn10', 'invalid_user_id', 'invalid_score',
        'invalid_review_date', 'invalid_helpfulness'
    ]) AS reason_code
    FROM {judged_ratings("stg_amazon_rating")} JOIN ingestion_run USING (ingestion_run_id)
    WHERE source_name = 'amazon_ratings' AND status = 'loaded'
)
GROUP BY 1, 2
"""

RECOVERABLE_IDENTIFIERS = rf"""
WITH invalid AS (
    SELECT identifier_raw, regexp_replace(upper(identifier_raw), '[- \t]', '', 'g') AS bare, count(*) AS staged_rows
    FROM (SELECT identifier_raw FROM stg_amazon_rating UNION ALL SELECT identifier_raw FROM stg_bx_book)
    WHERE upper({trim_to_null("identifier_raw")}) NOT LIKE 'B0%' AND NOT {is_isbn10("identifier_raw")}
    GROUP BY 1
)
SELECT identifier_raw,
    CASE
        WHEN {is_isbn10("bare")} THEN 'punctuation'
        WHEN regexp_full_match(bare, '978[0-9]{{10}}')
            AND list_sum([try_cast(bare[i] AS INTEGER) * (3 - i % 2 * 2) FOR i IN range(1, 14)]) % 10 = 0 THEN 'isbn13'
        WHEN length(bare) BETWEEN 7 AND 9 AND {is_isbn10("lpad(bare, 10, '0')")} THEN 'lost_zeros'
        ELSE 'none'
    END AS repair,
    CASE repair
        WHEN 'none' THEN NULL
        WHEN 'isbn13' THEN [
            bare[4:12] || ending FOR ending IN string_split('0123456789X', '') IF {is_isbn10("bare[4:12] || ending")}
        ][1]
        ELSE lpad(bare, 10, '0')
    END AS isbn10,
    staged_rows
FROM invalid
"""

RECONCILE_CATALOGUES = f"""{CURRENT_RESOLUTION},
catalogue_rows AS (
    SELECT 'stg_amazon_book' AS source_table, staging_amazon_book_id AS source_record_id, isbn10 AS isbn,
        staging_amazon_book_id IN (SELECT staging_amazon_book_id FROM best_amazon) AS chosen
    FROM {join_title_map_sql("amazon_books", "ratings")}
    UNION ALL
    SELECT 'stg_bx_book', staging_bx_book_id, upper({trim("identifier_raw")}),
        staging_bx_book_id IN (SELECT staging_bx_book_id FROM best_bx)
    FROM bx_books
),
outcomes AS (
    SELECT source_table, source_record_id, isbn, CASE
            WHEN disposition IS NOT NULL THEN 'rejected'
            WHEN NOT chosen THEN 'outranked'
            WHEN isbn NOT IN (SELECT isbn10 FROM latest) THEN 'unrated'
            WHEN isbn NOT IN (SELECT isbn10 FROM eligible) THEN 'unusable_title'
            ELSE 'used'
        END AS outcome
    FROM catalogue_rows
    LEFT JOIN (SELECT * FROM issues WHERE disposition = 'reject_record') USING (source_table, source_record_id)
)
SELECT source_table, source_record_id, outcome, if(outcome = 'rejected', NULL, isbn) AS isbn10 FROM outcomes
"""

METADATA_CONFLICTS = CURRENT_RESOLUTION + " UNION ALL ".join(
    f"""
    SELECT isbn10, '{name}' AS field_name, a.{name}::VARCHAR AS amazon_value, b.{name}::VARCHAR AS bx_value,
        '{preferred_source}' AS winner
    FROM best_amazon a JOIN best_bx b USING (isbn10)
    WHERE {fold_case_and_accents(normalize_whitespace("amazon_value"))} <> {fold_case_and_accents(normalize_whitespace("bx_value"))}
    """
    for name, preferred_source in (
        ("author_text", "amazon_books"),
        ("publisher_name", "amazon_books"),
        ("genre_text", "bx_books"),
        ("published_year", "bx_books"),
    )
)

GENRE_READERS = f"""
SELECT canonical_genre, review_year, count(*) AS rating_count, count(DISTINCT reader_id) AS readers
FROM (SELECT *, year(review_time)::INTEGER AS review_year FROM core_rating) JOIN {BOOK_GENRES} USING (book_id)
GROUP BY canonical_genre, ROLLUP (review_year)
HAVING review_year IS NOT NULL OR grouping(review_year) = 1
"""

APPROX_ACTIVITY_QUANTILES = """
WITH measures AS (
    SELECT 'ratings_per_book' AS measure_name, count(*) AS value FROM core_rating GROUP BY book_id
    UNION ALL SELECT 'ratings_per_reader', count(*) FROM core_rating GROUP BY reader_id
    UNION ALL SELECT 'helpful_total', helpful_total FROM core_rating WHERE helpful_total IS NOT NULL
)
SELECT measure_name, per_mille, len(sorted) AS value_count, sorted[(len(sorted) * per_mille + 999) // 1000] AS estimate
FROM (
    SELECT measure_name, list(value ORDER BY value) AS sorted, unnest([250, 500, 750, 900, 990, 999]) AS per_mille
    FROM measures GROUP BY 1
)
"""

IDENTIFIER_COUNTS = f"""
SELECT upper({trim_to_null("identifier_raw")}) AS book_identifier, count(*) AS row_count
FROM stg_amazon_rating WHERE book_identifier IS NOT NULL GROUP BY 1
"""
