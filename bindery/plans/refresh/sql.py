"""DuckDB SQL equivalents of the refresh queries."""

from bindery.functions.sql import labelled_counts, mean
from bindery.plans.ingest.sql import (
    parsed_records_sql,
    loaded_run_sql,
    previous_run_sql,
    run_rows,
)
from bindery.plans.normalize.sql import CURRENT_MODEL, model
from bindery.plans.quality.sql import signatures_sql
from bindery.plans.resolve.sql import resolution_sql
from bindery.schemas import FEEDS, MODEL_TABLE_SCHEMAS, RATINGS

_PREVIOUS_ROWS = [run_rows(feed, previous_run_sql(feed)) for feed in FEEDS]
_DELIVERED_ROWS = [f"""(
        SELECT row_number() OVER (ORDER BY source_file, record_no) AS {feed.id_column}, 1 AS ingestion_run_id, *
        FROM ({parsed_records_sql(feed)})
    )""" for feed in FEEDS]

REFRESH_CORE = CURRENT_MODEL + labelled_counts(
    "table_name",
    "row_count",
    {name: f"SELECT count(*) FROM {name}" for name in MODEL_TABLE_SCHEMAS}
    | {"rejected_record": "SELECT count(*) FROM issues"},
)

FILES_TO_CORE = f"""{model(resolution_sql(*_DELIVERED_ROWS))}
SELECT isbn10, title, published_year, language_code, metadata_source,
    (SELECT count(*) FROM book_author link WHERE link.isbn10 = book.isbn10) AS author_count,
    (SELECT count(*) FROM book_genre link WHERE link.isbn10 = book.isbn10) AS genre_count,
    rating_count, average_score
FROM book
JOIN (SELECT isbn10, count(*) AS rating_count, {mean("score")} AS average_score FROM rating GROUP BY 1) USING (isbn10)
"""

# Expected audit rows for the recovery drill, excluding the error message.
ATTEMPTS_AROUND_A_FAILURE = f"""
WITH sizes AS (
    SELECT 'previous' AS runs, * FROM (
        {model(resolution_sql(*_PREVIOUS_ROWS))}
        SELECT (SELECT count(*) FROM book) AS books, (SELECT count(*) FROM rating) AS ratings
    )
    UNION ALL
    SELECT 'current', * FROM ({CURRENT_MODEL} SELECT (SELECT count(*) FROM book), (SELECT count(*) FROM rating))
)
SELECT attempt::BIGINT AS transformation_run_id,
    {", ".join(f"if(attempt = 1, {previous_run_sql(feed)}, {loaded_run_sql(feed)}) AS {feed.run_column}" for feed in FEEDS)},
    status, if(status = 'failed', 0, books) AS books_loaded, if(status = 'failed', 0, ratings) AS ratings_loaded,
    books AS visible_books, ratings AS visible_ratings
FROM (VALUES (1, 'succeeded', 'previous'), (2, 'failed', 'previous'), (3, 'succeeded', 'current'))
    AS attempts(attempt, status, runs)
JOIN sizes USING (runs)
"""

REFRESH_REPEATABILITY = f"""{CURRENT_MODEL}
SELECT metric, metric_value AS first_run, metric_value AS second_run, true AS matches FROM ({signatures_sql("", {})})
"""

REPLACE_ISSUE_LOG = f"""
SELECT * EXCLUDE (source_name) FROM (
    ({resolution_sql(*_PREVIOUS_ROWS)} SELECT * FROM issues WHERE source_name = 'amazon_ratings')
    UNION ({resolution_sql(run_rows(RATINGS), *_PREVIOUS_ROWS[1:])} SELECT * FROM issues)
)
"""

REJECTED_ROW_COUNTS = CURRENT_MODEL + " UNION ALL ".join(f"""
    SELECT ingestion_run_id, source_name, (SELECT count(*) FROM {run_rows(feed)}) AS rows_loaded,
        (SELECT count(DISTINCT source_record_id) FROM issues
         WHERE source_table = '{feed.staging_table}' AND disposition = 'reject_record') AS rows_rejected
    FROM ingestion_run WHERE ingestion_run_id = {loaded_run_sql(feed)}
    """ for feed in FEEDS)

ARCHIVE_OLD_RUNS = """
WITH retired AS (
    SELECT ingestion_run_id FROM ops_ingestion_run
    EXCEPT SELECT ingestion_run_id FROM ops_ingestion_run WHERE coalesce(status, '') NOT IN ('loaded', 'failed')
    EXCEPT SELECT max(ingestion_run_id) FROM ops_ingestion_run
        WHERE status = 'loaded' AND source_name IS NOT NULL GROUP BY source_name
    EXCEPT SELECT unnest([amazon_rating_run_id, amazon_book_run_id, bx_book_run_id]) FROM ops_transformation_run
        WHERE status = 'running' OR status = 'succeeded' AND transformation_run_id =
            (SELECT max(transformation_run_id) FROM ops_transformation_run WHERE status = 'succeeded')
)
SELECT table_name, ingestion_run_id, count(*) - count(moved) AS kept_rows, count(moved) AS archived_rows
FROM (
    SELECT 'ops_staged_record' AS table_name, ingestion_run_id FROM ops_staged_record
    UNION ALL SELECT 'ops_rejected_record', ingestion_run_id FROM ops_rejected_record
)
LEFT JOIN (SELECT *, true AS moved FROM retired) USING (ingestion_run_id)
GROUP BY ALL
"""
