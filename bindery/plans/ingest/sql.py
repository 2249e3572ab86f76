"""DuckDB SQL equivalents of the ingest queries. Staging ids are specific to the loader and are omitted."""

from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, FEEDS, RATINGS, Feed


def loaded_run_sql(feed: Feed, skip: int = 0) -> str:
    """Build a subquery for a feed's latest loaded run id, offset by ``skip`` runs. It yields null if none exists."""
    return f"""(
        SELECT ingestion_run_id FROM ingestion_run WHERE source_name = '{feed.source_name}' AND status = 'loaded'
        ORDER BY 1 DESC LIMIT 1 OFFSET {skip}
    )"""


def previous_run_sql(feed: Feed) -> str:
    return f"coalesce({loaded_run_sql(feed, 1)}, {loaded_run_sql(feed)})"


def run_rows(feed: Feed, run: str | None = None) -> str:
    return f"(SELECT * FROM {feed.staging_table} WHERE ingestion_run_id = {run or loaded_run_sql(feed)})"


def parsed_records_sql(feed: Feed) -> str:
    """Build a query that parses a feed's packed CSV records with a regular expression."""
    fields = [f"fields[{index}]" for index in range(1, len(feed.raw_columns) + 1)]
    fields[-1] = f"rtrim({fields[-1]}, chr(13))"
    columns = ", ".join(
        rf"nullif(nullif({field}, ''), '\N') AS {name}"
        for field, name in zip(fields, feed.raw_columns)
    )
    return rf"""
    SELECT source_file, record_no, {columns}
    FROM (
        SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1 AS record_no, [
            CASE WHEN field LIKE '"%' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END
            FOR field IN regexp_extract_all(record_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS fields
        FROM feed_record WHERE source_name = '{feed.source_name}'
    )
    WHERE record_no > 0
    """


DELIVERED_RATINGS = parsed_records_sql(RATINGS)
DELIVERED_AMAZON_BOOKS = parsed_records_sql(AMAZON_BOOKS)
DELIVERED_BX_BOOKS = parsed_records_sql(BX_BOOKS)

AUDIT_AFTER_LOADING_TWICE = " UNION ALL ".join(f"""
    SELECT {run_id}::BIGINT AS ingestion_run_id, '{feed.source_name}' AS source_name, 'loaded' AS status,
        count(*) AS rows_loaded, 0::BIGINT AS rows_rejected, count(*) AS staged_rows
    FROM ({parsed_records_sql(feed)})
    """ for run_id, feed in enumerate(FEEDS + FEEDS, start=1))

LOAD_RESTART_AFTER_STOP = f"""
WITH records AS ({DELIVERED_RATINGS})
SELECT moment, run::BIGINT AS current_run_id, loaded::BIGINT AS loaded_runs, unfinished::BIGINT AS unfinished_runs,
    (SELECT count(*) FROM records) AS current_rows,
    (SELECT count(DISTINCT identifier_raw) FROM records) AS current_identifiers
FROM (VALUES ('first_load', 1, 1, 0), ('stopped', 1, 1, 1), ('restarted', 3, 2, 1))
    AS moments(moment, run, loaded, unfinished)
"""

CURRENT_RUNS = " UNION ALL ".join(f"""
    SELECT '{feed.source_name}' AS source_name, {loaded_run_sql(feed)} AS ingestion_run_id,
        (SELECT count(*) FROM {run_rows(feed)}) AS current_rows,
        (SELECT count(*) FROM {feed.staging_table} WHERE ingestion_run_id IS DISTINCT FROM {loaded_run_sql(feed)})
            AS other_rows,
        {" AND ".join(f"{loaded_run_sql(required_feed)} IS NOT NULL" for required_feed in FEEDS)} AS ready
    """ for feed in FEEDS)
