"""DuckDB SQL equivalents of the data quality queries."""

from bindery.functions.sql import (
    trim_to_null,
    crc32,
    fold_case_and_accents,
    is_isbn10,
    labelled_counts,
)
from bindery.plans.ingest.sql import loaded_run_sql
from bindery.plans.normalize.sql import CURRENT_MODEL
from bindery.schemas import FEEDS, RATINGS

_LINKS = [
    ("rating", "book"),
    ("rating", "reader"),
    ("book_author", "book"),
    ("book_author", "author"),
    ("book_genre", "book"),
    ("book_genre", "genre"),
]


def _count_rows_sql(table: str, condition: str) -> str:
    return f"SELECT count(*) FROM core_{table} WHERE {condition}"


def _count_orphans_sql(table: str, parent: str) -> str:
    return _count_rows_sql(
        table, f"{parent}_id NOT IN (SELECT {parent}_id FROM core_{parent})"
    )


def _count_duplicate_keys_sql(table: str, key: str) -> str:
    return f"SELECT count(key) FROM (SELECT {key} AS key FROM core_{table} GROUP BY 1 HAVING count(*) > 1)"


def signatures_sql(prefix: str, joins: dict[str, str]) -> str:
    """Build SQL for the nine count and checksum metrics of the ``prefix`` tables; ``joins`` supply business keys."""
    signature_columns = {
        "book": [
            "isbn10",
            "title",
            "published_year",
            "language_code",
            "metadata_source",
        ],
        "rating": [
            "isbn10",
            "source_user_id",
            "score",
            "review_time",
            "helpful_yes",
            "helpful_total",
        ],
        "book_author": ["isbn10", "author_key"],
        "book_genre": ["isbn10", "genre_name"],
    }
    metrics = {
        f"{table}_count": f"SELECT count(*) FROM {prefix}{table}"
        for table in ("reader", *signature_columns)
    }
    for table, columns in signature_columns.items():
        row_expr = " || chr(31) || ".join(
            f"coalesce({column}::VARCHAR, '<null>')" for column in columns
        )
        rows_sql = (
            f"SELECT {row_expr} AS line FROM {prefix}{table} {joins.get(table, '')}"
        )
        metrics[f"{table}_signature"] = (
            f"SELECT coalesce(bit_xor({crc32('line')}), 0) FROM ({rows_sql})"
        )
    return labelled_counts("metric", "metric_value", metrics)


_ORPHANS = {
    f"{table}_without_{parent}": _count_orphans_sql(table, parent)
    for table, parent in _LINKS
}
_DOMAIN = {
    "invalid_isbn10": _count_rows_sql("book", f"NOT {is_isbn10('isbn10')}"),
    "missing_or_long_title": _count_rows_sql(
        "book", f"{trim_to_null('title')} IS NULL OR length(title) > 500"
    ),
    "invalid_rating_score": _count_rows_sql("rating", "score < 1 OR score > 5"),
    "invalid_helpfulness": _count_rows_sql("rating", "helpful_yes > helpful_total"),
    "duplicate_user_book_rating": _count_duplicate_keys_sql(
        "rating", "[book_id, reader_id]"
    ),
}
_CONSTRAINTS = {
    "not_null": {
        "book.title": _count_rows_sql("book", "title IS NULL"),
        "reader.source_user_id": _count_rows_sql("reader", "source_user_id IS NULL"),
    },
    "unique": {
        "book.isbn10": _count_duplicate_keys_sql("book", "isbn10"),
        "reader.source_user_id": _count_duplicate_keys_sql(
            "reader", fold_case_and_accents("source_user_id")
        ),
        "author.author_key": _count_duplicate_keys_sql(
            "author", fold_case_and_accents("author_key")
        ),
        "genre.genre_name": _count_duplicate_keys_sql(
            "genre", fold_case_and_accents("genre_name")
        ),
        "rating.pair": _DOMAIN["duplicate_user_book_rating"],
        "book_author.pair": _count_duplicate_keys_sql(
            "book_author", "[book_id, author_id]"
        ),
        "book_genre.pair": _count_duplicate_keys_sql(
            "book_genre", "[book_id, genre_id]"
        ),
    },
    "check": {
        "book.isbn10": _count_rows_sql("book", "length(isbn10) <> 10"),
        "book.title": _count_rows_sql("book", "length(title) > 500"),
        "reader.source_user_id": _count_rows_sql(
            "reader", "length(source_user_id) > 50"
        ),
        "book.published_year": _count_rows_sql(
            "book", "published_year < 1450 OR published_year > 2200"
        ),
        "book.metadata_source": _count_rows_sql(
            "book",
            "metadata_source NOT IN ('ratings', 'amazon_metadata', 'bx_metadata', 'combined')",
        ),
        "rating.score": _DOMAIN["invalid_rating_score"],
        "rating.helpful_yes": _DOMAIN["invalid_helpfulness"],
    },
    "foreign_key": {
        f"{table}.{parent}_id": _count_orphans_sql(table, parent)
        for table, parent in _LINKS
    },
}
_STAGING_IDS = {
    "ingestion_run": "ingestion_run_id",
    **{feed.staging_table: feed.id_column for feed in FEEDS},
}
_REQUIRED = [
    *_STAGING_IDS.items(),
    *((feed.staging_table, "ingestion_run_id") for feed in FEEDS),
    *(
        ("ingestion_run", column)
        for column in ("source_name", "source_file", "started_at", "status")
    ),
]
_STAGING_CONSTRAINTS = {
    "not_null": {
        f"{table}.{column}": f"SELECT count(*) - count({column}) FROM {table}"
        for table, column in _REQUIRED
    },
    "unique": {
        f"{table}.{column}": f"SELECT count({column}) FROM (SELECT {column} FROM {table} GROUP BY 1 HAVING count() > 1)"
        for table, column in _STAGING_IDS.items()
    },
    "check": {
        f"ingestion_run.{column}": f"SELECT count(*) FROM ingestion_run WHERE {violation_condition}"
        for column, violation_condition in {
            "status": "status NOT IN ('loading', 'loaded', 'failed')",
            "source_sha256": "NOT regexp_full_match(lower(source_sha256), '[0-9a-f]{64}')",
            "error_message": "length(error_message) > 1000",
        }.items()
    },
    "foreign_key": {
        f"{feed.staging_table}.ingestion_run_id": f"""
            SELECT count(ingestion_run_id) FROM {feed.staging_table}
            ANTI JOIN (FROM ingestion_run WHERE source_name = '{feed.source_name}') USING (ingestion_run_id)"""
        for feed in FEEDS
    },
}


def _violations_sql(constraints: dict[str, dict[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, * FROM ({labelled_counts('constraint_name', 'violation_count', count_queries)})"
        for kind, count_queries in constraints.items()
    )


def _coverage_sql(prefix: str, key: str, publisher: str) -> str:
    missing = {
        "publisher": f"{publisher} IS NULL",
        "description": "description IS NULL",
        "year": "published_year IS NULL",
        "language": "language_code IS NULL",
        "author": f"{key} NOT IN (SELECT {key} FROM {prefix}book_author)",
        "genre": f"{key} NOT IN (SELECT {key} FROM {prefix}book_genre)",
    }
    counts = ", ".join(
        f"sum(({expr})::INTEGER)::BIGINT AS books_without_{name}"
        for name, expr in missing.items()
    )
    return f"SELECT count(*) AS total_books, {counts} FROM {prefix}book"


_BALANCE = f"""
SELECT *, staged_rows - accepted_rows - rejected_rows AS unexplained_rows
FROM (
    SELECT {loaded_run_sql(RATINGS)} AS ingestion_run_id,
        (SELECT count(*) FROM ratings) AS staged_rows,
        (SELECT count(*) FROM rating) AS accepted_rows,
        (SELECT count(DISTINCT source_record_id) FROM issues
         WHERE source_name = 'amazon_ratings' AND disposition = 'reject_record') AS rejected_rows
)
"""
_REJECTIONS = """
SELECT source_name, disposition, reason_code, count(DISTINCT source_record_id) AS affected_records
FROM issues GROUP BY ALL
"""

ORPHAN_CHECKS = labelled_counts("check_name", "violation_count", _ORPHANS)
DOMAIN_CHECKS = labelled_counts("check_name", "violation_count", _DOMAIN)
METADATA_COVERAGE = _coverage_sql("core_", "book_id", "publisher_id")
CONSTRAINT_VIOLATIONS = _violations_sql(_CONSTRAINTS)
STAGING_CONSTRAINT_VIOLATIONS = _violations_sql(_STAGING_CONSTRAINTS)
SNAPSHOT_SIGNATURES = signatures_sql(
    "core_",
    {
        table: f"JOIN core_book USING (book_id) JOIN core_{parent} USING ({parent}_id)"
        for table, parent in _LINKS
        if parent != "book"
    },
)
RECONCILE_RATINGS = CURRENT_MODEL + _BALANCE
REJECTION_PROFILE = CURRENT_MODEL + _REJECTIONS

POST_REFRESH_CHECKS = f"""{CURRENT_MODEL},
balance AS (SELECT * EXCLUDE (ingestion_run_id) FROM ({_BALANCE})),
coverage AS ({_coverage_sql("", "isbn10", "publisher_key")})
SELECT 'orphans' AS section, unnest({list(_ORPHANS)}) AS metric, 0::BIGINT AS metric_value
UNION ALL SELECT 'domain', unnest({list(_DOMAIN)}), 0
UNION ALL SELECT 'reconciliation', * FROM (UNPIVOT balance ON COLUMNS(*))
UNION ALL SELECT 'coverage', * FROM coverage UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'rejections', concat_ws('/', source_name, disposition, reason_code), affected_records
FROM ({_REJECTIONS})
"""

GUARDED_RATING_WRITE = """
WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        if(book_id NOT IN (SELECT book_id FROM core_book), 'missing_book', NULL),
        if(reader_id NOT IN (SELECT reader_id FROM core_reader), 'missing_reader', NULL),
        if(score < 1 OR score > 5, 'invalid_rating_score', NULL),
        if(helpful_yes > helpful_total, 'invalid_helpfulness', NULL)
    ), '') AS faults
    FROM core_rating
)
SELECT source_staging_rating_id,
    faults IS NULL AND 1 = row_number() OVER (
        PARTITION BY book_id, reader_id, faults ORDER BY review_time DESC NULLS LAST, source_staging_rating_id DESC
    ) AS written,
    if(written, NULL, coalesce(faults, 'duplicate_user_book_rating')) AS reasons
FROM judged
"""


def _audit_trail_count_queries() -> dict[str, dict[str, str]]:
    """Return violation count queries for the issue log and transformation audit, keyed by constraint kind and name."""
    log = "rejected_record"
    audit = "transformation_run"
    run_columns = [feed.run_column for feed in FEEDS]

    def count_where(table: str, columns: list[str], condition: str) -> dict[str, str]:
        return {
            f"{table}.{name}": f"SELECT count(*) FROM ops_{table} WHERE {name} {condition}"
            for name in columns
        }

    def count_duplicate_keys(table: str, *key: str) -> str:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
        groups_sql = (
            f"SELECT 1 FROM ops_{table} WHERE {key_not_null} GROUP BY {', '.join(key)}"
        )
        return f"SELECT count(*) FROM ({groups_sql} HAVING count(*) > 1)"

    runs_sql = "SELECT ingestion_run_id FROM ops_ingestion_run"
    count_columns = ["books_loaded", "ratings_loaded"]
    required = [
        "ingestion_run_id",
        "source_table",
        "source_record_id",
        "reason_code",
        "disposition",
        "created_at",
    ]
    run_source_checks = {}
    for feed in FEEDS:
        invalid_runs_sql = f"{runs_sql} EXCEPT {runs_sql} WHERE status = 'loaded' AND source_name = '{feed.source_name}'"
        run_source_checks |= count_where(
            audit, [feed.run_column], f"IN ({invalid_runs_sql})"
        )
    return {
        "not_null": count_where(log, required, "IS NULL")
        | count_where(
            audit, [*run_columns, "started_at", "status", *count_columns], "IS NULL"
        ),
        "unique": {
            **{
                f"{table}.{table}_id": count_duplicate_keys(table, f"{table}_id")
                for table in (log, audit)
            },
            f"{log}.rule": count_duplicate_keys(
                log,
                "ingestion_run_id",
                fold_case_and_accents("source_table"),
                "source_record_id",
                fold_case_and_accents("reason_code"),
            ),
        },
        "check": {
            **count_where(
                log, ["disposition"], "NOT IN ('reject_record', 'null_field')"
            ),
            **count_where(
                log, ["source_table", "reason_code"], "LIKE repeat('_', 65) || '%'"
            ),
            **count_where(log, ["reason_detail"], "LIKE repeat('_', 1001) || '%'"),
            **count_where(
                audit, ["status"], "NOT IN ('running', 'succeeded', 'failed')"
            ),
            **count_where(audit, ["error_message"], "LIKE repeat('_', 1001) || '%'"),
            **count_where(audit, count_columns, "< 0"),
        },
        "foreign_key": count_where(log, ["ingestion_run_id"], f"NOT IN ({runs_sql})")
        | count_where(audit, run_columns, f"NOT IN ({runs_sql})"),
        "run_source": run_source_checks,
    }


AUDIT_TRAIL_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{kind}' AS kind, * FROM ({labelled_counts('constraint_name', 'violation_count', count_queries)})"
    for kind, count_queries in _audit_trail_count_queries().items()
)

RECONCILE_AUDITED_LOADS = f"""
WITH loads AS (
    SELECT ingestion_run_id, source_name, source_table, max(rows_loaded) AS rows_loaded,
        max(rows_rejected) AS rows_rejected
    FROM ops_ingestion_run
    JOIN (VALUES {", ".join(str((feed.source_name, feed.staging_table)) for feed in FEEDS)})
        feeds(source_name, source_table) USING (source_name)
    WHERE status = 'loaded' GROUP BY ALL
),
staged AS (SELECT ingestion_run_id, source_table, staging_id AS source_record_id FROM ops_staged_record),
sizes AS (SELECT ingestion_run_id, source_table, count(*) AS size FROM staged GROUP BY ALL),
logged AS (
    SELECT ingestion_run_id, source_table,
        count(DISTINCT source_record_id) FILTER (disposition = 'reject_record') AS rejected,
        count(DISTINCT source_record_id) FILTER (found IS NULL) AS orphans
    FROM ops_rejected_record
    LEFT JOIN (SELECT *, true AS found FROM staged) USING (ingestion_run_id, source_table, source_record_id)
    GROUP BY ALL
)
SELECT ingestion_run_id, source_name, rows_loaded, coalesce(size, 0) AS staged_rows,
    rows_loaded - staged_rows AS missing_rows, rows_rejected, coalesce(rejected, 0) AS logged_rejected,
    coalesce(orphans, 0) AS orphan_records,
    coalesce(missing_rows = 0 AND orphan_records = 0 AND rows_rejected = logged_rejected, false) AS balanced
FROM loads
LEFT JOIN sizes USING (ingestion_run_id, source_table) LEFT JOIN logged USING (ingestion_run_id, source_table)
"""
