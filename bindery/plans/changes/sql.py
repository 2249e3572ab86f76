"""DuckDB reference SQL for the change queries."""

from bindery.functions.sql import fold_case_and_accents, mean
from bindery.plans.ingest.sql import loaded_run_sql, run_rows
from bindery.plans.normalize.sql import BOOKS
from bindery.plans.resolve.sql import latest
from bindery.schemas import RATINGS

_NEW = f"({latest(run_rows(RATINGS))})"
_OLD = f"({latest(run_rows(RATINGS, loaded_run_sql(RATINGS, skip=1)))})"
_DIFFERING_BOOK_FIELDS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in (
        "title",
        "description",
        "published_year",
        "language_code",
        "metadata_source",
    )
)

RATING_RUN_CHANGES = f"""
SELECT coalesce(n.staging_rating_id, o.staging_rating_id) AS staging_rating_id,
    CASE WHEN o.score IS NULL THEN 'added' WHEN n.score IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    isbn10, coalesce(n.source_user_id, o.source_user_id) AS source_user_id, o.score AS old_score, n.score AS new_score
FROM {_OLD} o FULL JOIN {_NEW} n USING (isbn10, user_key)
WHERE (o.score, o.review_time, o.review_summary, o.helpful_yes, o.helpful_total)
    IS DISTINCT FROM (n.score, n.review_time, n.review_summary, n.helpful_yes, n.helpful_total)
"""

BOOK_SNAPSHOT_CHANGES = f"""
WITH o AS (SELECT DISTINCT ON (isbn10) * FROM core_book ORDER BY book_id), n AS ({BOOKS})
SELECT isbn10,
    CASE WHEN o.book_id IS NULL THEN 'added' WHEN n.title IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', concat_ws(',', {_DIFFERING_BOOK_FIELDS}), NULL) AS changed_fields,
    o.title AS old_title, n.title AS new_title
FROM o FULL JOIN n USING (isbn10)
WHERE changed_fields IS DISTINCT FROM ''
"""

MERGE_RATINGS_INTO_CORE = f"""
WITH offers AS (
    SELECT false AS incoming, source_staging_rating_id, isbn10, source_user_id, score, review_time,
        helpful_yes, helpful_total
    FROM core_rating JOIN core_book USING (book_id) JOIN core_reader USING (reader_id)
    WHERE source_user_id IS NOT NULL
    UNION ALL
    SELECT true, staging_rating_id, isbn10, source_user_id, score, review_time, helpful_yes, helpful_total FROM {_NEW}
)
SELECT CASE
        WHEN bool_and(incoming) OVER pair THEN 'inserted'
        WHEN NOT bool_or(incoming) OVER pair THEN 'untouched'
        ELSE if(incoming, 'updated', 'kept')
    END AS action, * EXCLUDE (incoming)
FROM offers
WINDOW pair AS (PARTITION BY isbn10, {fold_case_and_accents("source_user_id")})
QUALIFY row_number() OVER (pair ORDER BY review_time DESC NULLS LAST, incoming DESC, source_staging_rating_id DESC) = 1
"""

# The users in the latest load, omitting the ids assigned to new users.
INCOMING_USERS = f"""
SELECT min(n.source_user_id) AS source_user_id, count(reader_id) = 0 AS is_new, min(reader_id) AS known_reader_id
FROM {_NEW} n LEFT JOIN core_reader r ON user_key = {fold_case_and_accents("r.source_user_id")}
GROUP BY user_key
"""

INCREMENTAL_RATING_STATS = f"""
SELECT isbn10,
    CASE
        WHEN count(o.score) = 0 THEN 'inserted'
        WHEN count(n.score) = 0 THEN 'deleted'
        ELSE if(count(o.score) = count(n.score) AND sum(o.score) = sum(n.score), 'unchanged', 'updated')
    END AS action,
    count(n.score) AS rating_count, coalesce(sum(n.score), 0)::DECIMAL(18, 1) AS score_sum,
    {mean("n.score")} AS average_score
FROM {_OLD} o FULL JOIN {_NEW} n USING (isbn10, user_key)
GROUP BY 1
"""
