"""DuckDB batch SQL that reproduces the final results of the streaming queries."""

from bindery.functions.sql import mean
from bindery.plans.ingest.sql import DELIVERED_RATINGS
from bindery.plans.resolve.sql import ranked_ratings_sql
from bindery.plans.serving.sql import BOOK_GENRES, CANDIDATES_OF_MOST_RATED_BOOK
from bindery.plans.validate.sql import judged_ratings

_LOADED_RATINGS = """(
    SELECT * FROM stg_amazon_rating
    SEMI JOIN (FROM ingestion_run WHERE source_name = 'amazon_ratings' AND status = 'loaded') USING (ingestion_run_id)
)"""

STREAM_FEED_FILES = f"""
SELECT source_file, count(*) AS staged_rows, count(*) FILTER (accepted) AS accepted_rows,
    count(*) FILTER (NOT accepted) AS rejected_rows, max(day) FILTER (accepted) AS last_review
FROM {judged_ratings(f"({DELIVERED_RATINGS})")} GROUP BY 1
"""

STREAM_RATING_QUARANTINE = f"""
SELECT ingestion_run_id, outcome, count(*) AS record_count
FROM (
    SELECT ingestion_run_id, unnest(reasons || if(accepted, ['accepted'], [])) AS outcome
    FROM {judged_ratings("stg_amazon_rating")}
)
GROUP BY ALL
"""

STREAM_LATEST_RATINGS = f"""
SELECT staging_rating_id, isbn10, source_user_id, score, review_time,
    count(*) OVER (PARTITION BY kept_record_id) AS versions
FROM ({ranked_ratings_sql(_LOADED_RATINGS)}) QUALIFY duplicate_rank = 1
"""

STREAM_BOOK_RATING_STATS = f"""
SELECT book_id, isbn10, count(*) AS rating_count, {mean("score")} AS average_score
FROM (
    SELECT DISTINCT ON (book_id, reader_id) book_id, score FROM core_rating
    ORDER BY review_time DESC NULLS LAST, source_staging_rating_id DESC
)
JOIN core_book USING (book_id) GROUP BY ALL
"""

STREAM_MONTHLY_GENRE_RATINGS = f"""
SELECT canonical_genre, date_trunc('month', review_time)::DATE AS review_month, count(*) AS rating_count,
    count(*) FILTER (score >= 4) AS positive_count, {mean("score")} AS average_score
FROM core_rating JOIN {BOOK_GENRES} USING (book_id) WHERE review_time IS NOT NULL GROUP BY ALL
"""

STREAM_SEED_COOCCURRENCE = CANDIDATES_OF_MOST_RATED_BOOK
