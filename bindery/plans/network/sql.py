"""DuckDB reference SQL for the network queries."""

from bindery.plans.serving.sql import LIKES

_SEED = (
    "seed AS (SELECT book_id FROM liked GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)

SEED_HOP_DISTANCES = f"""
WITH RECURSIVE liked AS {LIKES}, {_SEED},
reached(book_id, hops) USING KEY (book_id) AS (
    SELECT book_id, 0 FROM seed
    UNION
    SELECT DISTINCT next.book_id, hops + 1
    FROM reached JOIN liked USING (book_id) JOIN liked next USING (reader_id)
    WHERE next.book_id NOT IN (SELECT book_id FROM recurring.reached)
)
SELECT book_id, hops, count(*) AS liking_readers FROM liked LEFT JOIN reached USING (book_id) GROUP BY ALL
"""

SEED_RANDOM_WALK_SCORES = f"""
WITH RECURSIVE liked AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS readers, count(*) OVER (PARTITION BY reader_id) AS books
    FROM {LIKES}
), {_SEED},
walk(step, book_id, mass) AS (
    SELECT 0, book_id, 1::DOUBLE FROM seed
    UNION ALL
    SELECT step + 1, book_id, 0.85 * sum(received / books) + if(book_id = (SELECT book_id FROM seed), 0.15, 0)
    FROM (SELECT step, reader_id, sum(mass / readers) AS received FROM walk JOIN liked USING (book_id) GROUP BY ALL)
    JOIN liked USING (reader_id)
    WHERE step < 20
    GROUP BY step, book_id
)
SELECT book_id, mass AS walk_score FROM walk WHERE step = 20
"""

DENSE_RATING_CORE = """
WITH RECURSIVE peeling(step, book_id, reader_id, readers, books) AS (
    SELECT 0, book_id, reader_id, count(*) OVER (PARTITION BY book_id), count(*) OVER (PARTITION BY reader_id)
    FROM (SELECT DISTINCT book_id, reader_id FROM core_rating)
    UNION ALL
    SELECT step + 1, book_id, reader_id, count(*) OVER (PARTITION BY book_id), count(*) OVER (PARTITION BY reader_id)
    FROM (SELECT * FROM peeling QUALIFY min(least(readers, books)) OVER () < 5)
    WHERE least(readers, books) >= 5
),
settled AS (SELECT * FROM peeling QUALIFY min(least(readers, books)) OVER (PARTITION BY step) >= 5)
SELECT 'book' AS node_type, book_id AS node_id, readers AS degree FROM settled
UNION SELECT 'reader', reader_id, books FROM settled
"""
