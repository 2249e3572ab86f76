"""DuckDB SQL equivalents of the bias-adjusted score and backtest queries."""

from bindery.plans.affinity.sql import READER_RECOMMENDATIONS

BIAS_ADJUSTED_SCORES = """
WITH RECURSIVE scored AS (SELECT book_id, reader_id, score::DOUBLE - avg(score) OVER () AS excess FROM core_rating),
books(pass, book_id, rating_count, book_offset) AS (
    SELECT 1, book_id, count(*), sum(excess) / (count(*) + 5) FROM scored GROUP BY book_id
    UNION ALL
    SELECT pass + 1, book_id, count(*), sum(excess - reader_offset) / (count(*) + 5)
    FROM (
        SELECT pass, reader_id, sum(excess - book_offset) / (count(*) + 5) AS reader_offset
        FROM books JOIN scored USING (book_id) WHERE pass < 10 GROUP BY ALL
    )
    JOIN scored USING (reader_id)
    GROUP BY pass, book_id
)
SELECT book_id, rating_count, (SELECT avg(score) FROM core_rating) + book_offset AS adjusted_score
FROM books WHERE pass = 10
"""

ALSO_LIKED_BACKTEST = f"""
WITH counted AS (FROM core_rating SEMI JOIN core_book USING (book_id)),
training AS (FROM counted WHERE review_time IS NULL OR review_time < '2023-01-01'),
targets AS (
    SELECT *, count(*) OVER (PARTITION BY reader_id) AS wanted
    FROM (SELECT DISTINCT reader_id, book_id FROM counted WHERE review_time >= '2023-01-01' AND score >= 4)
    ANTI JOIN training USING (reader_id, book_id)
    WHERE reader_id IN (SELECT reader_id FROM training WHERE score >= 4)
),
judged AS (SELECT DISTINCT reader_id FROM targets),
chart AS (SELECT book_id, count(DISTINCT reader_id) AS fans FROM training WHERE score >= 4 GROUP BY ALL),
lists AS (
    SELECT 'also_liked' AS method, reader_id, book_id, place
    FROM ({READER_RECOMMENDATIONS.replace("core_rating", "training")}) SEMI JOIN judged USING (reader_id)
    UNION ALL
    SELECT 'popular', reader_id, book_id,
        row_number() OVER (PARTITION BY reader_id ORDER BY fans DESC, book_id) AS place
    FROM (FROM judged, chart) ANTI JOIN training USING (reader_id, book_id) QUALIFY place <= 10
)
SELECT method, (SELECT count(*) FROM judged) AS readers, count(DISTINCT reader_id) AS served_readers,
    count(DISTINCT book_id) AS listed_books, count(wanted) AS hits,
    coalesce(sum(1 / wanted), 0) / (SELECT nullif(count(*), 0) FROM judged) AS recall,
    coalesce(sum(1 / log2(place + 1) / list_sum([1 / log2(best + 1) FOR best IN range(1, 11) IF best <= wanted])), 0)
        / (SELECT nullif(count(*), 0) FROM judged) AS ndcg
FROM (VALUES ('also_liked'), ('popular')) methods(method)
LEFT JOIN lists USING (method) LEFT JOIN targets USING (reader_id, book_id)
GROUP BY method
"""
