"""DuckDB SQL equivalents of the serving queries."""

from bindery.functions.sql import trim_to_null, mean
from bindery.plans.normalize.sql import CURRENT_MODEL

LIKES = "(SELECT DISTINCT book_id, reader_id FROM core_rating WHERE score >= 4)"
BOOK_GENRES = "(SELECT DISTINCT book_id, canonical_genre FROM core_book_genre JOIN core_genre USING (genre_id))"
_GENRE_LISTS = f"""(
    SELECT book_id, string_agg(canonical_genre, ', ' ORDER BY canonical_genre) AS canonical_genres
    FROM {BOOK_GENRES} GROUP BY 1
)"""

CANDIDATES_OF_MOST_RATED_BOOK = f"""
WITH seed AS (
    SELECT book_id FROM core_rating SEMI JOIN core_book USING (book_id) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT book_id, count(DISTINCT reader_id) AS shared_positive_readers, {mean("score")} AS average_candidate_score
FROM core_rating SEMI JOIN core_book USING (book_id) ANTI JOIN seed USING (book_id)
WHERE score >= 4 AND reader_id IN (SELECT reader_id FROM {LIKES} JOIN seed USING (book_id))
GROUP BY 1 HAVING shared_positive_readers >= 5
"""

BOOK_COOCCURRENCE = f"""
SELECT row_number() OVER (ORDER BY shared_positive_readers DESC, average_candidate_score DESC, isbn10, book_id)::INTEGER
    AS place, isbn10, title, shared_positive_readers, average_candidate_score, canonical_genres
FROM ({CANDIDATES_OF_MOST_RATED_BOOK}) JOIN core_book USING (book_id) LEFT JOIN {_GENRE_LISTS} USING (book_id)
QUALIFY place <= 10
"""

REFRESH_AND_SERVE_COOCCURRENCE = f"""{CURRENT_MODEL},
core_book AS (SELECT isbn10 AS book_id, * FROM book),
core_rating AS (SELECT isbn10 AS book_id, source_user_id AS reader_id, score FROM rating),
core_genre AS (SELECT genre_name AS genre_id, canonical_genre FROM genre),
core_book_genre AS (SELECT isbn10 AS book_id, genre_name AS genre_id FROM book_genre)
{BOOK_COOCCURRENCE}
"""

BOOK_RATING_STATS = f"""
SELECT book_id, isbn10, title, count(score) AS rating_count, {mean("score")} AS average_score
FROM core_book LEFT JOIN core_rating USING (book_id) GROUP BY ALL
"""

BOOK_GENRE_CANONICAL = f"""
SELECT book_id, canonical_genre, isbn10, title FROM {BOOK_GENRES} JOIN core_book USING (book_id)
"""

BOOK_CARDS = f"""
SELECT book_id, isbn10, title, published_year, authors, canonical_genres, count(score) AS rating_count,
    count(*) FILTER (score >= 4) AS positive_count, {mean("score")} AS average_score
FROM core_book
LEFT JOIN (
    SELECT book_id, string_agg(author_name, ', ' ORDER BY author_name) AS authors
    FROM (SELECT DISTINCT * FROM core_book_author) JOIN core_author USING (author_id) GROUP BY 1
) USING (book_id)
LEFT JOIN {_GENRE_LISTS} USING (book_id)
LEFT JOIN core_rating USING (book_id)
GROUP BY ALL
"""

TOP_BOOKS_PER_GENRE = f"""
SELECT canonical_genre,
    row_number() OVER (
        PARTITION BY canonical_genre ORDER BY average_score DESC, rating_count DESC, isbn10, book_id
    )::INTEGER AS place,
    book_id, isbn10, title, rating_count, average_score
FROM ({BOOK_RATING_STATS}) JOIN {BOOK_GENRES} USING (book_id)
WHERE rating_count >= 5 QUALIFY place <= 10
"""

MOST_HELPFUL_REVIEWS = f"""
SELECT book_id,
    row_number() OVER (
        PARTITION BY book_id ORDER BY helpful_yes DESC, helpful_total, source_staging_rating_id DESC
    )::INTEGER AS place,
    source_staging_rating_id, score, review_summary, helpful_yes, helpful_total
FROM core_rating
WHERE {trim_to_null("review_summary")} IS NOT NULL AND helpful_yes >= 1 AND helpful_yes <= helpful_total
QUALIFY place <= 3
"""

AUTHOR_RATING_STATS = f"""
SELECT author_id, author_name, count(DISTINCT book_id) AS book_count, count(score) AS rating_count,
    count(DISTINCT reader_id) AS reader_count, {mean("score")} AS average_score
FROM core_author
LEFT JOIN (SELECT DISTINCT book_id, author_id FROM core_book_author JOIN core_book USING (book_id)) USING (author_id)
LEFT JOIN core_rating USING (book_id)
GROUP BY ALL
"""

PUBLISHER_RATING_ROLLUP = f"""
SELECT CASE grouping(publisher_id, decade) WHEN 0 THEN 'publisher_decade' WHEN 1 THEN 'publisher' ELSE 'total' END
        AS grain,
    publisher_id, decade, count(DISTINCT book_id) AS book_count, count(score) AS rating_count,
    count(DISTINCT reader_id) AS reader_count, {mean("score")} AS average_score
FROM (SELECT *, if(published_year BETWEEN 1450 AND 2200, published_year // 10 * 10, NULL) AS decade FROM core_book)
LEFT JOIN core_rating USING (book_id)
GROUP BY ROLLUP (publisher_id, decade) HAVING book_count > 0
"""

READER_PROFILES = f"""
SELECT reader_id, count(score) AS rating_count, {mean("score")} AS average_score,
    min(review_time) AS first_review, max(review_time) AS last_review, favourite_genre
FROM core_reader
LEFT JOIN core_rating USING (reader_id)
LEFT JOIN (
    SELECT reader_id, canonical_genre AS favourite_genre FROM {LIKES} JOIN {BOOK_GENRES} USING (book_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY count(*) DESC, canonical_genre) = 1
) USING (reader_id)
GROUP BY ALL
"""
