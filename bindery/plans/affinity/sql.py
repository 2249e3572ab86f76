"""DuckDB reference SQL for the shared-reader queries, using brute-force pairwise joins on small test data."""

from bindery.functions.sql import mean
from bindery.plans.serving.sql import BOOK_GENRES, LIKES

COOCCURRENCE_ALL_BOOKS = f"""
SELECT seed_book_id, row_number() OVER (
        PARTITION BY seed_book_id ORDER BY shared_positive_readers DESC, average_candidate_score DESC, isbn10, book_id
    )::INTEGER AS place,
    book_id, isbn10, shared_positive_readers, average_candidate_score
FROM (
    SELECT seed.book_id AS seed_book_id, other.book_id, count(DISTINCT reader_id) AS shared_positive_readers,
        {mean("score")} AS average_candidate_score
    FROM {LIKES} seed JOIN core_rating other USING (reader_id)
    WHERE score >= 4 AND seed.book_id <> other.book_id AND seed.book_id IN (SELECT book_id FROM core_book)
    GROUP BY 1, 2 HAVING shared_positive_readers >= 5
)
JOIN core_book USING (book_id)
QUALIFY place <= 10
"""

READER_RECOMMENDATIONS = f"""
SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY strength DESC, book_id)::INTEGER AS place,
    book_id, strength, supporting_books
FROM (
    SELECT reader_id, listed.book_id, sum(shared_positive_readers)::BIGINT AS strength, count(*) AS supporting_books
    FROM {LIKES} liked JOIN ({COOCCURRENCE_ALL_BOOKS}) listed ON liked.book_id = seed_book_id
    GROUP BY 1, 2
)
ANTI JOIN core_rating USING (reader_id, book_id)
QUALIFY place <= 10
"""

AUTHOR_COOCCURRENCE = f"""
WITH fans AS (
    SELECT DISTINCT reader_id, author_id, author_name
    FROM {LIKES} JOIN core_book_author USING (book_id) JOIN core_author USING (author_id)
)
SELECT a.author_id, row_number() OVER (PARTITION BY a.author_id ORDER BY count(*) DESC, b.author_id)::INTEGER AS place,
    b.author_id AS other_author_id, b.author_name AS other_author_name, count(*) AS shared_readers
FROM fans a JOIN fans b USING (reader_id)
WHERE a.author_id <> b.author_id
GROUP BY a.author_id, b.author_id, b.author_name HAVING shared_readers >= 5
QUALIFY place <= 10
"""

GENRE_AFFINITY = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY canonical_genre) AS readers
    FROM (SELECT DISTINCT reader_id, canonical_genre FROM {LIKES} JOIN {BOOK_GENRES} USING (book_id))
)
SELECT *, shared_readers * (SELECT count(DISTINCT reader_id) FROM fans) / (readers_a * readers_b) AS lift
FROM (
    SELECT a.canonical_genre AS genre_a, b.canonical_genre AS genre_b, count(*) AS shared_readers,
        a.readers AS readers_a, b.readers AS readers_b
    FROM fans a JOIN fans b USING (reader_id) WHERE genre_a < genre_b GROUP BY ALL
)
"""

SIMILAR_BOOKS_BY_READERS = f"""
WITH liked AS (SELECT *, count(*) OVER (PARTITION BY book_id) AS readers FROM {LIKES} QUALIFY readers >= 5)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared_readers,
    count(*) / (a.readers + b.readers - count(*)) AS similarity
FROM liked a JOIN liked b USING (reader_id) WHERE book_a < book_b
GROUP BY book_a, book_b, a.readers, b.readers HAVING 6 * count(*) >= a.readers + b.readers
"""

_LARGER_SETS = ",".join(f"""
    sets_{size} AS (
        SELECT list_append(books, book_id) AS books, reader_id
        FROM sets_{size - 1} smaller JOIN liked USING (reader_id) WHERE book_id > smaller.books[-1]
        QUALIFY count(*) OVER (PARTITION BY smaller.books, book_id) >= (SELECT readers FROM needed)
    )""" for size in (2, 3, 4))
FREQUENT_BOOK_SETS = f"""
WITH liked AS {LIKES},
needed AS (SELECT greatest(10, count(DISTINCT reader_id) / 5000) AS readers FROM liked),
sets_1 AS (SELECT [book_id] AS books, reader_id FROM liked), {_LARGER_SETS}
SELECT books[1] AS book_1, books[2] AS book_2, books[3] AS book_3, books[4] AS book_4,
    len(books)::INTEGER AS set_size, count(*) AS shared_readers
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)
GROUP BY books
"""
