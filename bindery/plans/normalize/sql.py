"""DuckDB reference SQL for the model tables, with business keys in place of surrogate ids."""

from bindery.functions.genres import OTHER_GENRE, GENRE_TAXONOMY
from bindery.functions.sql import fold_case_and_accents, normalize_whitespace
from bindery.plans.resolve.sql import CURRENT_RESOLUTION

_BROAD_GENRE = " ".join(
    f"WHEN regexp_matches(name_key, '{'|'.join(keywords)}') THEN '{genre}'"
    for genre, keywords in GENRE_TAXONOMY.items()
)


def _mentions_sql(entries_expr: str, name: str, max_length: int) -> str:
    return f"""
    SELECT isbn10, {fold_case_and_accents("name")} AS name_key, min(name) AS name, min(lower(name)) AS label
    FROM (SELECT isbn10, {name} AS name FROM (SELECT isbn10, unnest({entries_expr}) AS entry FROM eligible))
    WHERE length(name) BETWEEN 1 AND {max_length}
    GROUP BY ALL
    """


def model(resolution_sql: str) -> str:
    """Append CTEs for the eight model tables to a resolution's WITH clause."""
    return f"""{resolution_sql},
    publisher_mention AS ({_mentions_sql("[publisher_name]", normalize_whitespace("entry"), 500)}),
    author_mention AS ({_mentions_sql("string_split(author_text, ',')", normalize_whitespace("entry"), 500)}),
    genre_mention AS ({_mentions_sql("string_split(lower(genre_text), ',')", normalize_whitespace("entry"), 255)}),
    publisher AS (
        SELECT name_key, min(label) AS publisher_key, min(name) AS publisher_name, count(*) AS book_count
        FROM publisher_mention GROUP BY ALL
    ),
    author AS (
        SELECT name_key, min(label) AS author_key, min(name) AS author_name, count(*) AS book_count
        FROM author_mention GROUP BY ALL
    ),
    genre AS (
        SELECT name_key, min(name) AS genre_name, CASE {_BROAD_GENRE} ELSE '{OTHER_GENRE}' END AS canonical_genre
        FROM genre_mention GROUP BY name_key
    ),
    book AS (
        SELECT isbn10, publisher_key, title, description, published_year, language_code[:10] AS language_code,
            metadata_source
        FROM eligible LEFT JOIN publisher_mention USING (isbn10) LEFT JOIN publisher USING (name_key)
    ),
    book_author AS (SELECT isbn10, author_key FROM author_mention JOIN author USING (name_key)),
    book_genre AS (SELECT isbn10, genre_name FROM genre_mention JOIN genre USING (name_key)),
    rating AS (
        SELECT staging_rating_id AS source_staging_rating_id, isbn10,
            min(source_user_id) OVER (PARTITION BY user_key) AS source_user_id,
            score, review_time, review_summary, helpful_yes, helpful_total
        FROM latest SEMI JOIN eligible USING (isbn10)
    ),
    reader AS (SELECT source_user_id, count(*) AS rating_count FROM rating GROUP BY ALL)"""


CURRENT_MODEL = model(CURRENT_RESOLUTION)

AUTHOR_TOKENS = f"{CURRENT_MODEL} SELECT isbn10, name AS author_name, label AS author_key FROM author_mention"
GENRE_TOKENS = f"{CURRENT_MODEL} SELECT isbn10, name AS genre_name FROM genre_mention"
PUBLISHERS = f"{CURRENT_MODEL} SELECT * EXCLUDE (name_key) FROM publisher"
AUTHORS = f"{CURRENT_MODEL} SELECT * EXCLUDE (name_key) FROM author"
GENRES = f"{CURRENT_MODEL} SELECT * EXCLUDE (name_key) FROM genre"
READERS = f"{CURRENT_MODEL} SELECT * FROM reader"
BOOKS = f"{CURRENT_MODEL} SELECT * FROM book"
RATINGS = f"{CURRENT_MODEL} SELECT * FROM rating"
BOOK_AUTHORS = f"{CURRENT_MODEL} SELECT * FROM book_author"
BOOK_GENRES = f"{CURRENT_MODEL} SELECT * FROM book_genre"
