"""Reference DuckDB SQL for the corpus queries, using brute-force window enumeration. Requires unique ids."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_WORD_POSITIONS_CTE = "placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)"


def _repeated_positions_cte(window_size: int, partition_by: str) -> str:
    """Build CTEs for the word positions covered by windows whose ``partition_by`` key occurs more than once."""
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {window_size}
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + {window_size})) AS place FROM repeated)"""


SUBSTRING_DEDUP = f"""
WITH {_WORDS_CTE}, {_WORD_POSITIONS_CTE}, {_repeated_positions_cte(35, "passage")},
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents), {_WORD_POSITIONS_CTE},
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0),
item_windows AS (SELECT item_id, size, words[place : place + size - 1] AS passage FROM item_starts),
stretches AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM stretches),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS place
    FROM sized JOIN item_windows ON ahead[1 : sized.size] = passage
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN totals USING (doc_id)
"""

TEXT_STATISTICS = rf"""
WITH {_WORDS_CTE}, {_WORD_POSITIONS_CTE}, {_repeated_positions_cte(8, "doc_id, passage")},
repeats AS (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words),
doubles AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM words LEFT JOIN repeats USING (doc_id) LEFT JOIN doubles USING (doc_id)
"""
