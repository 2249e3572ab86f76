"""Tests comparing every query expressible in SQL with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bindery.plans.affinity import queries as affinity
from bindery.plans.affinity import sql as affinity_sql
from bindery.plans.changes import queries as changes
from bindery.plans.changes import sql as changes_sql
from bindery.plans.ingest import queries as ingest
from bindery.plans.ingest import sql as ingest_sql
from bindery.plans.learning import queries as learning
from bindery.plans.learning import sql as learning_sql
from bindery.plans.matching import queries as matching
from bindery.plans.matching import sql as matching_sql
from bindery.plans.network import queries as network
from bindery.plans.network import sql as network_sql
from bindery.plans.normalize import queries as normalize
from bindery.plans.normalize import sql as normalize_sql
from bindery.plans.profiling import queries as profiling
from bindery.plans.profiling import sql as profiling_sql
from bindery.plans.quality import queries as quality
from bindery.plans.quality import sql as quality_sql
from bindery.plans.refresh import queries as refresh
from bindery.plans.refresh import sql as refresh_sql
from bindery.plans.resolve import queries as resolve
from bindery.plans.resolve import sql as resolve_sql
from bindery.plans.serving import queries as serving
from bindery.plans.serving import sql as serving_sql
from bindery.plans.validate import queries as validate
from bindery.plans.validate import sql as validate_sql
from bindery.session import session_settings
from bindery.streaming import queries as streaming
from bindery.streaming import sql as streaming_sql
from tests.support import (
    LARGE_DATASET_CONF,
    assert_same_rows,
    collect_as_dicts,
    run_sql,
)

QUERY_SQL_MODULE_PAIRS = [
    (ingest, ingest_sql),
    (validate, validate_sql),
    (resolve, resolve_sql),
    (normalize, normalize_sql),
    (refresh, refresh_sql),
    (quality, quality_sql),
    (serving, serving_sql),
    (changes, changes_sql),
    (profiling, profiling_sql),
    (affinity, affinity_sql),
    (network, network_sql),
    (matching, matching_sql),
    (learning, learning_sql),
    (streaming, streaming_sql),
]
# Reference SQL that covers a query's full result is named after the query in uppercase.
FULL_REFERENCE_SQL = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in QUERY_SQL_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
}
# These queries also return implementation-defined ids or messages, which the reference SQL omits.
PARTIAL_REFERENCE_SQL = {
    ingest.load_ratings_csv: ingest_sql.DELIVERED_RATINGS,
    ingest.load_amazon_books_csv: ingest_sql.DELIVERED_AMAZON_BOOKS,
    ingest.load_bx_books_csv: ingest_sql.DELIVERED_BX_BOOKS,
    ingest.load_all_feeds: ingest_sql.AUDIT_AFTER_LOADING_TWICE,
    normalize.build_publishers: normalize_sql.PUBLISHERS,
    normalize.build_authors: normalize_sql.AUTHORS,
    normalize.build_genres: normalize_sql.GENRES,
    normalize.build_readers: normalize_sql.READERS,
    normalize.build_books: normalize_sql.BOOKS,
    normalize.build_ratings: normalize_sql.RATINGS,
    normalize.build_book_authors: normalize_sql.BOOK_AUTHORS,
    normalize.build_book_genres: normalize_sql.BOOK_GENRES,
    refresh.refresh_restart_after_failure: refresh_sql.ATTEMPTS_AROUND_A_FAILURE,
    changes.upsert_readers_stable_ids: changes_sql.INCOMING_USERS,
}
REFERENCE_SQL = FULL_REFERENCE_SQL | PARTIAL_REFERENCE_SQL
BUSINESS_KEYS = {
    "book_id": "isbn10",
    "reader_id": "source_user_id",
    "publisher_id": "publisher_key",
    "author_id": "author_key",
    "genre_id": "genre_name",
}


@pytest.fixture(scope="module", params=["sample", "messy_export"])
def export(request, spark):
    """Yield a dataset folder and a future per selected query; on data this small, running them concurrently is faster.

    The messy dataset uses a session configured to force the plans intended for large datasets.
    """
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    conf = LARGE_DATASET_CONF if request.param == "messy_export" else {}
    with session_settings(session, conf), ThreadPoolExecutor(4) as pool:
        queries = [
            params["query"]
            for params in selected_params
            if params["export"] == request.param
        ]
        yield folder, {
            query: pool.submit(lambda fn: collect_as_dicts(fn(session, folder)), query)
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(export, query):
    folder, futures = export
    actual = futures[query].result()
    expected = run_sql(folder, REFERENCE_SQL[query])
    assert expected, "an empty result would test nothing"
    assert_same_rows(actual, expected)
    if query in FULL_REFERENCE_SQL:
        assert list(actual[0]) == list(expected[0])
    for id_column in BUSINESS_KEYS.keys() & actual[0].keys() - expected[0].keys():
        id_key_pairs = {
            (row[id_column], row[BUSINESS_KEYS[id_column]]) for row in actual
        }
        assert (
            len(id_key_pairs)
            == len(dict(id_key_pairs))
            == len({key for _, key in id_key_pairs})
        )
        assert all(
            (surrogate_id is None) == (key is None)
            for surrogate_id, key in id_key_pairs
        )
