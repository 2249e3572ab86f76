"""Query tests on small synthetic exports with hand-computed expected results."""

import math
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest

from bindery.operators.constraints import ConstraintError
from bindery.plans.affinity.queries import genre_affinity
from bindery.plans.changes import queries as changes
from bindery.plans.learning import queries as learning
from bindery.plans.network.queries import seed_random_walk_scores
from bindery.plans.profiling import queries as profiling
from bindery.plans.quality import queries as quality
from bindery.plans.refresh.archive import ArchiveMismatchError, archive_table_name
from bindery.plans.refresh.queries import archive_old_runs
from bindery.plans.resolve.queries import latest_ratings, title_identifier_map
from bindery.plans.serving import queries as serving
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, FEEDS, RATINGS
from bindery.sources.snapshots import DraftSnapshot, open_snapshot
from bindery.sources.tables import read_operations
from bindery.streaming.queries import stream_feed_files
from tests.support import make_isbn, rows, write_export

A, B, C, D = (make_isbn(number) for number in range(1, 5))
NOON = datetime(2025, 1, 1, 12)


def table(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def ratings(*values):
    rows_with_ids = (
        (rating_id, book_id, reader_id, Decimal(score), *rest)
        for rating_id, (book_id, reader_id, score, *rest) in enumerate(values, 1)
    )
    return table(
        "source_staging_rating_id book_id reader_id score review_time helpful_yes helpful_total",
        *rows_with_ids,
    )


def make_staging_rows(feed, *values):
    return table(
        " ".join([feed.id_column, "ingestion_run_id", *feed.raw_columns]), *values
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    tables = {
        "core_book": table(
            "book_id isbn10 title publisher_id published_year",
            (1, A, "One", 7, 1994),
            (2, B, "Two", 7, 2001),
            (3, C, "Three", None, 99),
        ),
        "core_reader": table("reader_id", *([reader_id] for reader_id in range(1, 5))),
        "core_rating": ratings(
            *[(1, 1, 5), (1, 1, 4, date(2020, 1, 1)), (1, 2, 4), (1, 3, 2), (1, 9, 6)],
            *[(2, 1, 5), (2, 2, 3, None, 2, 1), (2, 4, 5), (8, 4, 1)],
        ),
        "core_author": table(
            "author_id author_name", (1, "Zoe"), (2, "Abe"), (3, "Idle")
        ),
        "core_book_author": table(
            "book_id author_id", (1, 1), (1, 1), (1, 2), (2, 1), (8, 3), (3, 9)
        ),
        "core_genre": table(
            "genre_id canonical_genre",
            (1, "history"),
            (2, "history"),
            (3, "fiction"),
            (4, "horror"),
        ),
        "core_book_genre": table("book_id genre_id", (1, 1), (1, 2), (1, 3), (2, 4)),
    }
    return write_export(tmp_path_factory.mktemp("model"), tables)


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    initial_ratings = [
        (A, "One", "ann", "4.0"),
        (A, "One", "bob", "3.0"),
        (B, "Two", "cy", "2.0"),
        (B, "Two", "di", "9"),
    ]
    tables = {
        "ingestion_run": table(
            "ingestion_run_id source_name status",
            *[
                (1, "amazon_ratings", "loaded"),
                (2, "amazon_ratings", "failed"),
                (3, "amazon_ratings", "loaded"),
            ],
            *[(4, "amazon_books", "loaded"), (5, "bx_books", "loaded")],
        ),
        "stg_amazon_rating": make_staging_rows(
            RATINGS,
            *(
                (10 * run_id + index, run_id, *row)
                for run_id in (1, 2)
                for index, row in enumerate(initial_ratings)
            ),
            *[
                (30, 3, A, "One", "ann", "4.0"),
                (31, 3, A, "One", "BÓB", "5.0"),
                (32, 3, B, "Two", "cy", "x"),
            ],
            *[(33, 3, B, "Two", "di", "1.0"), (34, 3, C, None, "ed", "1.0")],
        ),
        "stg_amazon_book": make_staging_rows(
            AMAZON_BOOKS,
            (1, 4, "one", None, "Zoë  Ash", "Gull", None, "1994"),
            (2, 4, "Unknown"),
        ),
        "stg_bx_book": make_staging_rows(
            BX_BOOKS,
            (1, 5, A, "One", "ZOE ASH", "1995.0", "Tern"),
            (2, 5, A, "One"),
            (3, 5, D, "Four"),
            (4, 5, C),
            (5, 5, "junk"),
        ),
        "core_book": table(
            "book_id isbn10 title published_year metadata_source",
            (1, A, "ONE", 1994, "combined"),
            (4, D, "Four", None, "ratings"),
        ),
    }
    return write_export(tmp_path_factory.mktemp("loads"), tables)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    source_table = RATINGS.staging_table
    run_columns = " ".join(feed.run_column for feed in FEEDS)
    tables = {
        "ops_ingestion_run": table(
            "ingestion_run_id source_name status rows_loaded rows_rejected",
            *[
                (1, "amazon_ratings", "loaded", 2, 1),
                (2, "amazon_ratings", "loaded", 3, 1),
                (3, "amazon_ratings", "loading"),
            ],
            *[(4, "amazon_books", "loaded", None, 0), (5, "bx_books", "loaded", 0, 0)],
        ),
        "ops_staged_record": table(
            "staging_id source_table ingestion_run_id title_raw",
            *[(1, source_table, 1, "twice")] * 2,
            (3, source_table, 2),
            (4, source_table, 3),
            (5, source_table, None),
        ),
        "ops_rejected_record": table(
            "rejected_record_id ingestion_run_id source_table source_record_id reason_code disposition created_at",
            *[
                (1, 1, source_table, 1, "late", "reject_record", NOON),
                (2, 1, source_table, 1, "LÁTE", "reject_record", NOON),
            ],
            *[
                (3, 2, source_table, 9, "late", "reject_record", None),
                (4, 77, source_table, 1, "late", "shrug", NOON),
            ],
        ),
        "ops_transformation_run": table(
            f"transformation_run_id {run_columns} status started_at books_loaded ratings_loaded",
            *[
                (1, 1, 4, 5, "succeeded", NOON, 0, 0),
                (2, 2, 4, 5, "succeeded", NOON, 0, 0),
                (3, 3, 5, 66, "failed", NOON, -1, 0),
            ],
        ),
    }
    return write_export(tmp_path_factory.mktemp("site"), tables)


def test_book_cards(spark, model):
    assert rows(serving.book_cards(spark, model)) == [
        (1, A, "One", 1994, "Abe, Zoe", "fiction, history", 5, 4, Decimal("4.20")),
        (2, B, "Two", 2001, "Zoe", "horror", 3, 2, Decimal("4.33")),
        (3, C, "Three", 99, None, None, 0, 0, None),
    ]


def test_top_books_per_genre_requires_at_least_five_ratings(spark, model):
    expected = [
        (genre, 1, 1, A, "One", 5, Decimal("4.20")) for genre in ("fiction", "history")
    ]
    assert rows(serving.top_books_per_genre(spark, model)) == expected


def test_author_rating_stats(spark, model):
    assert rows(serving.author_rating_stats(spark, model)) == [
        (1, "Zoe", 2, 8, 5, Decimal("4.25")),
        (2, "Abe", 1, 5, 4, Decimal("4.20")),
        (3, "Idle", 0, 0, 0, None),
    ]


def test_publisher_rating_rollup(spark, model):
    assert rows(serving.publisher_rating_rollup(spark, model)) == [
        ("publisher", None, None, 1, 0, 0, None),
        ("publisher", 7, None, 2, 8, 5, Decimal("4.25")),
        ("publisher_decade", None, None, 1, 0, 0, None),
        ("publisher_decade", 7, 1990, 1, 5, 4, Decimal("4.20")),
        ("publisher_decade", 7, 2000, 1, 3, 3, Decimal("4.33")),
        ("total", None, None, 3, 8, 5, Decimal("4.25")),
    ]


def test_guarded_rating_write_reports_all_rejection_reasons(spark, model):
    rejection_reasons = {
        1: "duplicate_user_book_rating",
        5: "missing_reader,invalid_rating_score",
        7: "invalid_helpfulness",
        9: "missing_book",
    }
    expected = [
        (
            rating_id,
            rating_id not in rejection_reasons,
            rejection_reasons.get(rating_id),
        )
        for rating_id in range(1, 10)
    ]
    assert rows(quality.guarded_rating_write(spark, model)) == expected


def test_genre_affinity(spark, model):
    assert rows(genre_affinity(spark, model)) == [
        ("fiction", "history", 3, 3, 3, 4 / 3),
        ("fiction", "horror", 1, 3, 2, 2 / 3),
        ("history", "horror", 1, 3, 2, 2 / 3),
    ]


def test_two_book_random_walk_approaches_stationary_distribution(spark, model):
    """The transition probability is 1/6 from book 1 to book 2 and 1/4 from book 2 to book 1."""
    convergence_factor = 0.85 * (1 - 1 / 6 - 1 / 4)
    book_2_score = 0.85 / 6 * (1 - convergence_factor**20) / (1 - convergence_factor)
    assert dict(rows(seed_random_walk_scores(spark, model))) == pytest.approx(
        {1: 1 - book_2_score, 2: book_2_score}
    )


def test_single_rating_residual_splits_into_regularized_book_and_reader_biases(
    spark, tmp_path
):
    """The magnitude x of each bias satisfies x = (2 - x) / 6."""
    export_dir = write_export(tmp_path, {"core_rating": ratings((1, 1, 5), (2, 2, 1))})
    actual = rows(learning.bias_adjusted_scores(spark, export_dir))
    assert actual == [
        (1, 1, pytest.approx(3 + 2 / 7)),
        (2, 1, pytest.approx(3 - 2 / 7)),
    ]


def test_backtest_rewards_ranking_held_out_book_higher(spark, tmp_path):
    """Reader 50 likes book 1 (co-liked with book 2); reader 51 likes only the most popular book. Both later like book 2."""
    train_ratings = [
        (book_id, reader_id, 5) for book_id in (1, 2) for reader_id in range(5)
    ] + [(3, reader_id, 5) for reader_id in range(10, 20)]
    holdout_ratings = [
        (2, reader_id, 4, date(2023, 1, 1)) for reader_id in (50, 51, 52, 0)
    ]
    books = table("book_id isbn10", (1, A), (2, B), (3, C))
    export_dir = write_export(
        tmp_path,
        {
            "core_book": books,
            "core_rating": ratings(
                *train_ratings, (1, 50, 5), (3, 51, 5), *holdout_ratings
            ),
        },
    )
    assert rows(learning.also_liked_backtest(spark, export_dir)) == [
        ("also_liked", 2, 1, 1, 1, 0.5, 0.5),
        ("popular", 2, 2, 3, 2, 1.0, pytest.approx(1 / math.log2(3))),
    ]


def test_metadata_conflicts_ignore_case_accents_and_spacing(spark, loads):
    assert rows(profiling.metadata_conflicts(spark, loads)) == [
        (A, "published_year", "1994", "1995", "bx_books"),
        (A, "publisher_name", "Gull", "Tern", "amazon_books"),
    ]


def test_reconciliation_assigns_outcome_to_every_catalogue_row(spark, loads):
    assert [row[1:] for row in rows(profiling.reconcile_catalogues(spark, loads))] == [
        *[(1, "used", A), (2, "rejected", None)],
        *[
            (1, "used", A),
            (2, "outranked", A),
            (3, "unrated", D),
            (4, "unusable_title", C),
            (5, "rejected", None),
        ],
    ]


def test_detects_duplicate_file_load(spark, loads):
    actual = profiling.repeated_load_detection(spark, loads).filter(
        "source_table = 'stg_amazon_rating'"
    )
    assert [row[1:] for row in rows(actual)] == [
        (1, 4, 4, 0, None),
        (2, 4, 4, 4, 1),
        (3, 5, 5, 1, None),
    ]


def test_rejection_drift_skips_failed_runs(spark, loads):
    actual = rows(profiling.rejection_drift(spark, loads))
    assert len(actual) == 14
    assert [row for row in actual if row[3]] == [
        (1, "invalid_score", 4, 1, 0.25, None),
        (3, "invalid_score", 5, 1, 0.2, 0.25),
    ]


def test_newly_invalid_rating_is_reported_as_removed(spark, loads):
    assert rows(changes.rating_run_changes(spark, loads)) == [
        (12, "removed", B, "cy", 2, None),
        (31, "changed", A, "BÓB", 3, 5),
        (33, "added", B, "di", None, 1),
        (34, "added", C, "ed", None, 1),
    ]


def test_book_snapshot_changes(spark, loads):
    assert rows(changes.book_snapshot_changes(spark, loads)) == [
        (A, "changed", "title,published_year", "ONE", "One"),
        (B, "added", None, None, "Two"),
        (D, "removed", None, "Four", None),
    ]


def test_deduplicates_unicode_equivalent_user_ids_and_titles(spark, tmp_path):
    pairs = [
        [unicodedata.normalize(form, text) for form in ("NFC", "NFD")]
        for text in ("한국 소설", "கொடு", "কোন")
    ]
    pairs += [["\u0958", "\u0915\u093c"], ["ﬁre", "FIRE"], ["ĳs", "IJS"]]
    variants = enumerate(text for pair in pairs for text in pair)
    tables = {
        "ingestion_run": table(
            "ingestion_run_id source_name status", (1, "amazon_ratings", "loaded")
        ),
        "stg_amazon_rating": make_staging_rows(
            RATINGS,
            *((rating_id, 1, A, text, text, "4") for rating_id, text in variants),
        ),
    }
    export_dir = write_export(tmp_path, tables)
    assert rows(latest_ratings(spark, export_dir), "staging_rating_id") == [
        (rating_id,) for rating_id in range(1, 12, 2)
    ]
    assert title_identifier_map(spark, export_dir).count() == len(pairs)


def test_stream_feed_files_counts_records_per_file(spark, tmp_path):
    records_by_file = {
        "a.csv": [
            "header",
            f"{A},T,ann,4,2020-01-02",
            f'{A},"T,\n2",bob,5,2021-03-04',
            "junk,T,cy,4,2024-01-01",
        ],
        "b.csv": ["header"],
    }
    records = [
        ("amazon_ratings", file_name, text)
        for file_name, file_records in records_by_file.items()
        for text in file_records
    ]
    feed_records = table(
        "record_id source_name source_file record_text",
        *((record_id, *record) for record_id, record in enumerate(records)),
    )
    assert rows(
        stream_feed_files(spark, write_export(tmp_path, {"feed_record": feed_records}))
    ) == [("a.csv", 3, 2, 1, date(2021, 3, 4))]


def test_missing_rows_and_orphaned_issues_fail_load_reconciliation(spark, site):
    assert rows(quality.reconcile_audited_loads(spark, site)) == [
        (1, "amazon_ratings", 2, 2, 0, 1, 1, 0, True),
        (2, "amazon_ratings", 3, 1, 2, 1, 1, 1, False),
        (4, "amazon_books", None, 0, None, 0, 0, 0, False),
        (5, "bx_books", 0, 0, 0, 0, 0, 0, True),
    ]


def test_audit_trail_violations_raise_in_strict_mode(spark, site):
    with pytest.raises(ConstraintError) as exc_info:
        quality.audit_trail_violations(spark, site, strict=True)
    assert exc_info.value.violations == {
        ("not_null", "rejected_record.created_at"): 1,
        ("unique", "rejected_record.rule"): 1,
        ("check", "rejected_record.disposition"): 1,
        ("check", "transformation_run.books_loaded"): 1,
        ("foreign_key", "rejected_record.ingestion_run_id"): 1,
        ("foreign_key", "transformation_run.bx_book_run_id"): 1,
        ("run_source", "transformation_run.amazon_rating_run_id"): 1,
        ("run_source", "transformation_run.amazon_book_run_id"): 1,
    }


def test_archiving_verifies_rows_before_deleting_and_is_idempotent(
    spark, site, tmp_path, monkeypatch
):
    original_write_part = DraftSnapshot.write_part
    source_table = "ops_staged_record"

    def write_with_deduplicated_archive(draft, table_name, part, df):
        return original_write_part(
            draft,
            table_name,
            part,
            df.distinct() if table_name == archive_table_name(source_table) else df,
        )

    with monkeypatch.context() as patch, pytest.raises(ArchiveMismatchError):
        patch.setattr(DraftSnapshot, "write_part", write_with_deduplicated_archive)
        archive_old_runs(spark, site, str(tmp_path))
    assert open_snapshot(spark, tmp_path).read(source_table).count() == 5

    for _ in range(2):
        assert [
            row[1:] for row in rows(archive_old_runs(spark, site, str(tmp_path)))
        ] == [
            *[(1, 0, 2), (2, 1, 0), (77, 1, 0)],
            *[(None, 1, 0), (1, 0, 2), (2, 1, 0), (3, 1, 0)],
        ]
    snapshot = open_snapshot(spark, tmp_path)
    assert snapshot.version == 2
    assert rows(
        snapshot.read(source_table).union(
            snapshot.read(archive_table_name(source_table))
        )
    ) == rows(read_operations(spark, site, "staged_record"))
