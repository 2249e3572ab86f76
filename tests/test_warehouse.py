"""End-to-end tests from CSV ingestion to reports, using synthetic data with hand-computed expected results."""

import zlib
from decimal import Decimal
from functools import reduce
from operator import xor

import pytest
from pyspark.sql.functions import lit

from bindery.cli import main
from bindery.operators.constraints import ConstraintError, count_violations, enforce
from bindery.plans.drills import InjectedFailureError, fail_after_write
from bindery.plans.ingest.loader import Delivery, StagingArea
from bindery.plans.normalize import tables
from bindery.plans.quality.audit_trail import check_refresh_audit, check_staging
from bindery.plans.quality.integrity import content_constraints
from bindery.plans.quality.report import build_quality_report, reconcile_ratings_run
from bindery.plans.quality.signatures import compute_model_signatures
from bindery.plans.refresh.end_to_end import load_and_refresh
from bindery.plans.refresh.store import ModelStore, RunNotLoadedError
from bindery.plans.resolve.resolution import Resolution
from bindery.plans.serving.also_liked import also_liked
from bindery.plans.serving.views import book_genre_view, rating_stats_view
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, MODEL_TABLE_SCHEMAS, RATINGS
from bindery.sources.tables import Staging
from tests.support import create_arrow_table, make_isbn, rows

KITES, TIDES, TWIN_1, TWIN_2, NAMELESS = (
    make_isbn(number) for number in range(1001, 1006)
)
CSV_CONTENT_BY_FEED = {
    RATINGS: f"""isbn,title,user_id,score,review_time,review_summary,helpful_yes,helpful_total
{KITES},Paper Kites,ada,5.0,2021-06-01,Better the second time,3,4
{KITES},Paper Kites,ADA,4.0,2019-06-01,Good,1,1
{TIDES},Slow Tides,ada,4.5,2020-01-15,,0,0
{TIDES},Slow Tides,ben,4.0,2020-02-29,"Calm, clear",9,2
B0SHOPCODE,Shop Only,cy,5.0,2020-01-01,,0,0
0000010010,Wrong Digit,di,5.0,2020-01-01,,0,0
{TIDES},Slow Tides, ,3.0,2020-01-01,,0,0
{TIDES},Slow Tides,ed,0.0,2020-01-01,,0,0
{NAMELESS},,flo,4.0,2020-01-01,,0,0
{TWIN_1},Twins,gus,5.0,,,,
{TWIN_2},Twins,hal,4.5,2022-03-03,,1,
{TWIN_2},Twins,ida,5.5,2022-03-03,,0,0
{TWIN_2},Twins,jo,3.0,2022-99-03,,0,0
""",
    AMAZON_BOOKS: """title,description,author,publisher,genre,published_year
Paper Kites,On flight,Una Reed,Gull Press,"Crafts, Hobbies",1300
slow tides,On water,Vic Marsh,Heron Books,"Nature, Travel",2002
Twins,On which?,Nobody,Nowhere,Drama,2000
Never Rated,,Nobody,Nowhere,Drama,2000
,No title,Nobody,Nowhere,Drama,2000
""",
    BX_BOOKS: f"""isbn,title,author,published_year,publisher,language,genre
{KITES},Kites,U. Reed,2005.0,Gull,EN,Technology
{TIDES},Tides,V. Marsh,2002.0,Heron,en,Science
{TWIN_1},First Twin,Wes Pike,9999.0,Ibis House,en,Mystery
{TWIN_2},Second Twin,Xan Teal,2001.0,Jay and Sons,en,Fiction
B0SHOPCODE,Shop Only,Nobody,2000.0,Nowhere,en,Drama
9780306406157,Thirteen Digits,Nobody,2000.0,Nowhere,en,Drama
""",
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    for feed, content in CSV_CONTENT_BY_FEED.items():
        (input_dir / f"{feed.source_name}.csv").write_text(content)
    return {
        feed: Delivery(str(input_dir / f"{feed.source_name}.csv"))
        for feed in CSV_CONTENT_BY_FEED
    }


@pytest.fixture(scope="module")
def root(spark, deliveries, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_and_refresh(spark, deliveries, warehouse_dir, current_year=2025)
    return warehouse_dir


@pytest.fixture(scope="module")
def staging(spark, root):
    return StagingArea(spark, root).read()


@pytest.fixture(scope="module")
def published(spark, root):
    return ModelStore(spark, root).published()


def test_book_fields_follow_source_precedence(published):
    books = published.model["book"].join(published.model["publisher"], "publisher_id")
    assert rows(
        books,
        "isbn10",
        "title",
        "description",
        "publisher_name",
        "published_year",
        "metadata_source",
    ) == [
        (KITES, "Paper Kites", "On flight", "Gull Press", 2005, "combined"),
        (TIDES, "Slow Tides", "On water", "Heron Books", 2002, "combined"),
        (TWIN_1, "Twins", None, "Ibis House", None, "bx_metadata"),
        (TWIN_2, "Twins", None, "Jay and Sons", 2001, "bx_metadata"),
    ]


def test_keeps_latest_review_and_nulls_invalid_votes(published):
    ratings = published.model["rating"].join(published.model["reader"], "reader_id")
    assert rows(ratings, "source_user_id", "score", "helpful_yes", "helpful_total") == [
        ("ada", 4.5, 0, 0),
        ("ada", 5, 3, 4),
        ("ben", 4, None, None),
        ("gus", 5, None, None),
        ("hal", 4.5, 1, None),
    ]


def test_serving_views_return_rating_stats_and_genres(published):
    stats = rating_stats_view(published.model).join(
        book_genre_view(published.model), "isbn10"
    )
    assert rows(
        stats, "isbn10", "rating_count", "average_score", "canonical_genre"
    ) == [
        (KITES, 1, 5, "technology-computers"),
        (TIDES, 2, 4.25, "science"),
        (TWIN_1, 1, 5, "mystery"),
        (TWIN_2, 1, 4.5, "fiction"),
    ]


def test_recommend_also_liked_respects_parameters(published):
    model = published.model
    assert rows(also_liked(model, KITES, minimum_shared_readers=1)) == [
        (1, TIDES, "Slow Tides", 1, 4.5, "science")
    ]
    assert also_liked(model, KITES).isEmpty()
    assert also_liked(
        model, KITES, positive_score=5, minimum_shared_readers=1
    ).isEmpty()
    assert also_liked(model, "0306406152", minimum_shared_readers=1).isEmpty()


def test_stored_quality_report_accounts_for_every_row(spark, root):
    report = rows(
        spark.read.parquet(f"{root}/quality_report").filter("metric_value > 0"),
        "metric",
        "metric_value",
    )
    reject_codes_by_source = {
        "amazon_ratings": "duplicate_user_book_rating unsupported_asin invalid_isbn10 invalid_user_id "
        "missing_book_title invalid_review_date",
        "amazon_books": "ambiguous_title_mapping unmatched_title missing_title",
        "bx_books": "unsupported_asin invalid_isbn10",
    }
    assert dict(report) == {
        "staged_rows": 13,
        "accepted_rows": 5,
        "rejected_rows": 8,
        "total_books": 4,
        "books_without_description": 2,
        "books_without_year": 1,
        "amazon_ratings/reject_record/invalid_score": 2,
        "amazon_ratings/null_field/invalid_helpfulness": 1,
        "amazon_books/null_field/invalid_published_year": 1,
        "bx_books/null_field/invalid_published_year": 1,
        **{
            f"{source}/reject_record/{code}": 1
            for source, codes in reject_codes_by_source.items()
            for code in codes.split()
        },
    }


def test_audit_trail_is_complete(spark, root, staging, published):
    ingestion_runs = rows(
        published.ingestion_audit(staging),
        "ingestion_run_id",
        "status",
        "rows_loaded",
        "rows_rejected",
    )
    assert ingestion_runs == [
        (1, "loaded", 13, 8),
        (2, "loaded", 5, 3),
        (3, "loaded", 6, 2),
    ]
    transformation_runs = ModelStore(spark, root).transformation_runs()
    assert rows(transformation_runs, "status", "books_loaded", "ratings_loaded") == [
        ("succeeded", 4, 5)
    ]
    enforce(
        check_staging(staging).union(
            check_refresh_audit(staging.runs, transformation_runs, published.issues)
        )
    )


def test_quality_report_counts_rows_missing_from_staging(staging, published):
    incomplete_staging = Staging(
        staging.runs, lambda feed: staging.table(feed).filter("record_no <= 11")
    )
    report = build_quality_report(
        incomplete_staging, published.model, published.issues, published.run_ids
    )
    missing_row_metrics = report.filter(
        "section = 'audited_loads' AND metric LIKE '%missing_rows'"
    )
    assert dict(rows(missing_row_metrics, "metric", "metric_value")) == {
        "amazon_ratings/missing_rows": 2,
        "amazon_books/missing_rows": 0,
        "bx_books/missing_rows": 0,
    }


def test_duplicate_issue_blocks_publishing(spark, staging, tmp_path, monkeypatch):
    original_issues = Resolution.issues
    store = ModelStore(spark, str(tmp_path))
    monkeypatch.setattr(
        Resolution,
        "issues",
        lambda *args: original_issues(*args).union(original_issues(*args).limit(1)),
    )
    with pytest.raises(ConstraintError, match="unique rejected_record.rule: 3"):
        store.refresh(staging)
    assert store.published().snapshot.version == 0


def test_staged_rows_without_ingestion_run_violate_foreign_key(staging):
    with pytest.raises(ConstraintError) as exc_info:
        enforce(
            check_staging(
                Staging(staging.runs.filter("ingestion_run_id <> 3"), staging.table)
            )
        )
    assert exc_info.value.violations == {
        ("foreign_key", "stg_bx_book.ingestion_run_id"): 6
    }


def test_signatures_are_crc32_over_business_keys(published):
    book_author_keys = zip(
        (KITES, TIDES, TWIN_1, TWIN_2),
        ("una reed", "vic marsh", "wes pike", "xan teal"),
    )
    metrics = dict(rows(compute_model_signatures(published.model)))
    assert metrics["book_author_signature"] == reduce(
        xor, (zlib.crc32("\x1f".join(key).encode()) for key in book_author_keys)
    )
    assert [
        metrics[f"{name}_count"] for name in ("book", "reader", "rating", "book_genre")
    ] == [4, 4, 5, 4]


@pytest.mark.parametrize(
    "table, change, kind, constraint",
    [
        ("reader", {"source_user_id": None}, "not_null", "reader.source_user_id"),
        ("reader", {"source_user_id": "ÁDA"}, "unique", "reader.source_user_id"),
        ("book", {"title": None}, "not_null", "book.title"),
        ("book", {"isbn10": KITES}, "unique", "book.isbn10"),
        ("book", {"published_year": 1400}, "check", "book.published_year"),
        ("rating", {"score": Decimal("0.5")}, "check", "rating.score"),
        ("rating", {"score": Decimal("5.5")}, "check", "rating.score"),
        (
            "rating",
            {"helpful_yes": 2, "helpful_total": 1},
            "check",
            "rating.helpful_yes",
        ),
        ("rating", {"book_id": 1002}, "unique", "rating.pair"),
        ("rating", {"book_id": -1}, "foreign_key", "rating.book_id"),
        ("rating", {"reader_id": -1}, "foreign_key", "rating.reader_id"),
        ("book_author", {"author_id": -1}, "foreign_key", "book_author.author_id"),
        ("book_genre", {"genre_id": -1}, "foreign_key", "book_genre.genre_id"),
    ],
)
def test_invalid_row_violates_only_expected_constraint(
    spark, published, table, change, kind, constraint
):
    ada_reader_id = (
        published.model["reader"].filter("source_user_id = 'ada'").first().reader_id
    )
    valid_rows = {
        "reader": {"reader_id": 1, "source_user_id": "new"},
        "book": {
            "book_id": 1,
            "isbn10": make_isbn(0),
            "title": "New",
            "metadata_source": "ratings",
        },
        "rating": {"book_id": 1004, "reader_id": ada_reader_id, "score": Decimal(3)},
    }
    invalid_row = valid_rows.get(table, {"book_id": 1004}) | change
    invalid_df = spark.createDataFrame(
        create_arrow_table([invalid_row], MODEL_TABLE_SCHEMAS[table])
    )
    invalid_model = {name: published.model[name] for name in MODEL_TABLE_SCHEMAS} | {
        table: published.model[table].union(invalid_df)
    }
    with pytest.raises(ConstraintError) as exc_info:
        enforce(count_violations(invalid_model.get, content_constraints()))
    assert exc_info.value.violations == {(kind, constraint): 1}


@pytest.mark.parametrize("run_ids", [{RATINGS: 2}, {BX_BOOKS: 99}])
def test_refresh_rejects_invalid_run_id_before_writing(
    spark, staging, tmp_path, run_ids
):
    with pytest.raises(RunNotLoadedError):
        ModelStore(spark, str(tmp_path)).refresh(staging, run_ids)
    assert not list(tmp_path.iterdir())


def test_refresh_is_atomic_and_reload_creates_no_duplicates(
    spark, deliveries, tmp_path, monkeypatch
):
    staging_area = StagingArea(spark, str(tmp_path))
    store = ModelStore(spark, str(tmp_path))
    staging_area.load(deliveries)
    first_refresh = store.refresh(staging_area.read())
    staging_area.load({RATINGS: deliveries[RATINGS]})
    staging = staging_area.read()
    assert rows(
        reconcile_ratings_run(
            staging, 4, first_refresh.model["rating"], first_refresh.issues
        )
    ) == [(4, 13, 0, 0, 13)]

    with pytest.raises(InjectedFailureError):
        store.refresh(staging, on_written=fail_after_write("publisher"))
    with monkeypatch.context() as patch, pytest.raises(
        ConstraintError, match="book.language_code"
    ):
        patch.setattr(tables, "stored_language_code", lambda: lit("much too long"))
        store.refresh(staging)
    assert store.published().snapshot.version == 1
    assert rows(store.published().issues) == rows(first_refresh.issues)

    second_refresh = store.refresh(staging)
    assert main(["compare", str(tmp_path), "1", "2"], spark) == 0
    assert rows(second_refresh.model["reader"]) == rows(first_refresh.model["reader"])
    assert rows(second_refresh.issues.groupBy("ingestion_run_id").count()) == [
        (1, 9),
        (2, 4),
        (3, 3),
        (4, 9),
    ]
    audit = second_refresh.ingestion_audit(staging)
    assert rows(audit, "ingestion_run_id", "rows_rejected") == [
        (1, 8),
        (2, 3),
        (3, 2),
        (4, 8),
    ]
    statuses = [
        status
        for _, status in rows(
            store.transformation_runs(), "transformation_run_id", "status"
        )
    ]
    assert statuses == ["succeeded", "failed", "failed", "succeeded"]


@pytest.mark.parametrize(
    "command, arguments, expected",
    [
        ("check", [], "unexplained_rows"),
        ("also-liked", [KITES, "--min-readers", "1"], "Slow Tides"),
        (
            "sql",
            [
                "SELECT max(average_score) - 0.5 FROM v_book_rating_stats WHERE is_valid_isbn10(isbn10)"
            ],
            "4.50",
        ),
    ],
)
def test_cli_read_commands_print_results(
    spark, root, capsys, command, arguments, expected
):
    assert main([command, root, *arguments], spark) == 0
    assert expected in capsys.readouterr().out


def test_cli_reports_missing_prerequisites(spark, deliveries, tmp_path, capsys):
    assert (
        main(["load", str(tmp_path), "--ratings", deliveries[RATINGS].location], spark)
        == 0
    )
    assert main(["refresh", str(tmp_path)], spark) == 1
    assert "No load of amazon_books" in capsys.readouterr().err
    assert main(["check", str(tmp_path)], spark) == 1
    assert "has been published" in capsys.readouterr().err
