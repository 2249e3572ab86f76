"""Test that merges, upserts and streaming jobs are idempotent and restart without double counting."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from bindery.plans.changes import upserts
from bindery.plans.resolve.ratings import deduplicate_ratings
from bindery.schemas import MODEL_TABLE_SCHEMAS, RATING_ID, RATINGS
from bindery.session import session_settings
from bindery.sources.scratch import checkpoint
from bindery.sources.snapshots import MAX_PARTS, DraftSnapshot, open_snapshot
from bindery.sources.tables import read_model, read_staging, create_inline_table
from bindery.streaming import intake, live_stats
from bindery.streaming.sinks import run_available_now
from tests.support import make_isbn, row_traffic, rows


def test_merge_accounts_for_all_rows_and_is_idempotent(spark, messy_export, tmp_path):
    model = read_model(spark, messy_export)
    staged_df = read_staging(spark, messy_export).current_rows(RATINGS)
    first_merge = upserts.merge_ratings(
        upserts.publish_merge_target(open_snapshot(spark, tmp_path), model), staged_df
    )
    quarantined_ids = (
        first_merge.read("quarantine").select("source_record_id").distinct()
    )
    input_ids = (
        model["rating"].select(RATING_ID).union(staged_df.select(RATINGS.id_column))
    )
    assert rows(
        upserts.MERGED_RATINGS.read(first_merge)
        .select(RATING_ID)
        .union(quarantined_ids)
    ) == rows(input_ids)

    second_merge = upserts.merge_ratings(first_merge, staged_df)
    assert rows(upserts.MERGED_RATINGS.read(second_merge)) == rows(
        upserts.MERGED_RATINGS.read(first_merge)
    )


def generate_ratings_df(spark, num_rows=200_000):
    """Generate ``num_rows`` positive ratings across 100 books, each from a distinct reader."""
    return spark.range(num_rows).selectExpr(
        f"id AS {RATING_ID}", "id % 100 AS book_id", "id AS reader_id", "4.0 AS score"
    )


def test_small_merge_has_bounded_io(spark, as_if_large, tmp_path):
    existing_df = generate_ratings_df(spark).withColumns(
        {"isbn10": lit(make_isbn(1)), "user_key": col("reader_id").cast("string")}
    )
    draft = open_snapshot(spark, tmp_path).draft()
    table = upserts.MERGED_RATINGS
    table.upsert(
        draft,
        create_inline_table(spark, [], table.schema).unionByName(
            existing_df, allowMissingColumns=True
        ),
    )
    staged_rows = [
        (-1, 1, make_isbn(1), None, "7", "2.0"),
        (-2, 1, make_isbn(1), None, "new", "2.0"),
    ]
    with row_traffic(spark) as row_counts:
        merged = upserts.merge_ratings(
            draft.publish(),
            create_inline_table(spark, staged_rows, RATINGS.staging_schema),
        )
    assert rows(merged.read("actions"), "user_key", "action") == [
        ("7", "updated"),
        ("new", "inserted"),
    ]
    assert rows(table.read(merged).groupBy("score").count()) == [(2, 2), (4, 199_999)]
    assert (
        row_counts["read"] < 5000
        and row_counts["shuffled"] < 100
        and 0 < row_counts["written"] < 10
    )


def test_add_new_readers_preserves_ids_and_is_idempotent(spark, messy_export):
    readers_df = read_model(spark, messy_export)["reader"]
    staged_df = read_staging(spark, messy_export).current_rows(RATINGS)
    users_df = checkpoint(upserts.get_incoming_users(deduplicate_ratings(staged_df)))
    updated_df = checkpoint(upserts.add_new_readers(readers_df, users_df))
    assert set(rows(readers_df)) < set(rows(updated_df))
    assert len(dict(rows(updated_df))) == updated_df.count()
    assert rows(upserts.add_new_readers(updated_df, users_df)) == rows(updated_df)


def test_update_book_totals_skips_already_applied_run(spark, messy_export, tmp_path):
    staging = read_staging(spark, messy_export)
    for _ in range(2):
        upserts.update_book_totals(open_snapshot(spark, tmp_path), staging, 1)
    assert open_snapshot(spark, tmp_path).version == 1


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that lands rows as a new file, runs a job on pending input and returns the latest snapshot."""
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "tables")

    def append_and_run(job, schema, new_rows):
        if new_rows:
            create_inline_table(spark, new_rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(landing_dir)
        run_available_now(
            job(spark.readStream.schema(schema).parquet(landing_dir), root)
        )
        return open_snapshot(spark, root)

    return append_and_run


def make_rating_row(rating_id, book_id, reader_id, score, year=None):
    return rating_id, book_id, reader_id, Decimal(score), year and date(year, 1, 1)


def test_book_totals_apply_newer_ratings_and_ignore_stale_updates(deliver):
    def run_batch(*ratings):
        return rows(
            live_stats.BOOK_TOTALS.read(
                deliver(
                    live_stats.keep_book_totals, MODEL_TABLE_SCHEMAS["rating"], ratings
                )
            )
        )

    assert run_batch(
        make_rating_row(5, 1, 1, 2), make_rating_row(6, 1, 2, 4, 2020)
    ) == [(1, 2, 60)]
    assert run_batch(make_rating_row(1, 1, 1, 5, 2001)) == [(1, 2, 90)]
    assert run_batch(
        make_rating_row(9, 1, 2, 1, 2019), make_rating_row(8, 1, 1, 1)
    ) == [(1, 2, 90)]


def test_candidate_totals_include_likes_arriving_before_or_after_seed_like(deliver):
    def run_batch(*ratings):
        snapshot = deliver(
            lambda stream, root: live_stats.maintain_candidate_totals(stream, 1, root),
            MODEL_TABLE_SCHEMAS["rating"],
            ratings,
        )
        return rows(live_stats.CANDIDATE_TOTALS.read(snapshot))

    assert run_batch(make_rating_row(1, 2, 7, 4), make_rating_row(2, 1, 8, 5)) == []
    assert run_batch(make_rating_row(3, 1, 7, 5), make_rating_row(4, 2, 8, 5)) == [
        (2, 2, 2, 90)
    ]
    assert run_batch(
        make_rating_row(5, 1, 7, 4),
        make_rating_row(6, 2, 7, 5),
        make_rating_row(7, 3, 7, 3),
    ) == [(2, 2, 3, 140)]


@pytest.mark.parametrize(
    "job",
    [
        live_stats.keep_book_totals,
        lambda stream, root: live_stats.maintain_candidate_totals(stream, 1, root),
    ],
)
def test_small_batch_has_bounded_io_with_large_history(spark, deliver, tmp_path, job):
    generate_ratings_df(spark).write.parquet(str(tmp_path / "landing"))
    deliver(job, MODEL_TABLE_SCHEMAS["rating"], [])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ), row_traffic(spark) as row_counts:
        deliver(
            job,
            MODEL_TABLE_SCHEMAS["rating"],
            [make_rating_row(-1, 1, 7, 5, 2020), make_rating_row(-2, 8, 8, 5, 2020)],
        )
    # The totals table (100 books) is too small to benefit from a key lookup, so it is shuffled in full.
    assert (
        row_counts["read"] < 5000
        and row_counts["shuffled"] < 200
        and 0 < row_counts["written"] < 10
    )


def test_log_compaction_preserves_like_counts(deliver):
    def job(stream, root):
        return live_stats.maintain_candidate_totals(stream, 1, root)

    for rating_id in range(MAX_PARTS):
        deliver(
            job, MODEL_TABLE_SCHEMAS["rating"], [make_rating_row(rating_id, 2, 7, 4)]
        )
    snapshot = deliver(
        job,
        MODEL_TABLE_SCHEMAS["rating"],
        [make_rating_row(98, 2, 7, 4), make_rating_row(99, 1, 7, 5)],
    )
    assert len(snapshot.paths("like")) == 2
    assert rows(live_stats.CANDIDATE_TOTALS.read(snapshot)) == [
        (2, 1, MAX_PARTS + 1, 40 * (MAX_PARTS + 1))
    ]


@pytest.mark.parametrize("published_first", [False, True])
def test_batch_is_applied_exactly_once_after_publish_crash(
    deliver, monkeypatch, tmp_path, published_first
):
    def run_batch(*rating_ids):
        staged_rows = [
            (rating_id, 1, make_isbn(1), "Title", "ada", "4.0")
            for rating_id in rating_ids
        ]
        snapshot = deliver(
            lambda stream, root: intake.upsert_latest_ratings(stream, [1], root),
            RATINGS.staging_schema,
            staged_rows,
        )
        return rows(
            intake.LATEST_RATINGS.read(snapshot), "staging_rating_id", "versions"
        )

    original_publish = DraftSnapshot.publish

    def simulate_publish_crash(draft, **properties):
        if published_first:
            original_publish(draft, **properties)
        raise OSError("crash made up for the test")

    assert run_batch(1) == [(1, 1)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DraftSnapshot, "publish", simulate_publish_crash)
        run_batch(2)
    assert run_batch(3) == [(3, 3)]
    assert list(tmp_path.rglob("*.changelog")), "the state should be in RocksDB"
