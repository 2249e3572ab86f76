"""Queries that replay exported tables through the streaming jobs, with one stop and restart.

Each query stores its tables and checkpoints under ``target``, which must be a new location and defaults to a
scratch folder. The result is read from those tables after the last micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from bindery.functions.parsing import parse_date
from bindery.functions.scores import mean_score
from bindery.operators.rules import passes_rules
from bindery.plans.serving.also_liked import (
    MINIMUM_SHARED_READERS,
    find_most_rated_book_id,
)
from bindery.plans.serving.views import get_book_genres
from bindery.plans.validate.feed_rules import rating_rules
from bindery.schemas import RATING_ID, RATINGS
from bindery.session import choose_partition_count, session_settings
from bindery.sources.scratch import new_scratch_folder, write_table
from bindery.sources.snapshots import open_snapshot
from bindery.sources.tables import read_feed_records, read_model, read_staging
from bindery.streaming import intake, live_stats
from bindery.streaming.replay import replay_delivery, replay_table


def stream_feed_files(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Stage ratings files as they arrive, then count each file's staged, accepted and rejected records."""
    root = target or new_scratch_folder(spark, "stream")
    records_df = read_feed_records(spark, sf_dir).filter(
        col("source_name") == RATINGS.source_name
    )
    replay_delivery(
        records_df,
        lambda landing_dir, files_per_batch: intake.stage_files(
            spark, RATINGS, landing_dir, root, files_per_batch
        ),
    )

    staged_df = open_snapshot(spark, root).read(
        RATINGS.staging_table, f"source_file string, {RATINGS.raw_schema}"
    )
    is_accepted = col("accepted")
    return (
        staged_df.withColumn("accepted", passes_rules(rating_rules()))
        .groupBy("source_file")
        .agg(
            count("*").alias("staged_rows"),
            count_if(is_accepted).alias("accepted_rows"),
            count_if(~is_accepted).alias("rejected_rows"),
            F.max(when(is_accepted, parse_date("review_time_raw"))).alias(
                "last_review"
            ),
        )
    )


def stream_rating_quarantine(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the staged ratings as a stream, then count accepted rows and issues per run."""
    root = target or new_scratch_folder(spark, "stream")
    staged_df = read_staging(spark, sf_dir).table(RATINGS)
    replay_table(
        staged_df,
        RATINGS.id_column,
        lambda stream_df: intake.validate_ratings(stream_df, root),
    )

    accepted_df = spark.read.schema("ingestion_run_id bigint").parquet(
        f"{root}/{intake.ACCEPTED_TABLE}"
    )
    quarantine_path = f"{root}/{intake.QUARANTINE_TABLE}"
    issues_df = spark.read.schema(
        "ingestion_run_id bigint, reason_code string"
    ).parquet(quarantine_path)
    outcomes_df = accepted_df.withColumn("outcome", lit("accepted")).union(issues_df)
    return outcomes_df.groupBy("ingestion_run_id", "outcome").agg(
        count("*").alias("record_count")
    )


def stream_latest_ratings(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Return each user's latest rating per book across all loaded runs, with its version count."""
    root = target or new_scratch_folder(spark, "stream")
    staging = read_staging(spark, sf_dir)
    # The run IDs are few enough to collect, and filtering on them avoids the skew a large run would cause in a join.
    run_ids = [run.ingestion_run_id for run in staging.loaded_runs(RATINGS).collect()]
    staged_df = staging.table(RATINGS)
    # Each shuffle partition has its own state store instance, so avoid hundreds of partitions for a small table.
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(choose_partition_count(staged_df))}
    ):
        replay_table(
            staged_df,
            RATINGS.id_column,
            lambda stream_df: [intake.upsert_latest_ratings(stream_df, run_ids, root)],
        )
    return intake.LATEST_RATINGS.read(open_snapshot(spark, root)).drop("user_key")


def stream_book_rating_stats(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute the rating count and mean score per book, using only each reader's latest rating."""
    root = target or new_scratch_folder(spark, "stream")
    model = read_model(spark, sf_dir)
    replay_table(
        model["rating"],
        RATING_ID,
        lambda stream_df: [live_stats.keep_book_totals(stream_df, root)],
    )
    totals_df = live_stats.BOOK_TOTALS.read(open_snapshot(spark, root))
    books_df = totals_df.join(model["book"], "book_id")
    return books_df.select(
        "book_id", "isbn10", "rating_count", mean_score().alias("average_score")
    )


def stream_monthly_genre_ratings(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute rating statistics per canonical genre and review month."""
    root = target or new_scratch_folder(spark, "stream")
    model = read_model(spark, sf_dir)
    genres_df = write_table(get_book_genres(model), "book_genres")
    replay_table(
        model["rating"],
        RATING_ID,
        lambda stream_df: [
            live_stats.maintain_month_totals(stream_df, genres_df, root)
        ],
    )
    return live_stats.MONTH_TOTALS.read(open_snapshot(spark, root)).select(
        "canonical_genre",
        "review_month",
        "rating_count",
        "positive_count",
        mean_score().alias("average_score"),
    )


def stream_seed_cooccurrence(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally compute also-liked counts for the most rated book, keeping books with enough shared readers."""
    root = target or new_scratch_folder(spark, "stream")
    model = read_model(spark, sf_dir)
    seed_book_id = find_most_rated_book_id(model)
    replay_table(
        model["rating"],
        RATING_ID,
        lambda stream_df: [
            live_stats.maintain_candidate_totals(stream_df, seed_book_id, root)
        ],
    )
    return (
        live_stats.CANDIDATE_TOTALS.read(open_snapshot(spark, root))
        .filter(col("shared_positive_readers") >= MINIMUM_SHARED_READERS)
        .join(model["book"], "book_id", "left_semi")
        .select(
            "book_id",
            "shared_positive_readers",
            mean_score().alias("average_candidate_score"),
        )
    )
