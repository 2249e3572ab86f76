"""Deduplicate ratings by book and user, and select each book's most frequent title."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lower,
    min_by,
    trim,
    when,
)

from bindery.functions.isbn import normalize_identifier
from bindery.functions.text import collation_sort_key, match_key
from bindery.operators.ranking import first_per_group, rank_in_groups
from bindery.operators.rules import Rules, find_issues, passes_rules
from bindery.plans.validate.feed_rules import rating_fields, rating_rules, parse_ratings
from bindery.plans.validate.reasons import DUPLICATE_RATING
from bindery.sources.scratch import write_table

RATING_KEY = ["isbn10", "user_key"]


def newest_first(id_column: str = "staging_rating_id") -> list[Column]:
    """Return the sort order: review time descending (nulls last), then staging ID descending."""
    return [desc_nulls_last("review_time"), desc(id_column)]


def with_user_key(df: DataFrame) -> DataFrame:
    """Add ``user_key``, the normalized form of ``source_user_id`` used for matching."""
    return df.withColumn("user_key", match_key("source_user_id"))


def deduplicate_ratings(staged: DataFrame) -> DataFrame:
    """Return the latest rating per book and user, validating first so invalid rows never supersede valid ones."""
    return first_per_group(
        with_user_key(parse_ratings(staged)), RATING_KEY, newest_first()
    )


def get_superseded_ratings(staged: DataFrame) -> DataFrame:
    """Return valid ratings dropped as duplicates, with their rank per book and user and the retained row's ID."""
    versions = with_user_key(parse_ratings(staged)).select(
        *RATING_KEY, "review_time", "staging_rating_id"
    )
    ranked = _rank_versions(versions, staged)
    return ranked.filter(col("rank") > 1).select(
        "staging_rating_id",
        col("rank").alias("duplicate_rank"),
        col("first_id").alias("kept_record_id"),
    )


@dataclass(frozen=True)
class ValidatedRatings:
    """A run's ratings, validated, ranked and materialized once to provide both deduplicated rows and issues."""

    rows: DataFrame

    @classmethod
    def of(cls, staged: DataFrame) -> ValidatedRatings:
        violation_flags = [
            condition.alias(reason.code) for reason, condition in rating_rules().items()
        ]
        typed = staged.select(
            "staging_rating_id", "ingestion_run_id", *rating_fields(), *violation_flags
        )
        is_accepted = col("accepted")
        # Give each rejected row a unique key so it cannot supersede a valid row or create a hot key.
        dedup_keys = {
            "isbn10": when(is_accepted, col("isbn10")),
            "user_key": when(is_accepted, match_key("source_user_id")).otherwise(
                F.hex("staging_rating_id")
            ),
        }
        validated = typed.withColumn(
            "accepted", passes_rules(_precomputed_rules())
        ).withColumns(dedup_keys)
        return cls(
            write_table(
                _rank_versions(validated, staged).drop("first_id"), "judged_ratings"
            )
        )

    def survivors(self) -> DataFrame:
        """Return the latest valid rating per book and user, equivalent to ``deduplicate_ratings``."""
        validation_columns = [
            "accepted",
            "rank",
            *(reason.code for reason in rating_rules()),
        ]
        return self.rows.filter("accepted AND rank = 1").drop(*validation_columns)

    def issues(self) -> DataFrame:
        """Return an issue for each row-level rule violation and each valid rating dropped as a duplicate."""
        return find_issues(
            self.rows,
            {**_precomputed_rules(), DUPLICATE_RATING: col("rank") > 1},
            "staging_rating_id",
        )


def select_most_frequent_titles(latest_ratings: DataFrame) -> DataFrame:
    """Return each rated ISBN's most frequent ``title`` (null if no rating has one) and its count as ``votes``.

    Variants that differ in case or accents are counted together, and the one staged first is kept. Ties
    between titles are broken by collation order.
    """
    variant_counts = latest_ratings.groupBy("isbn10", "title").agg(
        count("title").alias("votes"), F.min("staging_rating_id").alias("first_seen")
    )
    title_counts = variant_counts.groupBy(
        "isbn10", match_key("title").alias("title_match")
    ).agg(min_by("title", "first_seen").alias("title"), F.sum("votes").alias("votes"))
    order = [desc("votes"), collation_sort_key("title"), "title_match"]
    return first_per_group(title_counts, ["isbn10"], order).select(
        "isbn10", "title", "votes"
    )


def _precomputed_rules() -> Rules:
    return {reason: col(reason.code) for reason in rating_rules()}


def _rank_versions(versions: DataFrame, staged: DataFrame) -> DataFrame:
    """Rank rating versions per book and user. Hot keys are detected on the raw keys to avoid evaluating the rules."""
    raw_keys = staged.select(
        normalize_identifier("identifier_raw"), lower(trim("user_id_raw"))
    ).toDF(*RATING_KEY)
    plausible_keys = raw_keys.filter("length(isbn10) = 10 AND user_key <> ''")
    return rank_in_groups(
        versions, RATING_KEY, newest_first(), "staging_rating_id", like=plausible_keys
    )
