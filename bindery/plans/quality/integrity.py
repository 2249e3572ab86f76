"""Model integrity constraints, used for pre-publish validation, quality reports and row-level checks on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, lit, when

from bindery.functions.isbn import is_valid_isbn10
from bindery.functions.text import is_blank, concat_or_null, match_key
from bindery.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    Unique,
    count_violations,
    max_length,
    not_null,
    one_of,
    primary_key,
)
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.plans.resolve.ratings import newest_first
from bindery.plans.validate.reasons import DUPLICATE_RATING
from bindery.schemas import (
    MAX_CANONICAL_GENRE_LENGTH,
    MAX_GENRE_LENGTH,
    MAX_LANGUAGE_LENGTH,
    MAX_NAME_LENGTH,
    MAX_SCORE,
    MAX_TITLE_LENGTH,
    MAX_USER_ID_LENGTH,
    MAX_VOTES,
    MAX_YEAR,
    METADATA_SOURCES,
    MIN_SCORE,
    MIN_YEAR,
    RATING_ID,
    RATINGS,
)
from bindery.sources.scratch import checkpoint
from bindery.sources.snapshots import DraftSnapshot
from bindery.sources.tables import Model

# Entity tables have their own ``<table>_id`` column; link tables reference two parent entity tables.
ENTITY_TABLES = ("publisher", "author", "genre", "reader", "book")
LINK_TABLE_PARENTS = {
    "rating": ("book", "reader"),
    "book_author": ("book", "author"),
    "book_genre": ("book", "genre"),
}

_SCORE_IN_RANGE = f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}"
_VOTES_CONSISTENT = "helpful_yes <= helpful_total"


def content_constraints() -> list[Constraint]:
    """Return the constraints on business values and relationships that any copy of the serving tables must satisfy."""
    return [
        *not_null("book", "title"),
        *not_null("reader", "source_user_id"),
        Unique("book.isbn10", "book", ["isbn10"]),
        _unique_name_constraint("reader", "source_user_id"),
        _unique_name_constraint("author", "author_key"),
        _unique_name_constraint("genre", "genre_name"),
        *(
            Unique(f"{table}.pair", table, [f"{parent}_id" for parent in parents])
            for table, parents in LINK_TABLE_PARENTS.items()
        ),
        Check("book.isbn10", "book", "length(isbn10) = 10"),
        max_length("book", "title", MAX_TITLE_LENGTH),
        max_length("reader", "source_user_id", MAX_USER_ID_LENGTH),
        Check(
            "book.published_year",
            "book",
            f"published_year BETWEEN {MIN_YEAR} AND {MAX_YEAR}",
        ),
        one_of("book", "metadata_source", METADATA_SOURCES),
        Check("rating.score", "rating", _SCORE_IN_RANGE),
        Check("rating.helpful_yes", "rating", _VOTES_CONSISTENT),
        *_foreign_keys("{table}.{parent}_id"),
    ]


def structure_constraints() -> list[Constraint]:
    """Return the remaining constraints: primary keys, nullability, size limits, publishers and staging lineage."""
    return [
        *(
            constraint
            for table in ENTITY_TABLES
            for constraint in primary_key(table, f"{table}_id")
        ),
        *primary_key("rating", RATING_ID),
        *not_null("publisher", "publisher_name", "publisher_key"),
        *not_null("author", "author_name", "author_key"),
        *not_null("genre", "genre_name", "canonical_genre"),
        *not_null("book", "isbn10", "metadata_source"),
        *not_null("rating", "book_id", "reader_id", "score"),
        *not_null("book_author", "book_id", "author_id"),
        *not_null("book_genre", "book_id", "genre_id"),
        _unique_name_constraint("publisher", "publisher_key"),
        max_length("publisher", "publisher_name", MAX_NAME_LENGTH),
        max_length("author", "author_name", MAX_NAME_LENGTH),
        max_length("genre", "genre_name", MAX_GENRE_LENGTH),
        max_length("genre", "canonical_genre", MAX_CANONICAL_GENRE_LENGTH),
        max_length("book", "language_code", MAX_LANGUAGE_LENGTH),
        Check(
            "rating.helpful_yes_range",
            "rating",
            f"helpful_yes BETWEEN 0 AND {MAX_VOTES}",
        ),
        Check(
            "rating.helpful_total_range",
            "rating",
            f"helpful_total BETWEEN 0 AND {MAX_VOTES}",
        ),
        ForeignKey("book.publisher_id", "book", "publisher_id", "publisher"),
        ForeignKey(
            f"rating.{RATING_ID}",
            "rating",
            RATING_ID,
            RATINGS.staging_table,
            RATINGS.id_column,
        ),
    ]


def check_before_publishing(model: Model, staged_ratings: DataFrame) -> DataFrame:
    """Count the violations of every constraint in a newly built model."""

    def get_table(name: str) -> DataFrame:
        return staged_ratings if name == RATINGS.staging_table else model[name]

    return count_violations(get_table, content_constraints() + structure_constraints())


def count_orphans(model: Model) -> DataFrame:
    """Count the rows with a missing parent for each foreign key of the link tables."""
    return _count_violations_by_check(model, _foreign_keys("{table}_without_{parent}"))


def count_domain_violations(model: Model) -> DataFrame:
    """Count books and ratings with invalid values, and duplicate (book, reader) pairs."""
    return _count_violations_by_check(
        model,
        [
            Check("invalid_isbn10", "book", is_valid_isbn10("isbn10")),
            Check(
                "missing_or_long_title",
                "book",
                ~is_blank("title") & (length("title") <= MAX_TITLE_LENGTH),
            ),
            Check("invalid_rating_score", "rating", _SCORE_IN_RANGE),
            Check("invalid_helpfulness", "rating", _VOTES_CONSISTENT),
            Unique(DUPLICATE_RATING.code, "rating", ["book_id", "reader_id"]),
        ],
    )


def write_validated_ratings(
    ratings: DataFrame, model: Model, draft: DraftSnapshot
) -> None:
    """Write the ratings that satisfy the constraints to ``rating`` and the rest to ``refused_rating``.

    Each rejected row lists all its ``reasons``. Valid rows are deduplicated by book and reader, keeping the latest.
    """
    flagged = ratings
    for parent in LINK_TABLE_PARENTS["rating"]:
        # Join back only the missing ids; there are few of them, which avoids shuffling the wide rows.
        join_key = f"{parent}_id"
        missing_ids = checkpoint(
            ratings.select(join_key)
            .distinct()
            .join(model[parent], join_key, "left_anti")
        )
        missing_flags = missing_ids.withColumn(f"missing_{parent}", lit(True))
        flagged = lookup_join(
            flagged,
            missing_flags,
            join_key,
            spread_by=RATING_ID,
            how="left",
            like=ratings,
        )
    rejection_rules = {
        "missing_book": col("missing_book"),
        "missing_reader": col("missing_reader"),
        "invalid_rating_score": ~expr(_SCORE_IN_RANGE),
        "invalid_helpfulness": ~expr(_VOTES_CONSISTENT),
    }
    reasons = concat_or_null(
        ",", *(when(is_violated, code) for code, is_violated in rejection_rules.items())
    )
    flagged = flagged.select(*ratings.columns, reasons.alias("reasons"))

    valid_ratings = flagged.filter(col("reasons").isNull()).drop("reasons")
    written_ratings = draft.write(
        "rating",
        first_per_group(
            valid_ratings, ["book_id", "reader_id"], newest_first(RATING_ID)
        ),
    )
    rejected_ratings = flagged.join(
        written_ratings.select(RATING_ID), RATING_ID, "left_anti"
    )
    draft.write(
        "refused_rating", rejected_ratings.fillna(DUPLICATE_RATING.code, ["reasons"])
    )


def _count_violations_by_check(model: Model, checks: list[Constraint]) -> DataFrame:
    return count_violations(model.table, checks).select(
        col("constraint_name").alias("check_name"), "violation_count"
    )


def _foreign_keys(name_template: str) -> list[Constraint]:
    return [
        ForeignKey(
            name_template.format(table=table, parent=parent),
            table,
            f"{parent}_id",
            parent,
        )
        for table, parents in LINK_TABLE_PARENTS.items()
        for parent in parents
    ]


def _unique_name_constraint(table: str, column: str) -> Unique:
    return Unique(f"{table}.{column}", table, [match_key(column).alias(column)])
