"""Summaries of the model by book, genre, author, publisher and reader. Stored ratings are counted as is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from bindery.functions.scores import (
    is_positive,
    mean_score,
    score_aggregates,
    sum_columns,
)
from bindery.functions.text import is_blank
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group, top_per_group
from bindery.plans.serving.views import (
    get_book_genres,
    build_genre_lists,
    get_likes,
    rating_stats_view,
)
from bindery.schemas import MAX_YEAR, MIN_YEAR, RATING_ID
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import Model


def denormalize_books(model: Model) -> DataFrame:
    """Return one row per book with its authors, genres and rating statistics, each aggregated before the join."""
    author_names = model["author"].select("author_id", "author_name")
    author_lists = (
        lookup_join(
            model["book_author"].distinct(),
            author_names,
            "author_id",
            spread_by="book_id",
        )
        .groupBy("book_id")
        .agg(array_join(sort_array(collect_list("author_name")), ", ").alias("authors"))
    )
    totals = (
        model["rating"]
        .groupBy("book_id")
        .agg(*score_aggregates(), count_if(is_positive()).alias("positive_count"))
    )
    books = model["book"]
    for aggregate in (
        author_lists,
        build_genre_lists(model["book_genre"], model["genre"]),
        totals,
    ):
        books = books.join(aggregate, "book_id", "left")
    return books.fillna(0, ["rating_count", "positive_count"]).select(
        "book_id",
        "isbn10",
        "title",
        "published_year",
        "authors",
        "canonical_genres",
        "rating_count",
        "positive_count",
        mean_score().alias("average_score"),
    )


def get_top_books_by_genre(
    model: Model, minimum_ratings: int = 5, limit: int = 10
) -> DataFrame:
    """Return the highest-rated books per canonical genre, among those with enough ratings for a meaningful mean."""
    book_stats = rating_stats_view(model).filter(col("rating_count") >= minimum_ratings)
    order = [desc("average_score"), desc("rating_count"), "isbn10", "book_id"]
    top_books = top_per_group(
        book_stats.join(get_book_genres(model), "book_id"),
        ["canonical_genre"],
        order,
        limit,
    )
    return top_books.select(
        "canonical_genre",
        "place",
        "book_id",
        "isbn10",
        "title",
        "rating_count",
        "average_score",
    )


def get_top_reviews(ratings: DataFrame, limit: int = 3) -> DataFrame:
    """Return each book's reviews with the most helpful votes, breaking ties by fewest total votes."""
    helpful_reviews = ratings.filter(
        ~is_blank("review_summary")
        & col("helpful_yes").between(1, col("helpful_total"))
    )
    top_reviews = top_per_group(
        helpful_reviews,
        ["book_id"],
        [desc("helpful_yes"), "helpful_total", desc(RATING_ID)],
        limit,
    )
    return top_reviews.select(
        "book_id",
        "place",
        RATING_ID,
        "score",
        "review_summary",
        "helpful_yes",
        "helpful_total",
    )


def summarize_authors(model: Model) -> DataFrame:
    """Return each author's book, rating and distinct reader counts and mean score.

    A co-authored book counts towards each of its authors.
    """
    books = model["book"].select("book_id")
    book_authors = checkpoint(
        lookup_join(
            model["book_author"].distinct(), books, "book_id", spread_by="author_id"
        )
    )
    ratings = lookup_join(model["rating"], book_authors, "book_id", spread_by=RATING_ID)
    return (
        model["author"]
        .join(
            book_authors.groupBy("author_id").agg(count("*").alias("book_count")),
            "author_id",
            "left",
        )
        .join(_aggregate_rating_stats(ratings, "author_id"), "author_id", "left")
        .select("author_id", "author_name", *_rating_stats_columns())
    )


def roll_up_publishers(model: Model) -> DataFrame:
    """Roll up book, rating and distinct reader counts by publisher and decade, by publisher, and overall."""
    year = col("published_year")
    books = model["book"].select(
        "book_id",
        "publisher_id",
        when(year.between(MIN_YEAR, MAX_YEAR), year - year % 10).alias("decade"),
    )
    ratings = lookup_join(model["rating"], books, "book_id", spread_by=RATING_ID)

    def build_grouping_key(grain: str, publisher_id: Column, decade: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            publisher_id.alias("publisher_id"),
            decade.alias("decade"),
        )

    # Struct field comparison is null-safe, so books without a publisher or decade also form groups.
    grouping_keys = explode(
        array(
            build_grouping_key("publisher_decade", col("publisher_id"), col("decade")),
            build_grouping_key("publisher", col("publisher_id"), lit(None)),
            build_grouping_key("total", lit(None), lit(None)),
        )
    )
    book_counts = (
        books.withColumn("level", grouping_keys)
        .groupBy("level")
        .agg(count("*").alias("book_count"))
    )
    rating_stats = _aggregate_rating_stats(
        ratings.withColumn("level", grouping_keys), "level"
    )
    return book_counts.join(rating_stats, "level", "left").select(
        "level.*", *_rating_stats_columns()
    )


def profile_readers(model: Model) -> DataFrame:
    """Return each reader's activity, mean score and the canonical genre in which they liked the most books."""
    activity = (
        model["rating"]
        .groupBy("reader_id")
        .agg(
            *score_aggregates(),
            F.min("review_time").alias("first_review"),
            F.max("review_time").alias("last_review"),
        )
    )
    favourite_genres = first_per_group(
        genre_likes(model), ["reader_id"], [desc("liked_books"), "canonical_genre"]
    )
    readers = (
        model["reader"]
        .join(activity, "reader_id", "left")
        .join(favourite_genres, "reader_id", "left")
    )
    return readers.fillna(0, ["rating_count"]).select(
        "reader_id",
        "rating_count",
        mean_score().alias("average_score"),
        "first_review",
        "last_review",
        col("canonical_genre").alias("favourite_genre"),
    )


def genre_likes(model: Model) -> DataFrame:
    """Count ``liked_books`` per reader and canonical genre."""
    ratings = model["rating"]
    likes = lookup_join(
        get_likes(ratings),
        get_book_genres(model),
        "book_id",
        spread_by="reader_id",
        like=ratings,
    )
    return likes.groupBy("reader_id", "canonical_genre").agg(
        count("*").alias("liked_books")
    )


def _aggregate_rating_stats(ratings: DataFrame, group_key: str) -> DataFrame:
    """Compute score totals and exact distinct reader counts.

    Pre-aggregating by reader distributes a skewed group across all tasks.
    """
    per_reader = ratings.groupBy(group_key, "reader_id").agg(*score_aggregates())
    return per_reader.groupBy(group_key).agg(
        count("*").alias("reader_count"), *sum_columns("rating_count", "score_tenths")
    )


def _rating_stats_columns() -> list[Column]:
    counts = [
        coalesce(name, lit(0)).alias(name)
        for name in ("book_count", "rating_count", "reader_count")
    ]
    return [*counts, mean_score().alias("average_score")]
