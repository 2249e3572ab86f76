"""Serving views and the small derived DataFrames shared by most analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, sort_array

from bindery.functions.scores import is_positive, mean_score, score_aggregates
from bindery.operators.joins import lookup_join
from bindery.sources.tables import Model


def get_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``book_id`` and ``reader_id`` that have a positive rating."""
    return ratings.filter(is_positive()).select("book_id", "reader_id").distinct()


def get_book_genres(model: Model) -> DataFrame:
    """Return the distinct pairs of ``book_id`` and ``canonical_genre``."""
    return _join_canonical_genres(model["book_genre"], model["genre"]).distinct()


def build_genre_lists(genre_links: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate the canonical genres of each book in ``genre_links`` into a sorted, comma-separated string."""
    genre_list = array_join(sort_array(collect_set("canonical_genre")), ", ")
    return (
        _join_canonical_genres(genre_links, genres)
        .groupBy("book_id")
        .agg(genre_list.alias("canonical_genres"))
    )


def book_genre_view(model: Model) -> DataFrame:
    """Return one row per book and canonical genre, excluding books without a genre."""
    return (
        get_book_genres(model)
        .join(model["book"], "book_id")
        .select("book_id", "canonical_genre", "isbn10", "title")
    )


def rating_stats_view(model: Model) -> DataFrame:
    """Return every book with its rating count and mean score. Ratings are aggregated before the join."""
    totals = model["rating"].groupBy("book_id").agg(*score_aggregates())
    books = model["book"].join(totals, "book_id", "left").fillna(0, ["rating_count"])
    return books.select(
        "book_id",
        "isbn10",
        "title",
        "rating_count",
        mean_score().alias("average_score"),
    )


VIEWS = {
    "v_book_genre_canonical": book_genre_view,
    "v_book_rating_stats": rating_stats_view,
}


def register_views(model: Model, names: Iterable[str]) -> None:
    """Register the named serving views and model tables as temporary views for ``spark.sql``."""
    for name in names:
        (VIEWS[name](model) if name in VIEWS else model[name]).createOrReplaceTempView(
            name
        )


def _join_canonical_genres(genre_links: DataFrame, genres: DataFrame) -> DataFrame:
    genre_lookup = genres.select("genre_id", "canonical_genre")
    return lookup_join(
        genre_links, genre_lookup, "genre_id", spread_by="book_id"
    ).select("book_id", "canonical_genre")
