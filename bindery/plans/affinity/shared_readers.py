"""Also-liked lists, recommendations, audience similarity and book bundles. All are exact, with no reader sampling."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    sort_array,
    when,
)

from bindery.functions.scores import is_positive, mean_score, score_aggregates
from bindery.operators.joins import HotKeys, lookup_join
from bindery.operators.offers import (
    attach_candidates,
    select_top_candidates,
    make_candidate,
    make_exclusion,
)
from bindery.operators.overlaps import (
    find_top_overlaps,
    find_frequent_itemsets,
    find_overlapping_pairs,
)
from bindery.plans.serving.also_liked import (
    DEFAULT_RECOMMENDATION_LIMIT,
    MINIMUM_SHARED_READERS,
)
from bindery.plans.serving.views import get_book_genres
from bindery.schemas import RATING_ID
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import Model


def build_also_liked_lists(
    model: Model,
    min_shared_readers: int = MINIMUM_SHARED_READERS,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Build the also-liked list for every book, matching the output of ``also_liked`` for each seed."""
    books = model["book"].select("book_id", "isbn10")
    positive = lookup_join(
        model["rating"].filter(is_positive()),
        books.select("book_id"),
        "book_id",
        RATING_ID,
    )
    links = positive.groupBy(
        col("book_id").alias("item"), col("reader_id").alias("member")
    ).agg(*score_aggregates())
    totals = ["rating_count", "score_tenths"]
    labels = books.withColumnRenamed("book_id", "item")
    tie_breakers = [mean_score().desc(), "isbn10"]
    top_overlaps = find_top_overlaps(
        checkpoint(links), min_shared_readers, limit, tie_breakers, totals, labels
    )
    return top_overlaps.select(
        "item", "place", "other", "isbn10", "shared", mean_score()
    ).toDF(
        "seed_book_id",
        "place",
        "book_id",
        "isbn10",
        "shared_positive_readers",
        "average_candidate_score",
    )


def recommend_from_lists(
    ratings: DataFrame, also_liked: DataFrame, limit: int = DEFAULT_RECOMMENDATION_LIMIT
) -> DataFrame:
    """Return each reader's top unrated books, scored from the also-liked lists of the books they liked."""
    history = checkpoint(build_reading_history(ratings))
    candidate_list = collect_list(
        make_candidate("book_id", "shared_positive_readers")
    ).alias("offers")
    candidates = generate_candidates_from_history(
        history,
        also_liked.groupBy(col("seed_book_id").alias("book_id")).agg(candidate_list),
    )
    top_candidates = select_top_candidates(
        candidates, HotKeys.find(history, "reader_id"), limit
    )
    return top_candidates.selectExpr(
        "reader_id",
        "place",
        "candidate AS book_id",
        "weight AS strength",
        "offers AS supporting_books",
    )


def build_reading_history(ratings: DataFrame) -> DataFrame:
    """Return one row per reader and rated book, with a ``liked`` flag."""
    return ratings.groupBy("reader_id", "book_id").agg(
        bool_or(is_positive()).alias("liked")
    )


def generate_candidates_from_history(
    history: DataFrame, candidate_lists: DataFrame
) -> DataFrame:
    """Emit an exclusion for each book a reader rated, plus its short candidate list (``offers``) if they liked it."""
    joined = attach_candidates(
        history, candidate_lists, "book_id", spread_by="reader_id", how="left"
    )
    candidates = coalesce(when(col("liked"), col("offers")), array())
    return joined.select(
        "reader_id",
        concat(candidates, array(make_exclusion("book_id"))).alias("offers"),
    )


def find_also_liked_authors(
    model: Model,
    min_shared_readers: int = MINIMUM_SHARED_READERS,
    limit: int = DEFAULT_RECOMMENDATION_LIMIT,
) -> DataFrame:
    """Return the top other authors for each author, ranked by the number of readers who like both."""
    authors = model["author"]
    book_authors = lookup_join(
        model["book_author"],
        authors.select("author_id"),
        "author_id",
        spread_by="book_id",
    ).distinct()
    positive = lookup_join(
        model["rating"].filter(is_positive()),
        checkpoint(book_authors),
        "book_id",
        RATING_ID,
    )
    top_overlaps = find_top_overlaps(
        _build_item_reader_links(positive, "author_id"), min_shared_readers, limit
    )
    top_overlaps = checkpoint(top_overlaps.select("item", "place", "other", "shared"))
    top_overlaps = top_overlaps.toDF(
        "author_id", "place", "other_author_id", "shared_readers"
    )
    author_names = authors.select("author_id", "author_name").toDF(
        "other_author_id", "other_author_name"
    )
    return lookup_join(
        top_overlaps, author_names, "other_author_id", spread_by="author_id"
    ).select(
        "author_id", "place", "other_author_id", "other_author_name", "shared_readers"
    )


def find_similar_audiences(
    ratings: DataFrame, min_readers: int = 5, min_similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return book pairs whose sets of positive raters have a Jaccard similarity of at least ``min_similarity``."""
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator

    def required_overlap(size: Column) -> Column:
        """Return the overlap needed in the best case: the other audience is a subset, or the smallest allowed."""
        return ceil(
            greatest(
                size * numerator / denominator,
                (size + min_readers) * numerator / (denominator + numerator),
            )
        )

    pairs = find_overlapping_pairs(
        _build_item_reader_links(ratings.filter(is_positive()), "book_id"),
        min_readers,
        required_overlap,
    )
    overlap = col("shared")
    union_size = col("size") + col("other_size") - overlap
    similar = pairs.filter(
        (col("item") < col("other")) & (overlap * denominator >= union_size * numerator)
    )
    scored = similar.select("item", "other", overlap, overlap / union_size)
    return scored.toDF("book_a", "book_b", "shared_readers", "similarity")


def find_book_bundles(
    ratings: DataFrame,
    min_readers: int = 10,
    min_support_ratio: Fraction = Fraction(1, 5000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of liked books with enough support, both as a count and as a share of readers who like any book."""
    links = _build_item_reader_links(ratings.filter(is_positive()), "book_id")
    min_support = max(
        min_readers,
        math.ceil(links.select("member").distinct().count() * min_support_ratio),
    )
    return find_frequent_itemsets(links, min_support, max_size).select(
        *(get("items", index).alias(f"book_{index + 1}") for index in range(max_size)),
        F.size("items").alias("set_size"),
        col("shared").alias("shared_readers"),
    )


def compute_genre_overlaps(model: Model) -> DataFrame:
    """Compute shared reader counts and lift for each pair of canonical genres.

    There are only a few canonical genres, so readers are pre-aggregated by genre set, and only the distinct
    sets are exploded into pairs.
    """
    positive = lookup_join(
        model["rating"].filter(is_positive()),
        get_book_genres(model),
        "book_id",
        RATING_ID,
    )
    genre_sets = positive.groupBy("reader_id").agg(
        sort_array(collect_set("canonical_genre")).alias("genres")
    )
    genre_sets = checkpoint(genre_sets.groupBy("genres").count())
    total_readers = genre_sets.agg(F.sum("count")).first()[0]

    by_genre = genre_sets.withColumn("genre_a", explode("genres"))
    reader_counts = by_genre.groupBy("genre_a").agg(F.sum("count"))
    pairs = (
        by_genre.withColumn("genre_b", explode("genres"))
        .filter(col("genre_a") < col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("shared_readers"))
    )
    for side in "ab":
        pairs = pairs.join(
            reader_counts.toDF(f"genre_{side}", f"readers_{side}"), f"genre_{side}"
        )
    overlap, readers_a, readers_b = (
        col(name).cast("double")
        for name in ("shared_readers", "readers_a", "readers_b")
    )
    lift = overlap * total_readers / (readers_a * readers_b)
    return pairs.select(
        "genre_a",
        "genre_b",
        "shared_readers",
        "readers_a",
        "readers_b",
        lift.alias("lift"),
    )


def _build_item_reader_links(
    positive_ratings: DataFrame, item_column: str
) -> DataFrame:
    return checkpoint(
        positive_ratings.select(item_column, "reader_id")
        .toDF("item", "member")
        .distinct()
    )
