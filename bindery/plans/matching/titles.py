"""Edition clustering and fuzzy matching for catalogue rows quarantined with an ambiguous or unmatched title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lower, trim

from bindery.functions.text import is_blank
from bindery.operators.edit_distance import near_matches
from bindery.operators.graphs import connected_components
from bindery.operators.joins import lookup_join
from bindery.plans.resolve.catalogues import (
    join_title_map,
    build_title_map,
    extract_title_isbn_pairs,
)
from bindery.schemas import AMAZON_BOOKS
from bindery.sources.scratch import checkpoint


def cluster_editions(staged_ratings: DataFrame) -> DataFrame:
    """Cluster ISBNs transitively connected by shared titles, identifying each cluster by its lowest ISBN.

    Each ISBN is linked only to its title's lowest ISBN (the hub), which avoids a pairwise blow-up on common titles.
    """
    title_isbn_pairs = checkpoint(
        extract_title_isbn_pairs(staged_ratings).drop("title")
    )
    hubs = checkpoint(
        title_isbn_pairs.groupBy("title_match").agg(F.min("isbn10").alias("hub"))
    )
    edges = lookup_join(title_isbn_pairs, hubs, "title_match", spread_by="isbn10")
    components = connected_components(edges.select("isbn10", "hub")).toDF(
        "isbn10", "cluster_isbn10"
    )

    # Every title has exactly one hub, so summing the hubs' title counts includes each title once.
    editions = edges.groupBy("isbn10").agg(
        count_if(col("isbn10") == col("hub")).alias("hub_titles")
    )
    members = checkpoint(
        editions.join(components, "isbn10", "left").withColumn(
            "cluster_isbn10", coalesce("cluster_isbn10", "isbn10")
        )
    )
    cluster_stats = members.groupBy("cluster_isbn10").agg(
        count("*").alias("cluster_size"), F.sum("hub_titles").alias("cluster_titles")
    )
    members_with_stats = lookup_join(
        members, cluster_stats, "cluster_isbn10", spread_by="isbn10"
    )
    return members_with_stats.select(
        "isbn10", "cluster_isbn10", "cluster_size", "cluster_titles"
    )


def fuzzy_match_titles(
    staged_books: DataFrame, staged_ratings: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each row with an unmatched title, find the unambiguous rated titles within ``max_edits``, ignoring case."""
    id_column = AMAZON_BOOKS.id_column
    title_map = checkpoint(build_title_map(staged_ratings))
    unmatched = join_title_map(staged_books, title_map).filter(
        col("identifier_count").isNull() & ~is_blank("title_raw")
    )
    unmatched = checkpoint(
        unmatched.select(id_column, lower(trim("title_raw")).alias("left_text"))
    )
    rated_titles = title_map.filter(col("identifier_count") == 1).withColumn(
        "right_text", lower("title_key")
    )

    fuzzy_matches = checkpoint(
        near_matches(
            unmatched.select("left_text"), rated_titles.select("right_text"), max_edits
        )
    )
    title_candidates = lookup_join(
        fuzzy_matches,
        rated_titles.select("right_text", "title_key", "isbn10"),
        "right_text",
        "left_text",
    )
    row_candidates = lookup_join(
        unmatched, title_candidates, "left_text", spread_by=id_column
    )
    return row_candidates.select(id_column, "title_key", "isbn10", "edit_distance")
