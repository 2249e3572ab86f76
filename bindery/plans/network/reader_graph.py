"""Multi-hop algorithms on the reader-book graph. None of them materializes per-reader book pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, min_by, struct

from bindery.operators.communities import detect_communities
from bindery.operators.graphs import (
    BipartiteGraph,
    find_k_core,
    compute_hop_distances,
    iterate,
)
from bindery.operators.joins import lookup_join
from bindery.plans.serving.views import get_likes
from bindery.sources.scratch import checkpoint


def distances_from_seed(
    ratings: DataFrame, seed_book_id: int | None = None
) -> DataFrame:
    """Compute each liked book's minimum shared-reader ``hops`` from the seed, or null if unreachable.

    The seed defaults to the most liked book.
    """
    edges = checkpoint(get_likes(ratings))
    distances = compute_hop_distances(
        edges, "book_id", "reader_id", _resolve_seed_book_id(edges, seed_book_id)
    )
    return (
        _count_readers_per_book(edges)
        .join(distances, "book_id", "left")
        .select("book_id", "hops", "liking_readers")
    )


def compute_personalized_pagerank(
    ratings: DataFrame,
    seed_book_id: int | None = None,
    num_iterations: int = 20,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute personalized PageRank using a book-reader-book random walk that restarts at the seed."""
    edges = checkpoint(get_likes(ratings))
    seed_indicator = (
        col("book_id") == lit(_resolve_seed_book_id(edges, seed_book_id))
    ).cast("double")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        book_contribs = scores.select(
            "book_id", (col("walk_score") / col("liking_readers")).alias("share")
        )
        reader_contribs = (
            graph.send(book_contribs, "book_id")
            .groupBy("reader_id")
            .agg(avg("share").alias("share"))
        )
        new_score = (1 - restart_prob) * F.sum("share") + restart_prob * seed_indicator
        incoming_contribs = graph.send(reader_contribs, "reader_id").groupBy("book_id")
        return incoming_contribs.agg(
            count("*").alias("liking_readers"), new_score.alias("walk_score")
        )

    with BipartiteGraph(edges, "book_id", "reader_id") as graph:
        scores = iterate(
            _count_readers_per_book(edges).withColumn("walk_score", seed_indicator),
            propagate_scores,
            num_iterations,
        )
    return scores.filter(col("walk_score") > 0).select("book_id", "walk_score")


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the books and readers of the largest subgraph in which every node has at least ``min_degree`` edges."""
    core_nodes = find_k_core(
        ratings.select("book_id", "reader_id").toDF("book", "reader").distinct(),
        min_degree,
    )
    return core_nodes.toDF("node_type", "node_id", "degree")


def detect_book_communities(ratings: DataFrame) -> DataFrame:
    """Group liked books into communities by shared readers, identifying each community by its most liked book."""
    books = detect_communities(checkpoint(get_likes(ratings)), "book_id", "reader_id")
    communities = books.groupBy("community").agg(
        min_by("book_id", struct(-col("degree"), "book_id")).alias("community_id"),
        count("*").alias("community_size"),
    )
    assignments = lookup_join(books, communities, "community", spread_by="book_id")
    return assignments.select(
        "book_id",
        "community_id",
        "community_size",
        col("degree").alias("liking_readers"),
    )


def _count_readers_per_book(edges: DataFrame) -> DataFrame:
    return edges.groupBy("book_id").agg(count("*").alias("liking_readers"))


def _resolve_seed_book_id(edges: DataFrame, seed_book_id: int | None) -> int | None:
    if seed_book_id is not None:
        return seed_book_id
    most_liked = (
        _count_readers_per_book(edges)
        .orderBy(desc("liking_readers"), "book_id")
        .first()
    )
    return most_liked.book_id if most_liked else None
