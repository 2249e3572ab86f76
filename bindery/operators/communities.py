"""Community detection on a bipartite graph without a one-mode projection.

Optimizes Barber's bipartite modularity (Physical Review E 76, 2007): the excess of intra-community edges over
the number expected from node degrees. As in the paper, the two sides are alternately assigned to their best
communities. Between iterations, whole communities are also merged when that increases modularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    max_by,
    struct,
    when,
    xxhash64,
)

from bindery.operators.joins import HotKeys, lookup_join
from bindery.operators.ranking import first_per_group
from bindery.sources.scratch import Scratch, checkpoint, write_table

MIN_GAIN = 0.01


def detect_communities(
    edges: DataFrame, node_col: str, via_col: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the ``degree`` and ``community`` of each node in ``node_col``.

    Iterates until modularity improves by no more than ``min_gain`` and returns the best assignment found.
    ``edges`` must be deduplicated and materialized.
    """
    graph = _Graph(edges, node_col, via_col)
    best_labels = labels = graph.degrees[node_col].withColumn(
        "community", col(node_col)
    )
    best_modularity = -1.0
    while graph.size:
        with Scratch(edges.sparkSession) as scratch:
            via_labels = scratch.table(
                graph.follow(labels, node_col, via_col), "labels"
            )
            labels = checkpoint(graph.follow(via_labels, via_col, node_col))
            community_edges = scratch.table(
                graph.traffic(labels, via_labels), "traffic"
            )
            volumes = checkpoint(_compute_community_volumes(community_edges))
            modularity = graph.modularity(volumes)
            if modularity > best_modularity:
                best_labels = labels
            if modularity <= best_modularity + min_gain:
                break
            best_modularity = modularity
            merged = lookup_join(
                labels,
                graph.merges(community_edges, volumes),
                "community",
                spread_by=node_col,
                how="left",
            )
        labels = merged.select(
            node_col, "degree", coalesce("partner", "community").alias("community")
        )
    return best_labels


class _Graph:
    """An edge table with the degrees of both endpoints. A community's *volume* is the sum of its nodes' degrees."""

    def __init__(self, edges: DataFrame, node_col: str, via_col: str):
        self._node, self._via = node_col, via_col
        self._hot = {side: HotKeys.find(edges, side) for side in (node_col, via_col)}
        self.size = edges.count()
        self.degrees = {
            side: checkpoint(edges.groupBy(side).agg(count("*").alias("degree")))
            for side in (node_col, via_col)
        }
        for side, other_side in ((node_col, via_col), (via_col, node_col)):
            edges = self._hot[side].join(
                edges, self.degrees[side].toDF(side, f"{side}_degree"), other_side
            )
        self._edges = write_table(edges, "edges")

    def follow(self, labels: DataFrame, source: str, target: str) -> DataFrame:
        """Assign each ``target`` node to the community with the highest gain (actual minus expected edges)."""
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        labels_with_volume = lookup_join(
            labels.drop("degree"), volumes, "community", spread_by=source
        )
        gain = col("count") - col("degree") * (col("volume") / self.size)

        def select_best_community(votes: DataFrame) -> DataFrame:
            vote_counts = votes.groupBy(*votes.columns).count()
            best_community = max_by(
                "community", gain + _jitter(col("community"))
            ).alias("community")
            return vote_counts.groupBy(target, "degree").agg(best_community)

        votes = self._hot[source].join(self._edges, labels_with_volume, target)
        votes = votes.select(
            target, col(f"{target}_degree").alias("degree"), "community", "volume"
        )
        return self._hot[target].summarize(votes, select_best_community)

    def traffic(self, labels: DataFrame, via_labels: DataFrame) -> DataFrame:
        """Count the edge endpoints (``ends``) in each ``community`` whose opposite endpoint is in ``partner``."""
        edges = self._edges
        for side, other_side, side_labels in (
            (self._node, self._via, labels),
            (self._via, self._node, via_labels),
        ):
            edges = self._hot[side].join(
                edges,
                side_labels.select(side, col("community").alias(f"{side}_in")),
                other_side,
            )
        node_label = col(f"{self._node}_in")
        via_label = col(f"{self._via}_in")
        pairs = [
            struct(src.alias("community"), dst.alias("partner"))
            for src, dst in ((node_label, via_label), (via_label, node_label))
        ]
        return (
            edges.select(inline(array(*pairs)))
            .groupBy("community", "partner")
            .agg(count("*").alias("ends"))
        )

    def modularity(self, volumes: DataFrame) -> float:
        """Return the fraction of intra-community edges minus the fraction expected by chance."""
        observed = col("inside") / (2 * self.size)
        expected = (col("volume") / (2 * self.size)) ** 2
        return volumes.agg(F.sum(observed - expected)).first()[0]

    def merges(self, community_edges: DataFrame, volumes: DataFrame) -> DataFrame:
        """Map communities to their best merge ``partner``, if it is larger and not itself a candidate to move."""
        pairs = community_edges.filter(col("community") != col("partner"))
        for side, other_side in (("community", "partner"), ("partner", "community")):
            side_volumes = volumes.select("community", "volume").toDF(
                side, f"{side}_volume"
            )
            pairs = lookup_join(
                pairs, side_volumes, side, spread_by=other_side, like=community_edges
            )
        gain = col("ends") - col("community_volume") * (
            col("partner_volume") / (2 * self.size)
        )
        best_partners = first_per_group(
            pairs.filter(gain > 0), ["community"], [gain.desc(), "partner"]
        )
        is_partner_larger = array("partner_volume", "partner") > array(
            "community_volume", "community"
        )
        proposed_merges = checkpoint(
            best_partners.filter(is_partner_larger).select("community", "partner")
        )
        merge_sources = proposed_merges.select(col("community").alias("partner"))
        return checkpoint(
            lookup_join(
                proposed_merges,
                merge_sources,
                "partner",
                spread_by="community",
                how="left_anti",
            )
        )


def _compute_community_volumes(community_edges: DataFrame) -> DataFrame:
    """Compute each community's total ``volume`` and the portion from intra-community edges (``inside``)."""
    internal_volume = when(col("community") == col("partner"), col("ends")).otherwise(0)
    return community_edges.groupBy("community").agg(
        F.sum("ends").alias("volume"), F.sum(internal_volume).alias("inside")
    )


def _jitter(community: Column) -> Column:
    """Return a tiny deterministic offset per community, so that all nodes break ties the same way."""
    return xxhash64(community) / 2.0**63 * 1e-7
