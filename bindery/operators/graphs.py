"""Iterative graph algorithms on edge tables.

Every step is a join and an aggregation, so a node's adjacency list is never collected in one place. Every
loop truncates its lineage by checkpointing to shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from bindery.operators.joins import HotKeys, broadcast_if_small, lookup_join
from bindery.session import choose_partition_count
from bindery.sources.scratch import Scratch, checkpoint
from bindery.sources.tables import union_all

_STEPS_PER_CHECKPOINT = 2
# K-core peeling rewrites the edge table once peeled nodes account for more than this fraction of edge endpoints.
_REWRITE_FRACTION = 0.1


class BipartiteGraph:
    """A materialized bipartite edge table, optimized for iterative message passing.

    Inside the ``with`` block the edges are cached once per side, partitioned and sorted by that side's
    endpoint, with hot nodes salted. Each step then shuffles only its pre-aggregated messages, never the edges.
    """

    def __init__(self, edges: DataFrame, left_col: str, right_col: str):
        self._partitions = choose_partition_count(edges)
        self._hot = {side: HotKeys.find(edges, side) for side in (left_col, right_col)}
        self._edges = {}
        for side, other_side in ((left_col, right_col), (right_col, left_col)):
            join_keys = self._hot[side].join_columns
            partitioned = (
                self._hot[side]
                .spread(edges, other_side)
                .repartition(self._partitions, *join_keys)
            )
            self._edges[side] = partitioned.sortWithinPartitions(*join_keys)

    def __enter__(self) -> BipartiteGraph:
        for edges in self._edges.values():
            edges.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        for edges in self._edges.values():
            edges.unpersist()

    def send(self, node_values: DataFrame, side: str) -> DataFrame:
        """Join ``node_values`` to the edges on their ``side`` endpoint."""
        hot_keys = self._hot[side]
        partitioned = hot_keys.replicate(node_values).repartition(
            self._partitions, *hot_keys.join_columns
        )
        return self._edges[side].join(partitioned.hint("merge"), hot_keys.join_columns)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times, materialize the result and delete the intermediate checkpoints."""
    with Scratch(state.sparkSession) as scratch:
        last_checkpoint = state
        for iteration in range(1, num_iterations + 1):
            state = step(state)
            if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < num_iterations:
                state = scratch.table(state, "state")
                scratch.release(last_checkpoint)
                last_checkpoint = state
        return scratch.result(state, "state")


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame, DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``has_converged`` is true for two consecutive checkpoints, and return the latest."""
    while True:
        previous_state = state
        state = iterate(state, step, _STEPS_PER_CHECKPOINT)
        if has_converged(previous_state, state):
            return state


def compute_hop_distances(
    edges: DataFrame, node_col: str, via_col: str, start_node: int | None
) -> DataFrame:
    """Compute the ``hops`` from ``start_node`` to each reachable node. A hop passes through one ``via_col`` node.

    Runs a breadth-first search over edges that are partitioned once, so each hop shuffles and checkpoints only
    its frontier. A hop can go back at most one level, so only the last two are needed to exclude visited nodes.
    """
    levels = [
        checkpoint(
            edges.filter(col(node_col) == lit(start_node)).select(node_col).distinct()
        )
    ]
    with BipartiteGraph(edges, node_col, via_col) as graph:
        while not levels[-1].isEmpty():
            via_nodes = graph.send(levels[-1], node_col).select(via_col).distinct()
            reached = graph.send(via_nodes, via_col).select(
                node_col, lit(False).alias("known")
            )
            flagged_nodes = union_all(
                [
                    reached,
                    *(level.withColumn("known", lit(True)) for level in levels[-2:]),
                ]
            )
            frontier = (
                flagged_nodes.groupBy(node_col)
                .agg(bool_or("known").alias("known"))
                .filter("NOT known")
            )
            levels.append(checkpoint(frontier.select(node_col)))
    return union_all(
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    )


def find_k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return ``side``, ``node`` and ``degree`` for the largest subgraph with all degrees at least ``min_degree``.

    Nodes below the threshold are peeled iteratively until none remain. While few are peeled, an iteration only
    decrements their neighbours' degrees; the edge table is rewritten once it has shrunk significantly.
    ``edges`` must be deduplicated, and its two column names become the values of ``side``.
    """
    sides = edges.columns
    key_cols = ["side", "node"]
    below_min_degree = col("degree") < min_degree
    endpoints = inline(
        array(
            [struct(lit(side).alias("side"), col(side).alias("node")) for side in sides]
        )
    )

    def flag_removed_edges(peeled_nodes: DataFrame) -> DataFrame:
        """Return the edges with a ``cut`` flag that is true if either endpoint has been peeled."""
        flagged = edges.withColumn("cut", lit(False))
        for side, other_side in (sides, sides[::-1]):
            node_flags = peeled_nodes.filter(col("side") == side).select(
                col("node").alias(side), lit(True).alias("peeled")
            )
            flagged = lookup_join(
                flagged, node_flags, side, spread_by=other_side, how="left", like=edges
            )
            flagged = flagged.select(*sides, coalesce("peeled", "cut").alias("cut"))
        return flagged

    with Scratch(edges.sparkSession) as scratch:
        remaining_edges, degrees, updated_degrees = edges, None, None
        while True:
            stale_tables = edges, degrees, updated_degrees
            edges = scratch.table(remaining_edges, "edges")
            degree_counts = (
                edges.select(endpoints)
                .groupBy(*key_cols)
                .agg(F.count("*").alias("stored"), F.count("*").alias("degree"))
            )
            degrees = updated_degrees = scratch.table(degree_counts, "degrees")
            scratch.release(*stale_tables)
            rewrite_threshold, prev_removed_count = (
                _REWRITE_FRACTION * 2 * edges.count(),
                0,
            )
            while (
                removed_count := updated_degrees.filter(below_min_degree)
                .agg(F.sum("stored"))
                .first()[0]
                or 0
            ) <= rewrite_threshold:
                if removed_count == prev_removed_count:
                    core = degrees.join(
                        updated_degrees, key_cols, "left_anti"
                    ).unionByName(updated_degrees.filter(~below_min_degree))
                    return scratch.result(core.drop("stored"), "core")
                decrements = checkpoint(
                    flag_removed_edges(updated_degrees.filter(below_min_degree))
                    .filter("cut")
                    .select(endpoints)
                    .groupBy(*key_cols)
                    .count()
                )
                affected_nodes = degrees.join(
                    broadcast_if_small(decrements), key_cols
                ).withColumn("degree", expr("stored - count"))
                updated_degrees, prev_removed_count = (
                    scratch.table(affected_nodes.drop("count"), "lowered"),
                    removed_count,
                )
            remaining_edges = (
                flag_removed_edges(updated_degrees.filter(below_min_degree))
                .filter("NOT cut")
                .drop("cut")
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, identified by its smallest node ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the minimum of
    itself and its neighbours, under an ordering that is randomised per iteration. Even a long chain takes only
    a logarithmic number of iterations. Nodes that have only self-loops are excluded.
    """
    edges = previous_edges = edges.toDF("node", "neighbour")
    both_directions = inline(
        array(_make_edge("node", "neighbour"), _make_edge("neighbour", "node"))
    )
    merges = []
    with Scratch(edges.sparkSession) as scratch:
        for iteration in count():
            edges = scratch.table(
                edges.filter("node <> neighbour").select(both_directions).distinct(),
                "edges",
            )
            scratch.release(previous_edges)
            if edges.isEmpty():
                break
            representative = F.min(
                least(
                    _node_priority("node", iteration),
                    _node_priority("neighbour", iteration),
                )
            )
            merges.append(
                scratch.table(
                    edges.groupBy("node").agg(representative["id"].alias("root")),
                    "merges",
                )
            )
            previous_edges, edges = edges, _relabel(
                edges, ["node", "neighbour"], merges[-1]
            )

        roots = merges.pop() if merges else edges.toDF("node", "root")
        while len(merges) > 1:
            roots = scratch.table(_relabel(merges.pop(), ["root"], roots), "roots")
        roots = scratch.result(
            _relabel(merges[0], ["root"], roots) if merges else roots, "roots"
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "root", spread_by="node").select(
        "node", "component"
    )


def _make_edge(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("neighbour"))


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's sort key for one contraction iteration.

    The first iteration orders by node ID, which immediately collapses a star centred on its smallest node.
    """
    priority = xxhash64(lit(iteration), node_col) if iteration else lit(0)
    return struct(priority.alias("draw"), col(node_col).alias("id"))


def _relabel(pairs: DataFrame, columns: list[str], roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``columns`` of a two-column table with their roots, leaving unmatched nodes unchanged."""
    relabeled = pairs.withColumn("_pair", xxhash64(*pairs.columns))
    for column in columns:
        joined = lookup_join(
            relabeled,
            roots.toDF(column, "_root"),
            column,
            spread_by="_pair",
            how="left",
            like=pairs,
        )
        relabeled = joined.withColumn(column, coalesce("_root", column)).drop("_root")
    return relabeled.select(*pairs.columns)
