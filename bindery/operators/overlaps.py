"""Exact overlaps between the member sets of items, such as the readers of books.

A self-join on member is quadratic in the number of items per member, so frequent members must be kept
out of it. As in prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006), an item that requires ``n``
shared members defers its ``n - 1`` most frequent ones to a short array. Two items are joined on a member only
if at least one of them has not deferred it, which still finds every pair with enough overlap. Members deferred
by both are counted by intersecting the arrays. The most frequent members therefore produce no join output,
and the self-join for any other member is split into tiles of bounded size, distributed across the cluster.
The partition count scales with the number of comparisons, so per-task memory does not grow with the input.

For top-N overlaps, large groups of items with the same hot members (equivalence classes) defer all of those
members. The overlap due to hot members alone is then computed once per class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group, top_per_group
from bindery.session import choose_partition_count
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import union_all

# Performance tuning only; these values do not affect the result.
BUSY_ABOVE = 32
GIANT_ABOVE = 256
MAX_ASIDE = 64
MIN_CLASS_SIZE = 16
TILE_SIZE = 256
POPULAR_ABOVE = 250_000
COMPARISONS_PER_TASK = 1_000_000


def find_overlapping_pairs(
    links: DataFrame,
    min_size: int,
    min_overlap: Callable[[Column], Column] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the item pairs that meet the minimum overlap, once in each direction.

    ``links`` has distinct ``item`` and ``member`` pairs and is read several times, so it should be materialized.
    Items with fewer than ``min_size`` members are excluded. ``min_overlap`` maps an item's size to its
    required overlap (``min_size`` by default), and a pair must meet both items' thresholds. The result has
    ``item``, ``other``, ``size``, ``other_size`` and ``shared``. Each bigint column in ``totals`` is summed
    over the links between ``other`` and the shared members.
    """

    def required_overlap(size_column: str) -> Column:
        return min_overlap(col(size_column)) if min_overlap else lit(min_size)

    items = checkpoint(
        _select_deferred_links(
            _summarize_items(links, min_size, totals), required_overlap("size") - 1
        )
    )
    pairs = _find_cooccurring_pairs(links, items, required_overlap, totals)
    return (_enrich_pairs(pairs, items, links, totals) if totals else pairs).drop(
        "both_aside"
    )


def find_top_overlaps(
    links: DataFrame,
    min_overlap: int,
    limit: int,
    tie_breakers: Sequence[Column | str] = (),
    totals: Sequence[str] = (),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return each item's top ``limit`` neighbors by shared member count, requiring at least ``min_overlap``.

    The result has ``item``, ``size``, ``place``, ``other``, ``shared``, the ``totals`` as in ``find_overlapping_pairs``,
    and the neighbor's columns from ``labels``, which is keyed by ``item``. Ties are resolved by ``tie_breakers``, which
    may use total and label columns, and then by lowest item. Pairs are pruned as soon as they are counted.
    """
    order_by = [desc("shared"), *tie_breakers, "other"]
    items = checkpoint(_summarize_items(links, min_overlap, totals))
    hot_members = sort_array(F.slice("busiest", 1, col("giants")))["member"]
    classes = (
        items.filter(col("giants") >= min_overlap)
        .groupBy(hot_members.alias("members"))
        .count()
    )
    classes = classes.filter(col("count") >= MIN_CLASS_SIZE)
    num_deferred = lit(min_overlap - 1)
    has_classes = not classes.isEmpty()
    if has_classes:
        classified = lookup_join(
            items.withColumn("members", hot_members),
            checkpoint(classes),
            "members",
            "item",
            "left",
        )
        items = checkpoint(classified)
        num_deferred = when(col("count").isNull(), num_deferred).otherwise(
            col("giants")
        )
    items = _select_deferred_links(items, num_deferred)

    pairs = _find_cooccurring_pairs(
        links, items, lambda size_column: lit(min_overlap), totals
    ).drop("other_size")
    if totals or labels is not None:
        rank = F.rank().over(Window.partitionBy("item").orderBy(desc("shared")))
        candidates = (
            pairs.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")
        )
        pairs = _enrich_pairs(candidates, items, links, totals, labels)
    pairs = pairs.drop("both_aside")
    if has_classes:
        # Deduplicate in favor of the self-join's exact count, which exceeds the count from hot members alone.
        lower_bounds = _find_top_overlaps_via_hot_members(
            items, min_overlap, limit, order_by, totals, labels
        )
        pairs = first_per_group(
            pairs.unionByName(lower_bounds), ["item", "other"], [desc("shared")]
        )
    return top_per_group(pairs, ["item"], order_by, limit)


def find_frequent_itemsets(
    links: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets (``items``, sorted) of size 2 to ``max_size`` with at least ``min_support`` shared members.

    An itemset is extended only with a more frequent item known to co-occur with it, and only the itemset's own
    members are checked for that item. The subsets of a member's items are never enumerated.
    """
    pairs = find_overlapping_pairs(links, min_support)
    rarer_first = array("size", "item") < array("other_size", "other")
    extensions = checkpoint(
        pairs.filter(rarer_first).select(col("item").alias("last"), "other", "shared")
    )

    def extend_itemsets(members: DataFrame, candidates: DataFrame) -> DataFrame:
        joined = lookup_join(
            members,
            candidates.select("items", col("other").alias("item")),
            "items",
            "member",
        )
        matched = joined.join(links, ["item", "member"], "left_semi")
        return checkpoint(
            matched.select(array_append("items", col("item")).alias("items"), "member")
        )

    levels = [extensions.select(array("last", "other").alias("items"), "shared")]
    members = extend_itemsets(
        links.select(array("item").alias("items"), "member"),
        extensions.withColumn("items", array("last")),
    )
    for size in range(2, max_size):
        frequent = levels[-1].select("items")
        candidates = lookup_join(
            frequent.withColumn("last", element_at("items", size)),
            extensions,
            "last",
            "items",
        )
        sibling = array_append(F.slice("items", 1, size - 1), col("other"))
        candidates = candidates.withColumn("sibling", sibling).join(
            frequent.toDF("sibling"), "sibling", "left_semi"
        )
        members = extend_itemsets(members, checkpoint(candidates))
        support_counts = members.groupBy("items").agg(count("*").alias("shared"))
        levels.append(checkpoint(support_counts.filter(col("shared") >= min_support)))
    return union_all(levels).withColumn("items", sort_array("items"))


def _summarize_items(
    links: DataFrame, min_size: int, totals: Sequence[str]
) -> DataFrame:
    """Return each item's ``size``, top links by member frequency (``busiest``) and hot member count (``giants``)."""
    frequent_members = checkpoint(
        links.groupBy("member").count().filter(col("count") > BUSY_ABOVE)
    )
    frequent_links = lookup_join(links, frequent_members, "member", spread_by="item")
    top_links = top_per_group(
        frequent_links, ["item"], [desc("count"), "member"], MAX_ASIDE
    )
    sizes = (
        links.groupBy("item")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    ranked_links = collect_list(
        when(col("place") > 0, struct("place", struct("member", *totals).alias("link")))
    )
    return (
        sizes.join(top_links, "item", "left")
        .groupBy("item", "size")
        .agg(
            sort_array(ranked_links)["link"].alias("busiest"),
            count_if(col("count") > GIANT_ABOVE).cast("int").alias("giants"),
        )
    )


def _select_deferred_links(items: DataFrame, num_deferred: Column) -> DataFrame:
    """Return each item with its ``size`` and its deferred links (``aside_links``), sorted by member."""
    deferred = F.slice("busiest", 1, least(num_deferred, lit(MAX_ASIDE)).cast("int"))
    return items.select("item", "size", sort_array(deferred).alias("aside_links"))


def _find_cooccurring_pairs(
    links: DataFrame,
    items: DataFrame,
    needed: Callable[[str], Column],
    totals: Sequence[str],
) -> DataFrame:
    """Return the self-join pairs that meet the required overlap. Totals exclude the members in ``both_aside``."""
    item_summaries = items.select(
        "item", "size", col("aside_links.member").alias("aside")
    )
    enriched = lookup_join(links, item_summaries, "item", spread_by="member")
    enriched = checkpoint(
        enriched.withColumn("is_aside", array_contains("aside", col("member")))
    )
    matches, num_partitions = _self_join_links(enriched)
    matches = matches.filter(
        (col("a.size") >= needed("b.size")) & (col("b.size") >= needed("a.size"))
    )

    is_ordered = col("a.item") < col("b.item")
    pair_columns = [
        when(is_ordered, col(f"{first}.{name}"))
        .otherwise(col(f"{second}.{name}"))
        .alias(f"{name}_{first}")
        for first, second in ("ab", "ba")
        for name in ("item", "size", *totals)
    ]
    side_totals = [
        F.sum(f"{name}_{side}").alias(f"{name}_{side}")
        for side in "ab"
        for name in totals
    ]
    both_deferred = array_intersect("a.aside", "b.aside").alias("both_aside")

    def count_overlaps(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("item_a", "item_b", "size_a", "size_b", "both_aside")
            .agg((count("*") + F.size("both_aside")).alias("shared"), *side_totals)
            .filter(col("shared") >= greatest(needed("size_a"), needed("size_b")))
        )

    # Only pairs of two popular items have enough matches to cause skew, so they are pre-aggregated separately.
    both_popular = (col("a.size") > POPULAR_ABOVE) & (col("b.size") > POPULAR_ABOVE)
    pairs = count_overlaps(
        matches.filter(~both_popular)
        .select(*pair_columns, both_deferred)
        .repartition(num_partitions, "item_a", "item_b")
    )
    if items.filter(col("size") > POPULAR_ABOVE).count() > 1:
        pairs = pairs.unionByName(
            count_overlaps(
                matches.filter(both_popular).select(*pair_columns, both_deferred)
            )
        )
    return _symmetrize_pairs(pairs, totals)


def _self_join_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Self-join on member; return each link pair (``a``, ``b``) once unless both are deferred, and a partition count."""
    member_counts = (
        links.filter(col("member").isNotNull())
        .groupBy("member")
        .agg(count_if(~col("is_aside")).alias("a"), count("*").alias("b"))
    )
    num_comparisons = member_counts.agg(F.sum(col("a") * col("b"))).first()[0] or 0
    num_partitions = max(
        choose_partition_count(links), math.ceil(num_comparisons / COMPARISONS_PER_TASK)
    )

    bucket_counts = member_counts.filter(col("b") > TILE_SIZE).select(
        "member",
        *(ceil(col(side) / TILE_SIZE).alias(f"strips_{side}") for side in "ab"),
    )
    enriched = lookup_join(
        links, checkpoint(bucket_counts), "member", spread_by="item", how="left"
    )
    enriched = enriched.fillna(1, ["strips_a", "strips_b"]).filter(col("strips_a") > 0)
    join_keys = ["member", "strip_a", "strip_b"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_columns = {
            f"strip_{side}": pmod(xxhash64("item"), f"strips_{side}"),
            f"strip_{other_side}": explode(
                sequence(lit(0), col(f"strips_{other_side}") - 1)
            ),
        }
        # The join fans out its input, so small partitions must not be coalesced.
        return (
            df.withColumns(salt_columns)
            .repartition(num_partitions, *join_keys)
            .alias(side)
        )

    joined = partition_by_tile(enriched.filter(~col("is_aside")), "a", "b").join(
        partition_by_tile(enriched, "b", "a").hint("merge"), join_keys
    )
    return (
        joined.filter(col("b.is_aside") | (col("a.item") < col("b.item"))),
        num_partitions,
    )


def _symmetrize_pairs(pairs: DataFrame, totals: Sequence[str]) -> DataFrame:
    def orient_pair(side: str, other_side: str) -> Column:
        return struct(
            col(f"item_{side}").alias("item"),
            col(f"item_{other_side}").alias("other"),
            col(f"size_{side}").alias("size"),
            col(f"size_{other_side}").alias("other_size"),
            *(col(f"{name}_{other_side}").alias(name) for name in totals),
        )

    return pairs.select(
        inline(array(orient_pair("a", "b"), orient_pair("b", "a"))),
        "shared",
        "both_aside",
    )


def _enrich_pairs(
    pairs: DataFrame,
    items: DataFrame,
    links: DataFrame,
    totals: Sequence[str],
    labels: DataFrame | None = None,
) -> DataFrame:
    """Join the other item's labels, and update its totals to include the members deferred by both items."""
    lookup = (
        items.filter(F.size("aside_links") > 0)
        if labels is None
        else items.join(labels, "item")
    )
    lookup, skew_reference = (
        df.withColumnRenamed("item", "other") for df in (lookup.drop("size"), links)
    )
    joined = lookup_join(pairs, lookup, "other", "item", "left", like=skew_reference)
    return joined.withColumns(
        {name: col(name) + _sum_deferred_links(name) for name in totals}
    ).drop("aside_links")


def _sum_deferred_links(name: str) -> Column:
    shared = F.filter(
        coalesce("aside_links", array()),
        lambda link: array_contains("both_aside", link.member),
    )
    return aggregate(shared[name], lit(0).cast("bigint"), lambda acc, x: acc + x)


def _find_top_overlaps_via_hot_members(
    items: DataFrame,
    min_overlap: int,
    limit: int,
    order_by: Sequence[Column | str],
    totals: Sequence[str],
    labels: DataFrame | None,
) -> DataFrame:
    """Return each item's top neighbors, counting only the members deferred by both items.

    Items in an equivalence class share a ranking, so it is computed once, with one extra row for the self-match.
    """
    classified = items.filter(F.size("aside_links") >= min_overlap)
    classified = checkpoint(classified.withColumn("class", col("aside_links.member")))
    classes = checkpoint(classified.select(col("class").alias("item")).distinct())
    class_pairs = find_overlapping_pairs(
        classes.withColumn("member", explode("item")), min_overlap
    ).select("item", "other")
    class_pairs = class_pairs.union(classes.select("item", "item")).toDF(
        "own_class", "class"
    )
    class_pairs = checkpoint(
        class_pairs.withColumn("both_aside", array_intersect("own_class", "class"))
    )

    overlap_key = struct("class", "both_aside").alias("view")
    candidates = (
        classified.drop("size")
        if labels is None
        else classified.drop("size").join(labels, "item")
    )
    scored = lookup_join(
        candidates,
        class_pairs.drop("own_class").distinct(),
        "class",
        spread_by="item",
        like=classified,
    )
    scored = scored.withColumn("shared", F.size("both_aside").cast("bigint"))
    scored = scored.withColumns({name: _sum_deferred_links(name) for name in totals})
    scored = (
        scored.select(overlap_key, "*")
        .drop("class", "both_aside", "aside_links")
        .withColumnRenamed("item", "other")
    )
    top_by_overlap = checkpoint(
        top_per_group(scored, ["view"], order_by, limit + 1).drop("place")
    )

    class_candidates = lookup_join(
        class_pairs.select("own_class", overlap_key),
        top_by_overlap,
        "view",
        spread_by="own_class",
    ).drop("view")
    top_by_class = checkpoint(
        top_per_group(class_candidates, ["own_class"], order_by, limit + 1).drop(
            "place"
        )
    )
    item_classes = classified.select("item", "size", col("class").alias("own_class"))
    return (
        lookup_join(item_classes, top_by_class, "own_class", spread_by="item")
        .filter("item <> other")
        .drop("own_class")
    )
