"""Tests comparing the generic operators with brute-force results on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, permutations, product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from bindery.operators import communities, overlaps
from bindery.operators.communities import detect_communities
from bindery.operators.constraints import Check, ForeignKey, Unique, count_violations
from bindery.operators.graphs import (
    connected_components,
    find_k_core,
    compute_hop_distances,
)
from bindery.operators.joins import HotKeys, fits_broadcast, lookup_join
from bindery.operators.offers import (
    select_top_candidates,
    make_candidate,
    make_exclusion,
)
from bindery.operators.overlaps import (
    find_top_overlaps,
    find_frequent_itemsets,
    find_overlapping_pairs,
)
from bindery.operators.ranking import rank_in_groups
from bindery.operators.surrogate_ids import assign_ids, attach_ids
from bindery.plans.affinity.shared_readers import (
    build_also_liked_lists,
    generate_candidates_from_history,
    recommend_from_lists,
)
from bindery.session import session_settings
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import Model, create_inline_table
from tests.support import get_physical_plan, row_traffic, rows


@pytest.fixture
def skewed(spark):
    """Return 900 rows, of which a third have key 0 and a ninth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 9 != 1, col("id") % 100)
    return spark.range(900).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup = create_inline_table(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (500, "e")],
        "key bigint, label string",
    )
    joined = lookup_join(skewed, lookup, "key", spread_by="id", how=how)
    assert "_shard" in get_physical_plan(joined)
    assert rows(joined) == rows(skewed.join(lookup, "key", how))


def test_hot_keys_are_salted_into_small_shards(as_if_large, skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert (
        max(
            size
            for size, in rows(
                hot_keys.spread(skewed, "id").groupBy(*hot_keys.join_columns).count(),
                "count",
            )
        )
        < 40
    )


def test_broadcast_depends_on_measured_size(spark):
    df = spark.range(10_000).withColumn("text", repeat(lit("x"), 500))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert fits_broadcast(df.filter("id < 10"))
        assert not fits_broadcast(df.filter("id < 100"))


def test_ranks_are_consecutive_across_partitions_of_skewed_group(as_if_large, skewed):
    groups = defaultdict(list)
    for row_id, key in sorted(rows(skewed), reverse=True):
        groups[key].append(row_id)
    expected = sorted(
        (row_id, rank, ids[0])
        for ids in groups.values()
        for rank, row_id in enumerate(ids, start=1)
    )
    assert (
        rows(
            rank_in_groups(skewed, ["key"], [desc("id")], "id"),
            "id",
            "rank",
            "first_id",
        )
        == expected
    )


def test_ids_stay_unique_when_hashes_collide(spark):
    names = create_inline_table(
        spark, [[f"name {i}"] for i in range(60)], "name string"
    )
    entities = assign_ids(names, "name", "id", hash_bits=5)
    ids = dict(rows(entities))
    assert len(set(ids.values())) == 60

    facts = create_inline_table(
        spark, enumerate([*ids, *ids, None]), "row int, name string"
    )
    facts_with_ids = attach_ids(
        facts, entities, "name", "id", spread_by="row", hash_bits=5
    )
    assert rows(facts_with_ids, "name", "id") == [
        (None, None),
        *sorted([*ids.items()] * 2),
    ]

    new_names = create_inline_table(
        spark, [[f"other {i}"] for i in range(20)], "name string"
    )
    new_ids = dict(
        rows(assign_ids(new_names, "name", "id", taken=entities, hash_bits=5))
    )
    assert len({*ids.values(), *new_ids.values()}) == 80


def test_too_many_hash_collisions_raise_instead_of_duplicating_ids(spark):
    with pytest.raises(PySparkException, match="share one hash"):
        assign_ids(spark.range(100).toDF("name"), "name", "id", hash_bits=1).collect()


@pytest.fixture(scope="module")
def members():
    """Map 30 items to their members. Six high-degree members (hubs) have nearly every item; some items have only hubs."""
    rng = random.Random(3)
    regular_members = {
        item: set(rng.sample(range(10, 110), rng.choice([0, 0, 3, 15, 40])))
        for item in range(30)
    }
    return {
        item: ids | {hub for hub in range(6) if rng.random() < 0.85}
        for item, ids in regular_members.items()
    }


def _create_links_df(spark, members):
    links = [
        (item, member, item + member)
        for item, item_members in members.items()
        for member in item_members
    ]
    return create_inline_table(
        spark, links, "item bigint, member bigint, weight bigint"
    )


@pytest.mark.parametrize("tuning", [(0, 16, 2), (12, 2, 5), (1000, 16, 1000)])
def test_overlaps_are_exact_regardless_of_tuning(spark, members, monkeypatch, tuning):
    for name, value in zip(("BUSY_ABOVE", "MAX_ASIDE", "TILE_SIZE"), tuning):
        monkeypatch.setattr(overlaps, name, value)
    expected = [
        (
            item,
            other,
            len(members[item]),
            len(shared),
            sum(other + member for member in shared),
        )
        for item, other in permutations(members, 2)
        if len(shared := members[item] & members[other]) >= 5
    ]
    pairs = find_overlapping_pairs(
        _create_links_df(spark, members), 5, totals=["weight"]
    )
    assert rows(pairs, "item", "other", "size", "shared", "weight") == expected


def test_high_degree_members_do_not_cause_quadratic_work(spark):
    """Four members have all 200,000 items (naively 80 billion pairs); disjoint item pairs each share a fifth member."""
    member = explode(array(*(lit(-hub) for hub in range(1, 5)), floor(col("id") / 2)))
    links = checkpoint(
        spark.range(200_000).select(col("id").alias("item"), member.alias("member"))
    )
    assert rows(find_overlapping_pairs(links, 5).groupBy("shared").count()) == [
        (5, 200_000)
    ]


def test_partition_count_scales_with_pair_count(spark):
    """150 members have 200 items each, with the session set to only two shuffle partitions."""
    links = checkpoint(
        spark.range(30_000).selectExpr("id AS item", "id DIV 200 AS member")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        pairs = find_overlapping_pairs(links, 1).withColumn(
            "task", spark_partition_id()
        )
        _, partition_sizes = zip(*rows(pairs.groupBy("task").count()))
    assert sum(partition_sizes) == 30_000 * 199
    assert max(partition_sizes) < 1_200_000


def test_null_members_add_no_pairs_or_partitions(spark):
    links = checkpoint(
        spark.range(10_000).selectExpr("id AS item", "if(id < 10, 1L, NULL) AS member")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual = rows(
            find_overlapping_pairs(links, 1).select(
                "item", "other", spark_partition_id()
            )
        )
    assert [row[:2] for row in actual] == list(permutations(range(10), 2))
    assert {partition_id for _, _, partition_id in actual} <= {0, 1}


@pytest.mark.parametrize("popular_above", [0, 8])
def test_popular_item_pairs_appear_once_with_exact_counts(
    spark, members, monkeypatch, popular_above
):
    monkeypatch.setattr(overlaps, "BUSY_ABOVE", 12)
    monkeypatch.setattr(overlaps, "POPULAR_ABOVE", popular_above)
    expected = [
        (item, other, len(shared), sum(other + member for member in shared))
        for item, other in permutations(members, 2)
        if len(shared := members[item] & members[other]) >= 5
    ]
    pairs = find_overlapping_pairs(
        _create_links_df(spark, members), 5, totals=["weight"]
    )
    assert rows(pairs, "item", "other", "shared", "weight") == expected


@pytest.mark.parametrize("tuning", [(12, 12, 16, 1), (3, 3, 6, 2), (32, 256, 64, 16)])
def test_top_overlaps_are_exact_regardless_of_tuning(
    spark, members, monkeypatch, tuning
):
    for name, value in zip(
        ("BUSY_ABOVE", "GIANT_ABOVE", "MAX_ASIDE", "MIN_CLASS_SIZE"), tuning
    ):
        monkeypatch.setattr(overlaps, name, value)
    expected = []
    for item in members:
        shared_by_item = {
            other: members[item] & members[other] for other in members if other != item
        }
        ranked = sorted(
            (-len(shared), sum(other + member for member in shared) % 7, other)
            for other, shared in shared_by_item.items()
        )
        expected += [
            (item, rank, other, -neg_count)
            for rank, (neg_count, _, other) in enumerate(ranked[:3], 1)
            if -neg_count >= 4
        ]
    actual = find_top_overlaps(
        _create_links_df(spark, members), 4, 3, [col("weight") % 7], totals=["weight"]
    )
    assert rows(actual, "item", "place", "other", "shared") == expected


def test_also_liked_lists_are_exact_and_scale_linearly_with_high_degree_readers(spark):
    """Eight readers rate all 20,000 books (400 million pairs). The last 12 score higher; disjoint pairs share a ninth reader."""
    num_books, book_id = 20_000, col("book_id")
    books = spark.range(num_books).selectExpr(
        "id AS book_id", "lpad(id, 10, '0') AS isbn10"
    )
    reader_id = explode(
        array(*(lit(-hub) for hub in range(1, 9)), floor(book_id / 2))
    ).alias("reader_id")
    score = (
        when(book_id >= num_books - 12, 5)
        .otherwise(4)
        .cast("decimal(2,1)")
        .alias("score")
    )
    ratings = books.select(book_id, reader_id, score).withColumn(
        "source_staging_rating_id", xxhash64(book_id, "reader_id")
    )
    with row_traffic(spark) as metrics:
        actual = rows(
            build_also_liked_lists(Model({"book": books, "rating": ratings}.get)),
            "seed_book_id",
            "place",
            "book_id",
        )
    assert actual == [
        (seed, rank, other)
        for seed in range(num_books)
        for rank, other in enumerate(
            [
                seed ^ 1,
                *(
                    top_id
                    for top_id in range(num_books - 12, num_books)
                    if top_id // 2 != seed // 2
                ),
            ][:10],
            1,
        )
    ]
    assert (
        metrics["shuffled"] + metrics["written"] < 15 * ratings.count()
        and metrics["read"] < 30 * ratings.count()
    )


def test_finds_all_frequent_itemsets(spark, as_if_large, members, monkeypatch):
    monkeypatch.setattr(overlaps, "BUSY_ABOVE", 5)
    expected = [
        (list(items), support)
        for size in (2, 3, 4)
        for items in combinations(members, size)
        if (support := len(set.intersection(*(members[item] for item in items)))) >= 8
    ]
    assert any(len(items) == 4 for items, _ in expected)
    assert rows(
        find_frequent_itemsets(_create_links_df(spark, members), 8, 4)
    ) == sorted(expected)


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(1000, 3000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(1, 300)),
        (999, 999),
    ]
    expected = {**dict.fromkeys(chain, 1000), **dict.fromkeys([500, *range(1, 300)], 1)}
    assert (
        dict(
            rows(
                connected_components(
                    create_inline_table(spark, edges, "a bigint, b bigint")
                )
            )
        )
        == expected
    )


def test_hop_distances_reach_end_of_long_chain(spark):
    edges = [(i + offset, i) for i in range(25) for offset in (0, 1)] + [
        (90, 90),
        (91, 90),
    ]
    distances = compute_hop_distances(
        create_inline_table(spark, edges, "book bigint, reader bigint"),
        "book",
        "reader",
        0,
    )
    assert rows(distances) == [(book, book) for book in range(26)]


def test_hop_distances_do_not_reshuffle_unreached_edges_each_iteration(spark):
    chain = create_inline_table(
        spark,
        [(i + offset, i) for i in range(10) for offset in (0, 1)],
        "book bigint, reader bigint",
    )
    edges = checkpoint(
        chain.union(spark.range(100, 50_100).selectExpr("id AS book", "id AS reader"))
    )
    with row_traffic(spark) as metrics:
        assert compute_hop_distances(edges, "book", "reader", 0).count() == 11
    assert metrics["shuffled"] + metrics["written"] < 2.1 * edges.count()


def test_k_core_prunes_long_chain_without_rewriting_dense_subgraph(spark):
    chain = create_inline_table(
        spark,
        [(book, book + offset) for book in range(100, 105) for offset in (-1, 0)],
        "book bigint, reader bigint",
    )
    edges = checkpoint(
        spark.range(10_000)
        .selectExpr("id div 100 AS book", "id % 100 AS reader")
        .union(chain)
    )
    with row_traffic(spark) as metrics:
        assert rows(find_k_core(edges, 2)) == [
            (side, node, 100) for side in ("book", "reader") for node in range(100)
        ]
    assert metrics["shuffled"] + metrics["written"] < 1.5 * edges.count()


def test_k_core_prunes_until_only_dense_subgraph_remains(spark):
    dense_edges = list(product(range(3), range(3)))
    chain_edges = [(book, book + offset) for book in range(3, 9) for offset in (-1, 0)]
    core = find_k_core(
        create_inline_table(
            spark, dense_edges + chain_edges, "book bigint, reader bigint"
        ),
        2,
    )
    assert rows(core) == [
        (side, node, 3) for side in ("book", "reader") for node in range(3)
    ]


def test_detects_planted_communities(spark):
    rng = random.Random(2)
    edges = {
        (reader % 4 * 15 + book, reader)
        for reader in range(400)
        for book in rng.sample(range(15), 4)
    }
    edges |= {(rng.randrange(60), reader) for reader in range(0, 400, 3)} | {
        (99, reader) for reader in range(300)
    }
    labels = detect_communities(
        create_inline_table(spark, edges, "book bigint, reader bigint"),
        "book",
        "reader",
    )
    books_by_community = defaultdict(list)
    for book, community in rows(labels.filter("book < 60"), "book", "community"):
        books_by_community[community].append(book)
    assert sorted(books_by_community.values()) == [
        list(range(start, start + 15)) for start in range(0, 60, 15)
    ]


def test_community_detection_runs_while_modularity_improves_and_returns_best_iteration(
    spark, monkeypatch
):
    # The iterations are stubbed: each labels all nodes with its iteration number, and the 22nd has the best modularity.
    modularity_scores = iter([*(i / 50 for i in range(22)), 0.1])
    iterations = count(1)
    edges = create_inline_table(spark, [(1, 1)], "book bigint, reader bigint")
    empty_df = create_inline_table(
        spark, [], "community bigint, partner bigint, ends bigint"
    )

    def fake_follow(graph, labels, source, target):
        return create_inline_table(
            spark,
            [(1, 1, next(iterations) if target == "book" else 0)],
            f"{target} long, degree long, community long",
        )

    monkeypatch.setattr(communities, "checkpoint", lambda df: df)
    monkeypatch.setattr(communities._Graph, "follow", fake_follow)
    monkeypatch.setattr(
        communities._Graph, "modularity", lambda graph, volumes: next(modularity_scores)
    )
    for method_name in ("traffic", "merges"):
        monkeypatch.setattr(communities._Graph, method_name, lambda *args: empty_df)
    assert rows(detect_communities(edges, "book", "reader"), "community") == [(22,)]


def test_table_is_scanned_twice_regardless_of_constraint_count(spark):
    df = write_table(
        spark.range(1000).selectExpr("id", "id % 10 AS digit", "string(id) AS name"),
        "numbers",
    )
    constraints = [Unique(name, "t", [name]) for name in df.columns] + [
        Check(name, "t", "id < 5") for name in "ab"
    ]
    with row_traffic(spark) as metrics:
        counts = rows(
            count_violations(
                {"t": df}.get,
                [*constraints, ForeignKey("link", "t", "digit", "t", "id")],
            )
        )
    assert [violation_count for _, _, violation_count in counts] == [
        995,
        995,
        0,
        10,
        0,
        0,
    ] and metrics["read"] == 2000


def test_unique_and_foreign_key_checks_on_same_columns_share_one_shuffle(spark):
    """The child has ids 0 to 999 with 0 to 2 duplicated; the parent has ids 2 to 999 with 995 to 999 duplicated."""
    tables = {"child": spark.range(1000).union(spark.range(3))}
    tables["parent"] = spark.range(2, 1000).union(spark.range(995, 1000))
    constraints = [
        *(Unique(name, name, ["id"]) for name in tables),
        ForeignKey("link", "child", "id", "parent"),
    ]
    with row_traffic(spark) as metrics:
        counts = dict(
            rows(
                count_violations(tables.get, constraints),
                "constraint_name",
                "violation_count",
            )
        )
    assert counts == {"child": 3, "parent": 5, "link": 4}
    assert metrics["shuffled"] < 2100


def test_top_candidates_sum_weights_and_apply_exclusions_for_hot_and_regular_keys(
    spark, as_if_large
):
    rng = random.Random(6)
    candidates = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(30), rng.randrange(1, 9))
        for _ in range(600)
    ]
    exclusions = {(0, 3), (5, 4), (99, 1)}
    totals = defaultdict(Counter)
    for owner, item, weight in candidates:
        if (owner, item) not in exclusions:
            totals[owner][item] += weight
    expected = [
        (owner, rank, *entry)
        for owner, items in sorted(totals.items())
        for rank, entry in enumerate(
            sorted(items.items(), key=lambda entry: (-entry[1], entry[0]))[:3], start=1
        )
    ]

    df = create_inline_table(
        spark, [*candidates, *exclusions], "owner bigint, item bigint, amount bigint"
    )
    entry = when(col("amount").isNull(), make_exclusion("item")).otherwise(
        make_candidate("item", "amount")
    )
    hot_keys = HotKeys.find(df, "owner")
    top_candidates = select_top_candidates(
        df.select("owner", array(entry).alias("offers")), hot_keys, 3
    )
    assert (
        hot_keys
        and rows(top_candidates, "owner", "place", "candidate", "weight") == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10mb"])
def test_candidate_partition_count_scales_with_history_size(spark, broadcast_limit):
    history = spark.range(0, 1_600_000, 1, 2).selectExpr(
        "id AS reader_id", "id % 1000 AS book_id", "true AS liked"
    )
    also_liked = spark.range(900).select(
        col("id").alias("book_id"), array(make_candidate("id", "id")).alias("offers")
    )
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, conf):
        candidates = generate_candidates_from_history(history, also_liked).withColumn(
            "task", spark_partition_id()
        )
        _, partition_sizes, entry_counts = zip(
            *rows(candidates.groupBy("task").agg(F.count("*"), F.sum(F.size("offers"))))
        )
    assert (sum(partition_sizes), sum(entry_counts)) == (
        1_600_000,
        1_600_000 + 1_440_000,
    )
    assert max(partition_sizes) < 300_000


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_partition_count_scales_with_candidate_count(spark, as_if_large, hot_rows):
    """8,000 owners have 1,000 candidates each, with the session set to only two shuffle partitions."""
    df = spark.range(-hot_rows, 8_000).select(greatest("id", lit(0)).alias("owner"))
    candidates = expr(
        "transform(sequence(1L, 1000L), item -> struct(item AS candidate, item AS weight))"
    )
    hot_keys = HotKeys.find(df, "owner")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        top_candidates = select_top_candidates(
            df.withColumn("offers", candidates), hot_keys, 1
        )
        actual = rows(top_candidates.select("owner", "candidate", spark_partition_id()))
    assert bool(hot_keys) == bool(hot_rows)
    assert [row[:2] for row in actual] == [(owner, 1000) for owner in range(8_000)]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 700


def test_recommendation_partition_count_scales_with_reader_count(spark):
    """4,000 readers like the same book, which has 1,000 candidates, and each has already rated the top candidate."""
    ratings_expr = "inline(array(struct(0L AS book_id, 5 AS score), struct(1000L AS book_id, 2 AS score)))"
    ratings = spark.range(4_000).selectExpr("id AS reader_id", ratings_expr)
    also_liked = spark.range(1, 1001).selectExpr(
        "0L AS seed_book_id", "id AS book_id", "id AS shared_positive_readers"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        actual = rows(
            recommend_from_lists(ratings, also_liked, 1).select(
                "reader_id", "book_id", spark_partition_id()
            )
        )
    assert [row[:2] for row in actual] == [(reader, 999) for reader in range(4_000)]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 700


def test_constraints_ignore_nulls_and_count_violating_keys_or_rows(spark):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (7, None),
        (7, None),
        (None, "b"),
        (None, "b"),
    ]
    tables = {
        "child": create_inline_table(spark, child_rows, "id bigint, name string"),
        "parent": spark.range(3),
    }
    constraints = [
        Unique("pair", "child", ["id", "name"]),
        Unique("name", "child", ["name"]),
        ForeignKey("parent", "child", "id", "parent"),
        Check("small", "child", "id < 5"),
        Check("never broken", "parent", "id >= 0"),
    ]
    counts = dict(
        rows(
            count_violations(tables.get, constraints),
            "constraint_name",
            "violation_count",
        )
    )
    assert counts == {"pair": 1, "name": 2, "parent": 2, "small": 2, "never broken": 0}


def test_hot_key_sampling_is_cached_across_joins(spark, as_if_large):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup = spark.range(2).toDF("key")
    matched = lookup_join(df, lookup, "key", spread_by="id")
    with row_traffic(spark) as metrics:
        unmatched = lookup_join(df, lookup, "key", spread_by="id", how="left_anti")
    assert not metrics.total()
    assert (matched.count(), unmatched.count()) == (1001, 1999)
    assert HotKeys.find(df, "key") and not HotKeys.find(df, "id")
