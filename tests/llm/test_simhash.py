"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bindery.llm import queries
from bindery.llm.documents import read_table
from bindery.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_fingerprint_components,
    near_duplicate_classes,
)
from bindery.sources.scratch import Scratch
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sort_rows, row_traffic, rows


def compute_reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]


def compute_expected_clusters(docs):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in docs
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def build_corpus():
    original = generate_text(1, 400)
    return [
        *(
            (doc_id, f"{original} {generate_text(doc_id, doc_id)}")
            for doc_id in range(40)
        ),
        *make_edge_case_documents(),
    ]


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, as_if_large
):
    actual = rows(near_duplicate_classes(create_documents_df(spark, build_corpus())))
    assert sort_rows(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == sort_rows(compute_expected_clusters(build_corpus()))


@pytest.mark.parametrize("links", [2, 3, 4])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 9, 40])
def test_pairs_within_distance_share_blocking_key_and_pass_chain_filter(
    distance, links
):
    ring = SegmentRing(distance, links)
    rng = random.Random(distance)
    bit_counts = [rng.randint(0, distance + 2) for _ in range(5000)]
    xor_diffs = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(64), bit_count))
            for bit_count in bit_counts
        ],
        np.uint64,
    )
    matched = set()
    for start, mask in ring.keys():
        candidates = np.flatnonzero(xor_diffs & np.uint64(mask % 2**64) == 0)
        matched.update(
            candidates[
                ring.close(xor_diffs[candidates], np.full(len(candidates), start))
            ]
        )
    assert matched == {
        index for index, bit_count in enumerate(bit_counts) if bit_count <= distance
    }


def test_blocking_keys_grow_with_corpus_to_limit_collisions():
    assert [
        SegmentRing.sized_for(size, 4).links for size in (0, 10**8, 10**11, 10**14)
    ] == [2, 2, 3, 4]
    assert (
        SegmentRing.sized_for(10**11, 4).work(10**11) < SegmentRing(4).work(10**11) / 20
    )
    assert SegmentRing.sized_for(10**11, 0).keys() == [(0, -1)]


@pytest.mark.parametrize("links", [2, 3])
def test_tiling_large_buckets_preserves_connected_components(spark, links):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(0, 7)))
        for _ in range(900)
    }
    fingerprints_df = create_inline_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    with Scratch(spark) as scratch:
        actual = rows(
            find_fingerprint_components(
                fingerprints_df, SegmentRing(4, links), 12, scratch
            )
        )
    assert find_connected_components(fingerprints, actual) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )


def test_dense_cluster_has_linear_shuffle_cost(spark):
    """All 8,192 fingerprints share most buckets. Comparing their 64 tiles pairwise would replicate each over 700 times."""
    fingerprints_df = spark.range(1 << 13).toDF("fingerprint")
    with Scratch(spark) as scratch, row_traffic(spark) as row_metrics:
        assert rows(
            find_fingerprint_components(fingerprints_df, SegmentRing(4), 128, scratch)
            .groupBy("component")
            .count()
        ) == [(0, 1 << 13)]
    assert row_metrics["shuffled"] < 100 * fingerprints_df.count()


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = create_documents_df(spark, build_corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, cluster_id in compute_expected_clusters(build_corpus())
        if doc_id == cluster_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (doc_id, compute_reference_simhash(text))
        for doc_id, text in rows(deduplicated_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    expected = compute_expected_clusters(
        rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    assert rows(queries.simhash_near_duplicates(spark, corpus_dir)) == [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]
