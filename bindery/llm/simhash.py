"""Near-duplicate detection using SimHash, with candidate pairs pruned by the pigeonring principle.

The 64 bits form a ring of m = t + 1 segments. If two fingerprints differ in at most t bits, there is a
segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin and Xiao,
"Pigeonring", VLDB 2018). The blocking key uses the first two segments of that chain, which differ in zero
bits and at most one bit respectively. Longer chains prune candidates within a bucket before the full Hamming
check. With billions of fingerprints, two-segment keys would often collide by chance, so keys use more segments.

Exact duplicates share a fingerprint and are searched once, and tasks return only a spanning forest of their
edges. An oversized bucket is first searched tile by tile, which connects most of a near-duplicate cluster.
Only fingerprints outside its largest component are then compared with all its tiles. Connectivity is preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from bindery.llm.batches import (
    split_batches,
    align_batches_to_groups,
    build_output_schema,
)
from bindery.llm.documents import (
    join_by_key,
    to_keyed_rows,
    row_key,
    text_bytes,
    drop_rows_by_key,
)
from bindery.operators.graphs import connected_components
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.sources.scratch import Scratch, write_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIZE = 1024
# Number of parts per segment. A blocking key excludes one part for each bit that may differ in its chain.
_PARTS = 4
# Approximate cost of shuffling one key, measured in pairwise comparisons.
_PAIRS_PER_KEY = 64
# Each key is an expression in the query plan, so chains stop growing before the key count exceeds this limit.
_MAX_KEYS = 1024
_SHINGLES_PER_VOTE = 1 << 15


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its component).

    Fingerprints match if they differ in at most ``max_distance`` bits, and matches are grouped
    transitively. A text shorter than a shingle is treated as one shingle; null and blank texts have
    fingerprint zero. Null ids never identify a component. ``tile_size`` only affects work distribution.
    """
    classes = _compute_duplicate_classes(docs, shingle_words, max_distance, tile_size)
    return classes.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate class, preserving all columns.

    Duplicate rows are kept once. A row with a null id is kept only if its class has no non-null id.
    """
    classes = _compute_duplicate_classes(docs, shingle_words, max_distance, TILE_SIZE)
    key_counts = classes.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    affected_keys = write_table(
        key_counts.filter("NOT stays OR count > 1"), "duplicates"
    )
    unaffected_docs = drop_rows_by_key(docs, affected_keys)
    duplicate_keys = affected_keys.filter("stays").select("key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = join_by_key(to_keyed_rows(docs), duplicate_keys)
    return unaffected_docs.union(
        first_per_group(
            duplicates, ["key"], [xxhash64(col("row").cast("string"))]
        ).select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


class SegmentRing:
    """Fingerprint segment masks for a maximum Hamming distance and blocking keys of ``chain_length`` segments."""

    def __init__(self, max_distance: int, chain_length: int = 2):
        if not 0 <= max_distance < 64:
            raise ValueError("max_distance must be from 0 to 63")
        self.max_distance = max_distance
        self.size = max_distance + 1
        self.links = min(chain_length, self.size)
        self._segments = np.array_split(np.arange(64), self.size) * 2
        self._chains = {
            length: np.array(
                [
                    _build_bit_mask(*self._segments[start : start + length])
                    for start in range(self.size)
                ]
            )
            for length in range(1, self.size + 1)
        }

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> SegmentRing:
        """Return the cheapest ring for ``n_fingerprints`` distinct fingerprints. All rings find the same matches."""
        ring = cls(max_distance)
        while True:
            candidate = cls(max_distance, ring.links + 1)
            if len(candidate.keys()) > _MAX_KEYS or candidate.work(
                n_fingerprints
            ) >= ring.work(n_fingerprints):
                return ring
            ring = candidate

    def work(self, n_fingerprints: int) -> float:
        """Estimate the cost per random fingerprint, in comparisons, of key shuffling and chance collisions."""
        widths = [(mask % 2**64).bit_count() for _, mask in self.keys()]
        return sum(
            _PAIRS_PER_KEY + n_fingerprints / 2 ** (width + 1) for width in widths
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (start segment, signed mask) pairs. Matching fingerprints are equal under at least one mask."""
        keys = []
        for start in range(self.size):
            first_segment, *later_segments = self._segments[start : start + self.links]
            parts = [
                part
                for segment in later_segments
                for part in np.array_split(segment, _PARTS)
            ]
            for excluded in combinations(range(len(parts)), len(later_segments)):
                # Each segment allows one more differing bit, so the n-th cannot precede the n-th later segment.
                if all(
                    part_index // _PARTS >= diff_index
                    for diff_index, part_index in enumerate(excluded)
                ):
                    included_parts = (
                        part
                        for part_index, part in enumerate(parts)
                        if part_index not in excluded
                    )
                    keys.append(
                        (
                            start,
                            int(
                                _build_bit_mask(first_segment, *included_parts).astype(
                                    np.int64
                                )
                            ),
                        )
                    )
        return keys

    def close(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs that pass the chain filters from ``starts`` and the Hamming check."""
        candidates = np.arange(len(differences))
        for length in range(2, self.size):
            chain_distances = np.bitwise_count(
                differences[candidates] & self._chains[length][starts[candidates]]
            )
            candidates = candidates[
                chain_distances <= length * self.max_distance // self.size
            ]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]


def find_fingerprint_components(
    fingerprints: DataFrame, ring: SegmentRing, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` that matches at least one other."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return scratch.table(
            connected_components(edges).toDF("fingerprint", "component"), "components"
        )

    blocking_keys = [
        struct(
            lit(start).alias("start"),
            xxhash64(lit(key_index), col("fingerprint").bitwiseAND(mask)).alias(
                "bucket"
            ),
        )
        for key_index, (start, mask) in enumerate(ring.keys())
    ]
    entries = fingerprints.select("fingerprint", inline(array(blocking_keys)))
    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = scratch.table(tile_counts.filter("tiles > 1"), "crowded-buckets")
    tiled = lookup_join(
        entries, skewed_buckets, "bucket", spread_by="fingerprint", how="left"
    ).fillna(1, ["tiles"])
    initial_columns = {
        "cell": xxhash64("bucket", _assign_tile("tiles")),
        "component": col("fingerprint"),
    }
    components = compute_components(
        _find_component_merges(tiled.withColumns(initial_columns), ring)
    )
    if skewed_buckets.isEmpty():
        return components

    skewed_rows = tiled.filter("tiles > 1").join(components, "fingerprint", "left")
    skewed_rows = scratch.table(
        skewed_rows.withColumn("component", coalesce("component", "fingerprint")),
        "crowd",
    )
    return compute_components(
        components.union(
            _find_component_merges(
                _build_cross_tile_cells(skewed_rows, tile_size, scratch), ring
            )
        )
    )


def _build_cross_tile_cells(
    skewed_rows: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Build a ``cell`` pairing each tile of outliers (rows outside the largest component) with each bucket tile."""
    component_sizes = skewed_rows.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("stray_tiles"),
    )
    candidates = lookup_join(
        skewed_rows,
        scratch.table(buckets.filter("stray_tiles > 0"), "strays"),
        "bucket",
        "fingerprint",
    )

    def replicate_per_tile(df: DataFrame, tile_count_column: str) -> DataFrame:
        return df.withColumn(
            "tile", explode(sequence(lit(0), col(tile_count_column) - 1))
        )

    outliers = replicate_per_tile(candidates.filter("component <> largest"), "tiles")
    outliers = outliers.withColumn(
        "cell", xxhash64("bucket", _assign_tile("stray_tiles"), "tile")
    )
    all_candidates = replicate_per_tile(candidates, "stray_tiles")
    return outliers.union(
        all_candidates.withColumn(
            "cell", xxhash64("bucket", "tile", _assign_tile("tiles"))
        )
    )


def _assign_tile(tile_count_column: str) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), tile_count_column)


def _find_component_merges(entries: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return a spanning forest over ``component`` values, built from the matches within each ``cell``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in align_batches_to_groups(batches, "cell"):
            cells, starts, fingerprints, components = (
                column.to_numpy() for column in table.columns
            )
            _, first_indices, inverse_indices = np.unique(
                components, return_index=True, return_inverse=True
            )
            roots = _update_roots(
                ring,
                fingerprints.view(np.uint64),
                starts,
                cells,
                first_indices[inverse_indices],
            )
            merged = first_indices[roots[first_indices] != first_indices]
            yield pa.record_batch(
                {"component": components[merged], "root": components[roots[merged]]}
            )

    partitioned = entries.select(
        "cell", "start", "fingerprint", "component"
    ).repartition("cell")
    return partitioned.sortWithinPartitions("cell", "fingerprint").mapInArrow(
        find_edges, "component long, root long"
    )


def _compute_duplicate_classes(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its class representative as ``first``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            fingerprints = [
                compute_fingerprint(text, shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": chunk["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(row_key(), text_bytes())
    schema = build_output_schema(texts, "key", "fingerprint long")
    with Scratch(docs.sparkSession) as scratch:
        doc_fingerprints = scratch.table(
            texts.mapInArrow(fingerprint_batches, schema), "fingerprints"
        )
        distinct = scratch.table(
            doc_fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
        )
        components = find_fingerprint_components(
            distinct,
            SegmentRing.sized_for(distinct.count(), max_distance),
            tile_size,
            scratch,
        )
        members = lookup_join(
            doc_fingerprints, components, "fingerprint", spread_by="key", how="left"
        )
        members = scratch.result(
            members.withColumn("component", coalesce("component", "fingerprint")),
            "members",
        )
        min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        representatives = scratch.result(
            members.groupBy("component").agg(min_key.alias("first")), "firsts"
        )
    return lookup_join(members, representatives, "component", spread_by="key")


def _update_roots(
    ring: SegmentRing,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    cells: np.ndarray,
    roots: np.ndarray,
) -> np.ndarray:
    """Run union-find on the matches within cells. ``roots`` holds the lowest index in each fingerprint's component."""
    left = np.arange(len(fingerprints))
    cell_ends = np.searchsorted(cells, cells, side="right")
    for offset in count(1):
        left = left[left + offset < cell_ends[left]]
        if not len(left):
            return roots
        unmerged = left[roots[left] != roots[left + offset]]
        matched = unmerged[
            ring.close(
                fingerprints[unmerged] ^ fingerprints[unmerged + offset],
                starts[unmerged],
            )
        ]
        while len(matched):
            left_roots = roots[matched]
            right_roots = roots[matched + offset]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(roots, compressed_roots := roots[roots]):
                roots = compressed_roots
            matched = matched[roots[matched] != roots[matched + offset]]


def _build_bit_mask(*bit_positions: np.ndarray) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in np.concatenate(bit_positions).tolist()))
