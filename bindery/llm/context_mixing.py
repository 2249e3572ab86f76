"""A byte-level language model based on online logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. One predictor per context order maps the preceding bytes and the leading bits
of the current byte to a pair of bit counts. A gate selects a weight set by bit position and by the number of
observations in the higher-order contexts, and mixes the predictors' log-odds. An adaptive probability map
then refines the result.

Training is online: each batch is predicted with the current counts, the weights and the map are updated from
the prediction error, and only then is the batch added to the counts. Corpus shards are trained in parallel;
their counts are summed and their weights averaged.

Counts are keyed by order and exact context bytes, so contexts never collide. They are stored in a table
because they grow with the corpus. Scoring joins that table to the distinct events in the texts to compute
each event's cost in bits. Costs for a bounded number of the most frequent events are broadcast and looked up
during the scan; the remaining events get their costs through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from bindery.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    build_list_array,
    lengths_to_offsets,
    build_output_schema,
)
from bindery.llm.copies import assign_row_identities
from bindery.llm.unigrams import select_most_frequent
from bindery.operators.joins import broadcast_if_small, lookup_join
from bindery.session import choose_partition_count
from bindery.sources.scratch import Scratch
from bindery.sources.tables import create_inline_table

CONTEXT_ORDERS = (0, 1, 2, 3, 4)
MAX_FREQUENT_EVENTS = 1 << 19
SHARD_BYTES = 32 << 20
_MIN_SHARDS = 8

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, the other is its predicted end marker.
_PAD, _END = 0xFF, 0xFE
_PADDING = bytes([_PAD] * 7)
# Lookup tables by byte value and bit position: the preceding bits prefixed with a 1, and the bit itself.
_BIT_TREE_NODES = ((np.arange(256, 512)[:, None] >> np.arange(8, 0, -1))).astype(
    np.int32
)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int32)
# For each order: the mask that extracts the n-gram from an event, and the tag that identifies the order.
_NGRAM_MASKS_AND_TAGS = [
    ((1 << 8 * order + 8) - 1, order << 56) for order in CONTEXT_ORDERS
]
_EMPTY_ARRAY = np.zeros(0, np.int64)

_PRIOR = np.float32(0.3)
_CONFIDENCE_THRESHOLDS = (3, 12, 60)
_NUM_GATES = (len(CONTEXT_ORDERS) + len(_CONFIDENCE_THRESHOLDS) + 1) * 8
_MAX_LEVEL = 12
_NUM_CELLS = 256 * (2 * _MAX_LEVEL + 1)
_LEARNING_RATE = 0.05
_FIRST_BATCH_BYTES = 1 << 10
_EVENTS_PER_STEP = 2048
_EVENTS_PER_LOOKUP = 32 * _EVENTS_PER_STEP
_EVENTS_PER_BLOCK = 1 << 18
_NGRAMS_PER_OUTPUT_BATCH = 1 << 16
# Shards emit their weights as fixed-point integers so that the sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1 << 16


class Prediction(NamedTuple):
    """Intermediate values and model outputs for a batch of bytes, with one entry per bit."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


class CorpusModel(NamedTuple):
    """The model merged from all shards: a table with the ``count`` of each ``gram``, and the mixer parameters."""

    counts: DataFrame
    parameters: np.ndarray


class NgramCounts:
    """Exact counts of n-grams, each packed into an integer as its order, its context bytes and the next byte.

    After sorting, n-grams that share a context and the leading bits of the next byte are contiguous, so each bit
    count is the difference of two prefix sums.
    """

    def __init__(
        self, ngrams: np.ndarray = _EMPTY_ARRAY, counts: np.ndarray = _EMPTY_ARRAY
    ):
        sort_indices = np.argsort(ngrams, kind="stable")
        is_run_end = np.diff(ngrams[sort_indices], append=-1) != 0
        self.grams = ngrams[sort_indices[is_run_end]]
        self._totals = np.append(0, counts[sort_indices].cumsum()[is_run_end])

    def times(self) -> np.ndarray:
        """Return the count of each n-gram in ``grams``."""
        return np.diff(self._totals)

    def plus(self, events: np.ndarray, event_counts: np.ndarray) -> NgramCounts:
        """Return a copy with the n-grams of ``events`` added, weighted by ``event_counts``."""
        added = NgramCounts(
            _events_to_ngrams(events).ravel(),
            np.tile(event_counts, len(CONTEXT_ORDERS)),
        )
        return NgramCounts(
            np.append(self.grams, added.grams), np.append(self.times(), added.times())
        )

    def of_bits(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones observed in the context of each order, event and bit."""
        ngrams, inverse_indices = np.unique_inverse(_events_to_ngrams(events))
        counts = np.empty((len(ngrams), 8, 2), np.float32)
        low = self._below(ngrams & ~0xFF)
        high = self._below((ngrams | 0xFF) + 1)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self._below((ngrams >> shift | 1) << shift)
            is_one = ngrams >> shift & 1
            counts[:, bit, 0], counts[:, bit, 1] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse_indices, axis=0)

    def _below(self, ngrams: np.ndarray) -> np.ndarray:
        return self._totals[np.searchsorted(self.grams, ngrams)]


class ContextMixer:
    """The task-local model. An *event* is an integer with the target byte in its low bits and its context above."""

    def __init__(
        self, counts: NgramCounts | None = None, parameters: np.ndarray | None = None
    ):
        n_weights = len(CONTEXT_ORDERS) * _NUM_GATES
        self.counts = NgramCounts() if counts is None else counts
        initial_parameters = np.append(
            np.full(n_weights, 1 / len(CONTEXT_ORDERS)), np.zeros(_NUM_CELLS)
        )
        self.parameters = (
            initial_parameters if parameters is None else parameters
        ).astype(np.float32)
        self._weights, self._refinements = (
            self.parameters[:n_weights].reshape(len(CONTEXT_ORDERS), _NUM_GATES),
            self.parameters[n_weights:],
        )
        self._squared_gradients = np.full(len(self.parameters), 1e-6)

    def predict(self, events: np.ndarray) -> Prediction:
        """Predict the log-odds that each bit of each event is 1, before and after refinement."""
        return self._mix(events, self.counts.of_bits(events))

    def learn(self, events: np.ndarray) -> None:
        """Train on one batch: update the parameters with mini-batch AdaGrad, then update the counts."""
        events, event_counts = np.unique_counts(events)
        permutation = np.random.default_rng(len(events)).permutation(len(events))
        for indices, prediction in zip(
            _iter_chunks(permutation), self._predict_in_steps(events[permutation])
        ):
            bits, sample_weights = _BYTE_BITS[events[indices] & 0xFF], event_counts[
                indices, None
            ].astype(np.float32)
            normalized_weights = sample_weights / sample_weights.sum()
            mixing_error, final_error = (
                (bits - _sigmoid(log_odds)) * normalized_weights
                for log_odds in (prediction.mixed, prediction.refined)
            )
            gate_gradients = [
                np.bincount(
                    prediction.gates.ravel(),
                    (inputs * mixing_error).ravel(),
                    _NUM_GATES,
                )
                for inputs in prediction.inputs
            ]
            gradient = np.concatenate(
                [
                    *gate_gradients,
                    np.bincount(
                        prediction.cells.ravel(), final_error.ravel(), _NUM_CELLS
                    ),
                ]
            )
            self._squared_gradients += gradient**2
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )
        self.counts = self.counts.plus(events, event_counts)

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event in bits."""
        log_odds = np.concatenate(
            [prediction.refined for prediction in self._predict_in_steps(events)]
        )
        error_log_odds = log_odds * (1 - 2 * _BYTE_BITS[events & 0xFF]).astype(
            np.float32
        )
        return np.log1p(np.exp(error_log_odds)).sum(
            axis=1, dtype=np.float64
        ) / math.log(2)

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length of each text in bits, including its end marker."""
        totals = np.zeros(len(texts))
        for unique_events, inverse_indices, text_indices in _iter_indexed_events(texts):
            totals += np.bincount(
                text_indices,
                self.costs(unique_events).take(inverse_indices),
                len(texts),
            )
        return totals

    def _predict_in_steps(self, events: np.ndarray) -> Iterator[Prediction]:
        """Lazily predict each mini-batch with the current weights. One count lookup serves many mini-batches."""
        for lookup_batch in _iter_chunks(events, _EVENTS_PER_LOOKUP):
            counts = self.counts.of_bits(lookup_batch)
            for start in range(0, len(lookup_batch), _EVENTS_PER_STEP):
                step_slice = slice(start, start + _EVENTS_PER_STEP)
                yield self._mix(lookup_batch[step_slice], counts[:, step_slice])

    def _mix(self, events: np.ndarray, counts: np.ndarray) -> Prediction:
        nodes = _BIT_TREE_NODES[events & 0xFF]
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        totals = zeros + ones

        confidence = (totals > 0).sum(axis=0, dtype=np.uint8)
        for threshold in _CONFIDENCE_THRESHOLDS:
            confidence += totals[-1] >= threshold
        gates = confidence * 8 + np.arange(8)
        mixed = (
            (self._weights.take(gates, axis=1) * inputs)
            .sum(axis=0)
            .clip(-2 * _MAX_LEVEL, 2 * _MAX_LEVEL)
        )
        cells = (
            np.rint(mixed.clip(-_MAX_LEVEL, _MAX_LEVEL)).astype(np.int64) + _MAX_LEVEL
        ) * 256 + nodes
        return Prediction(
            inputs, gates, mixed, cells, mixed + self._refinements.take(cells)
        )


def iter_event_batches(
    texts: Iterable[bytes], batch_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the events of ``texts`` in batches growing from ``batch_bytes`` to a few MB. A text may span batches."""
    buffer = bytearray()
    for text in texts:
        buffer += _PADDING + text + bytes([_END])
        while len(buffer) >= batch_bytes + len(_PADDING):
            yield _extract_events(buffer[: batch_bytes + len(_PADDING)])
            del buffer[:batch_bytes]
            batch_bytes = min(batch_bytes + batch_bytes // 2, 2 * CHUNK_BYTES)
    if len(buffer) > len(_PADDING):
        yield _extract_events(buffer)


def build_training_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Partition ``text``, cast to binary, into shards of about ``shard_bytes`` sorted by a ``key`` hash (``draw``).

    If a row has enough duplicates to fill a shard, each copy gets its own hash to avoid skew.
    """
    hashed = texts.select(xxhash64("key").alias("draw"), col("text").cast("binary"))
    with Scratch(texts.sparkSession) as scratch:
        sizes = hashed.groupBy("draw").agg(
            F.sum(length("text") + 1).alias("size"), count("*").alias("copies")
        )
        sizes = scratch.table(sizes, "draw-sizes")
        n_shards = max(
            _MIN_SHARDS,
            math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / shard_bytes),
        )
        hot_keys = sizes.filter(
            (col("size") > shard_bytes) & (col("copies") > 1)
        ).select("draw")
        if not hot_keys.isEmpty():
            hot_keys = broadcast_if_small(scratch.result(hot_keys, "crowded-draws"))
            regular_rows, skewed_rows = (
                hashed.join(hot_keys, "draw", how) for how in ("left_anti", "left_semi")
            )
            hashed = regular_rows.union(
                assign_row_identities(
                    skewed_rows.select(struct("*").alias("row"))
                ).select("identity", "row.text")
            )
    return hashed.repartitionById(
        n_shards, pmod("draw", lit(n_shards)).cast("int")
    ).sortWithinPartitions("draw")


def train(
    texts: DataFrame, scratch: Scratch, shard_bytes: int = SHARD_BYTES
) -> CorpusModel:
    """Train on every ``text`` (valid UTF-8). Sharding and ordering by a hash of ``key`` makes this deterministic."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n_events = ContextMixer(), 0
        stream = (
            text
            for chunk in split_batches(batches)
            for text in chunk["text"].to_pylist()
        )
        for events in iter_event_batches(stream, _FIRST_BATCH_BYTES):
            model.learn(events)
            n_events += len(events)
        for columns in zip(
            *(
                _iter_chunks(values, _NGRAMS_PER_OUTPUT_BATCH)
                for values in (model.counts.grams, model.counts.times())
            )
        ):
            yield pa.record_batch(list(columns), ["gram", "count"])
        # N-grams are never negative, so negative keys hold the weighted parameters, followed by the shard weight.
        shard_weight = math.ceil(n_events / 1024)
        weighted_parameters = (
            np.append(
                np.rint(model.parameters * _FIXED_POINT_SCALE).astype(np.int64), 1
            )
            * shard_weight
        )
        yield pa.record_batch(
            [np.arange(-len(weighted_parameters), 0), weighted_parameters],
            ["gram", "count"],
        )

    schema = "gram long, count long"
    if texts.isEmpty():
        return CorpusModel(
            create_inline_table(texts.sparkSession, [], schema),
            ContextMixer().parameters,
        )
    shard_outputs = build_training_shards(texts, shard_bytes).mapInArrow(
        train_shard, schema
    )
    totals = scratch.table(
        shard_outputs.groupBy("gram").agg(F.sum("count").alias("count")), "gram-counts"
    )
    parameter_sums = (
        totals.filter("gram < 0").toArrow().sort_by("gram")["count"].to_numpy()
    )
    return CorpusModel(
        totals.filter("gram >= 0"),
        parameter_sums[:-1] / parameter_sums[-1] / _FIXED_POINT_SCALE,
    )


def compute_code_lengths(
    texts: DataFrame, model: CorpusModel, max_frequent_events: int = MAX_FREQUENT_EVENTS
) -> DataFrame:
    """Return the ``key``, ``n_bytes`` and ``bits`` of each ``text``, scored independently with the frozen model.

    ``max_frequent_events`` only controls which costs are broadcast rather than joined; it does not change them.
    """
    with Scratch(texts.sparkSession) as scratch:
        events = scratch.table(_count_events(texts), "event-counts")
        costs = scratch.table(_compute_event_costs(events, model), "event-costs")
        frequent_costs = (
            select_most_frequent(costs, max_frequent_events)
            .select("event", "cost")
            .toArrow()
            .sort_by("event")
        )
        partial_scores = scratch.table(
            _look_up_frequent_events(texts, frequent_costs), "frequent-event-bits"
        )

        rare_events = partial_scores.filter(F.size("rare") > 0).select("key", "rare")
        exploded_all, exploded_deduped = (
            df.select("key", explode("rare").alias("event"))
            for df in (rare_events, rare_events.distinct())
        )
        rare_costs = lookup_join(
            exploded_deduped,
            costs.select("event", "cost"),
            "event",
            spread_by="key",
            like=exploded_all,
        )
        scores = partial_scores.join(
            rare_costs.groupBy("key").agg(F.sum("cost").alias("rest")), "key", "left"
        )
        bits = col("bits") + coalesce("rest", lit(0.0))
        return scratch.result(
            scores.select("key", "n_bytes", bits.alias("bits")), "code-lengths"
        )


def _count_events(texts: DataFrame) -> DataFrame:
    def count_partition_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stream = (
            text
            for chunk in split_batches(batches)
            for text in chunk["text"].to_pylist()
        )
        for events in iter_event_batches(stream, 2 * CHUNK_BYTES):
            yield pa.record_batch(
                pa.array(events).value_counts().flatten(), ["event", "count"]
            )

    counts = texts.select(col("text").cast("binary")).mapInArrow(
        count_partition_events, "event long, count long"
    )
    return counts.groupBy("event").agg(F.sum("count").alias("count"))


def _compute_event_costs(events: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each ``event`` with its ``count`` and ``cost``. Each block of events loads only its contexts' counts."""
    parameters = model.parameters

    def score_block(block: pa.Table) -> pa.Table:
        event_counts, ngram_counts = (
            block.select([column, "count"]).drop_null() for column in ("event", "gram")
        )
        mixer = ContextMixer(
            NgramCounts(
                ngram_counts["gram"].to_numpy(), ngram_counts["count"].to_numpy()
            ),
            parameters,
        )
        return event_counts.append_column(
            "cost", pa.array(mixer.costs(event_counts["event"].to_numpy()))
        )

    # Events that share all but the longest context (at most 65,536) go to the same block and reuse its counts.
    n_blocks = max(
        choose_partition_count(events), math.ceil(events.count() / _EVENTS_PER_BLOCK)
    )
    contexts = [
        col("event").bitwiseAND(mask & ~0xFF).bitwiseOR(tag)
        for mask, tag in _NGRAM_MASKS_AND_TAGS
    ]
    block_events = events.withColumn(
        "block", pmod(xxhash64(contexts[-2]), lit(n_blocks))
    )
    block_contexts = block_events.select(
        "block", explode(array(contexts)).alias("context")
    ).distinct()
    counts = block_contexts.join(
        model.counts.withColumn("context", col("gram").bitwiseAND(~0xFF)), "context"
    )
    events_and_counts = block_events.unionByName(
        counts.drop("context"), allowMissingColumns=True
    )
    return events_and_counts.groupBy("block").applyInArrow(
        score_block, "event long, count long, cost double"
    )


def _look_up_frequent_events(texts: DataFrame, frequent_costs: pa.Table) -> DataFrame:
    """Return each text's ``n_bytes``, the total ``bits`` of its frequent events, and its remaining ``rare`` events.

    ``frequent_costs`` must be sorted by event.
    """
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(frequent_costs)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A sentinel larger than any event keeps the binary search results in bounds.
        frequent_events = np.append(
            broadcast_costs.value["event"].to_numpy(), np.iinfo(np.int64).max
        )
        costs = np.append(broadcast_costs.value["cost"].to_numpy(), 0)
        for chunk in split_batches(batches):
            chunk_texts = chunk["text"].cast(pa.binary()).to_pylist()
            bits = np.zeros(len(chunk_texts))
            n_rare = np.zeros(len(chunk_texts), np.int64)
            rare_events = []
            for unique_events, inverse_indices, text_indices in _iter_indexed_events(
                chunk_texts
            ):
                lookup_indices = np.searchsorted(frequent_events, unique_events)
                is_frequent = frequent_events[lookup_indices] == unique_events
                bits += np.bincount(
                    text_indices,
                    np.where(is_frequent, costs[lookup_indices], 0).take(
                        inverse_indices
                    ),
                    len(chunk_texts),
                )
                is_rare = ~is_frequent.take(inverse_indices)
                n_rare += np.bincount(text_indices[is_rare], minlength=len(chunk_texts))
                rare_events.append(unique_events[inverse_indices[is_rare]])
            rare_lists = build_list_array(
                np.concatenate(rare_events), lengths_to_offsets(n_rare)
            )
            yield pa.record_batch(
                [chunk["key"], list(map(len, chunk_texts)), bits, rare_lists],
                schema.names,
            )

    schema = build_output_schema(
        texts, "key", "n_bytes long, bits double, rare array<long>"
    )
    return texts.mapInArrow(score_partition, schema)


def _iter_indexed_events(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield dictionary-encoded batches: the unique events, and each event's dictionary index and text index."""
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    batch_start = 0
    for events in iter_event_batches(texts, 2 * CHUNK_BYTES):
        encoded = pa.array(events).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(text_offsets.clip(batch_start, batch_start + len(events))),
        )
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), text_indices
        batch_start += len(events)


def _extract_events(buffer: bytearray) -> np.ndarray:
    """Return one event for each non-padding byte after the first seven bytes."""
    windows = np.ndarray(len(buffer) - len(_PADDING), ">i8", buffer, strides=(1,))
    is_event = np.frombuffer(buffer, np.uint8)[len(_PADDING) :] != _PAD
    return (windows & (1 << 8 * max(CONTEXT_ORDERS) + 8) - 1)[is_event]


def _events_to_ngrams(events: np.ndarray) -> np.ndarray:
    return np.stack([events & mask | tag for mask, tag in _NGRAM_MASKS_AND_TAGS])


def _iter_chunks(
    values: np.ndarray, size: int = _EVENTS_PER_STEP
) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
