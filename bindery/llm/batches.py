"""Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20


def build_output_schema(rows: DataFrame, passed_on: str, ddl: str) -> StructType:
    """The schema of a task's result: one column of its input, followed by new ones."""
    return StructType([rows.schema[passed_on], *StructType.fromDDL(ddl)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a binary or list column has ``size`` elements at most, or a single row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
        first = 0
        while first < batch.num_rows:
            last = max(
                first + 1,
                int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1,
            )
            yield batch.slice(first, last - first)
            first = last
        # Workers outlive their tasks, and Arrow's pool would keep what it has freed from NumPy and the JVM.
        pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by an integer key so that none ends inside a group. Groups must be small."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        keys = table[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield table.slice(0, last_group)
        pending = table.slice(last_group)
    if pending is not None:
        yield pending


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets at which each begins and the last one ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The lists that begin at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
