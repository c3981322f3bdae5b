"""Helpers for running vectorised code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition. It must yield columns in schema order."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes."""
    return pc.binary_length(column).to_numpy().astype(np.int64)


def as_byte_array(column: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary column."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_by_weight(weights: Sequence[int], target_weight: int) -> list[slice]:
    """Split items into consecutive slices, each totalling at most ``target_weight`` excluding its last item."""
    return _equal_value_slices(lengths_to_offsets(weights)[:-1] // target_weight)


def split_batches(batches: Batches, target_bytes: int) -> Batches:
    """Split batches on row boundaries into chunks with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in split_by_weight(byte_lengths(batch["text"]), target_bytes)
        )


def groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group a sorted partition by ``key``, yielding each key with a lazy iterator over its batches."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in _equal_value_slices(batch[key].to_numpy())
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def align_batches_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch a sorted partition so that no key spans two batches. Groups are buffered, so they must be small."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def _equal_value_slices(values: np.ndarray) -> list[slice]:
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(values)])
        if start < end
    ]
