"""Arrow and NumPy helpers for vectorized batch processing with bounded task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21

_ROW_OVERHEAD = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes in the text `column`, or a single oversized row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
        for start, stop in pairwise([*boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    def column_to_list(column: pa.Array) -> list:
        if column.type != pa.list_(pa.int32()) or column.null_count:
            return column.to_pylist()
        # Convert via NumPy to avoid Arrow's per-element boxing.
        return [value.tolist() for value in column.to_numpy(zero_copy_only=False)]

    for batch in batches:
        yield from zip(*map(column_to_list, batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about `SLICE_BYTES`, estimating size from the string and binary columns."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*buffer), schema.types)
            ],
            schema=schema,
        )

    varlen_indices = [
        index
        for index, dtype in enumerate(schema.types)
        if dtype in (pa.string(), pa.binary())
    ]
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _ROW_OVERHEAD + sum(len(row[index] or "") for index in varlen_indices)
        if size >= SLICE_BYTES:
            yield build_batch(buffer)
            buffer, size = [], 0
    if buffer:
        yield build_batch(buffer)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the `len(texts) + 1` boundary offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
