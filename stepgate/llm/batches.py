"""Arrow rebatching utilities that keep a task's memory usage independent of Spark's batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose `sizes` sum to at most `max_size`; an oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        end = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, offset + max_size, side="right")),
        )
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of `texts` totalling at most `max_bytes` each; an oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans multiple batches. The input must be sorted by the integer column `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Like `rebatch_by_key`, but yield exactly one batch per key."""
    for batch in rebatch_by_key(batches, key):
        starts = find_run_starts(batch[key].to_numpy()).tolist()
        yield from (
            batch[start:end]
            for start, end in zip(starts, [*starts[1:], batch.num_rows])
        )


def pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and pack each segment into a binary value, which Spark treats as opaque bytes."""
    byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_arrays(
    packed_rows: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_arrays`, returning the flattened values and the element count of each row."""
    values = np.frombuffer(b"".join(packed_rows.to_numpy(False)), dtype)
    return (
        values,
        pc.binary_length(packed_rows).to_numpy().astype(np.int64) // values.itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `0 <= j < counts[i]`, as two arrays."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return item_indices, np.arange(len(item_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
