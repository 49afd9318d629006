"""Helpers for splitting Arrow batches by size and working with ragged arrays in NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of similar weight, each exceeding ``limit`` by at most its last row."""
    total_weight = int(weights.sum())
    n_slices = max(1, -(-total_weight // limit))
    starts = np.searchsorted(
        lengths_to_offsets(weights), np.arange(n_slices) * total_weight / n_slices
    )
    return [
        slice(*bounds)
        for bounds in pairwise(np.unique([*starts, len(weights)]).tolist())
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows, each with up to roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Otherwise Arrow's pool retains the blocks' memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of rows with equal keys, in ``lengths_to_offsets`` format."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of an Arrow string array and the offsets of its strings."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offset_slice = slice(
        large_strings.offset, large_strings.offset + len(large_strings) + 1
    )
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[offset_slice],
    )
