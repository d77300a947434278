"""NumPy and Arrow helpers that run inside Spark tasks.

Groups of values are stored contiguously in one flat array. Their *bounds* are the start offset of each group,
followed by the end offset of the last.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into shards, so shard ids follow hash order."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its index within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_bounds(sizes)[group_ids]


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of integers or booleans. Empty groups sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def has_multiple_values(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return whether each group has more than one distinct value. Group ids must be contiguous from 0."""
    representatives = np.empty(group_ids.max(initial=-1) + 1, values.dtype)
    representatives[group_ids] = values
    return (
        np.bincount(
            group_ids[representatives[group_ids] != values],
            minlength=len(representatives),
        )
        > 0
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the codes and the dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def encode_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix. Two rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return encode(
        pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
        )
    )[0]


def windows_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with a row of ``width`` values from each start offset, zero-padded past the end."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert each group to an Arrow list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each group into one binary value, which Spark transfers much faster than a list."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
