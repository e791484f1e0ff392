"""Helpers for ragged NumPy arrays, stored as flat values plus row offsets (`bounds`)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads small integers over 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_list(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), bounds_of(lengths)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` split at `bounds`, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values` split at `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def bounds_of(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - bounds_of(lengths)[rows]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 to `len(data)`, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
