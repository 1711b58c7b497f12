"""NumPy views of variable-length Arrow arrays, and helpers for working with their offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def balanced_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group segments into slices of similar size, each at most `target_size` plus one segment."""
    num_slices = max(1, -(-(offsets[-1] - offsets[0]) // target_size))
    split_points = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], num_slices, endpoint=False)
    )
    bounds = np.unique(np.append(split_points, len(offsets) - 1)).tolist()
    return map(slice, bounds, bounds[1:])


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flat values of a numeric list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.values[offsets[0] : offsets[-1]].to_numpy()


def to_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flat values of a string or binary array viewed as `dtype`."""
    blobs = blobs.cast(pa.binary())
    _, offset_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]).astype(np.int64) // values.itemsize, values


def rows_to_blobs(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix as raw bytes."""
    return to_blobs(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def rows_from_blobs(blobs: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Deserialize one or more equal-length blobs into the rows of a matrix."""
    return from_blobs(blobs, dtype)[1].reshape(len(blobs), -1)
