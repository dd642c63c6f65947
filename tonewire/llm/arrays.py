"""NumPy helpers for ragged arrays (many short lists stored as flat values and offsets) and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def hash_range(hashes: np.ndarray, num_ranges: int | np.ndarray) -> np.ndarray:
    """Assign each hash to one of ``num_ranges`` equal-width ranges, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes. Sorting with the index packed into the low bits is three times as fast."""
    if _is_sorted(hashes):
        return np.arange(len(hashes))
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = hashes[order]
    return (
        order
        if _is_sorted(nearly_sorted)
        else order[np.argsort(nearly_sorted, kind="stable")]
    )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that reconstruct the input."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    offsets = run_offsets(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = owners(offsets)
    return sorted_hashes[offsets[:-1]], inverse


def factorize_integers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``distinct`` to non-negative integers, shifting them into the high bits that ``argsort_hashes`` sorts by."""
    shift = 63 - int(values.max(initial=0)).bit_length()
    uniques, inverse = distinct(values.astype(np.uint64) << shift)
    return (uniques >> shift).view(np.int64), inverse


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label with its indices in ascending order. Labels of up to 16 bits use a radix sort."""
    order = np.argsort(labels, kind="stable")
    bounds = run_offsets(labels[order]).tolist()
    return (
        (int(labels[order[start]]), order[start:end])
        for start, end in zip(bounds, bounds[1:])
    )


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent list indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Group consecutive lists into batches of about ``batch_size`` elements without splitting any list."""
    bounds = run_offsets(offsets[:-1] // batch_size).tolist()
    return map(slice, bounds, bounds[1:])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of rows into one binary value, which Spark transfers without per-element processing."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and offsets of a binary or string column. Nulls become empty lists."""
    values = whole(column.cast(pa.large_binary()).fill_null(b""))
    if len(values) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    elements = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list array of structs from offsets and flat field arrays."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _is_sorted(values: np.ndarray) -> bool:
    return bool((values[1:] >= values[:-1]).all())
