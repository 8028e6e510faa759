"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array plus offsets."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `limit` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    positions = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[positions] == values, positions, -1)


def extend_hash(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element into a 64-bit sequence hash."""
    # The constants come from SplitMix64.
    values = prefix_hashes * 0x9E3779B97F4A7C15 + element_hashes
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, their first-occurrence indices and the inverse indices.

    Equivalent to np.unique, but several times faster for uniformly distributed values. Indices are packed into
    the low bits for a plain sort, which leaves almost no work for the stable sort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        stable_order = np.argsort(sorted_hashes, kind="stable")
        order = order[stable_order]
        sorted_hashes = sorted_hashes[stable_order]
    starts = run_starts(sorted_hashes)
    inverse = np.zeros(len(hashes), np.int32)
    inverse[order[1:]] = np.cumsum(
        sorted_hashes[1:] != sorted_hashes[:-1], dtype=np.int32
    )
    return sorted_hashes[starts], order[starts], inverse


class HashIndex:
    """Implements `find` for sorted, uniformly distributed 64-bit keys, using the high bits to pick the first probe."""

    def __init__(self, keys: np.ndarray):
        self._shift = 64 - max(len(keys).bit_length(), 1)
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64) + 1, minlength=1 << (64 - self._shift)
        )
        self._starts = np.cumsum(bucket_sizes, dtype=np.int32)
        self._keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, values: np.ndarray) -> np.ndarray:
        positions = self._starts[(values >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[positions] < values)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < values[pending]]
        return np.where(
            (self._keys[positions] == values) & (positions < len(self._keys) - 1),
            positions,
            -1,
        )
