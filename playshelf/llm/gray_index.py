"""A hierarchical index for Hamming distance search, based on the HA-Index of Tang et al. (2015).

Codes that are adjacent in Gray order share many bits. The tree is built bottom-up by grouping adjacent nodes under
a parent that stores their common bits, and each node keeps only the bits not stored by an ancestor. A search
accumulates the Hamming distance as it descends and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from playshelf.llm.arrays import offsets_to_row_indices, concat_ranges, run_starts

_FAN_OUT = 4
# Maximum number of (query, node) pairs expanded per batch.
_MAX_FRONTIER_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass
class _Level:
    """One tree level, with each node's bit mask, bit values, last code position and child offset."""

    mask: np.ndarray
    pattern: np.ndarray
    last: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per bucket. The `codes` attribute is sorted by bucket, then by Gray rank."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), buckets))
        self.codes = codes[order]
        offsets = np.append(run_starts(buckets[order]), len(codes))
        self._roots = offsets_to_row_indices(offsets)
        self._levels = [
            _Level(
                np.full(len(codes), 2**64 - 1, np.uint64),
                self.codes,
                np.arange(len(codes)),
            )
        ]
        while offsets[-1] > len(offsets) - 1:
            child_level = self._levels[-1]
            group_starts = np.flatnonzero(
                (np.arange(offsets[-1]) - offsets[offsets_to_row_indices(offsets)])
                % _FAN_OUT
                == 0
            )
            child_offsets = np.append(group_starts, offsets[-1])
            common_ones = np.bitwise_and.reduceat(
                child_level.pattern & child_level.mask, group_starts
            )
            common_mask = common_ones | np.bitwise_and.reduceat(
                ~child_level.pattern & child_level.mask, group_starts
            )
            child_level.mask &= ~common_mask[offsets_to_row_indices(child_offsets)]
            self._levels.append(
                _Level(
                    common_mask,
                    common_ones,
                    child_level.last[child_offsets[1:] - 1],
                    child_offsets,
                )
            )
            offsets = np.searchsorted(group_starts, offsets)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the positions of all same-bucket code pairs within Hamming distance `max_distance`."""

        def search_level(
            depth: int, queries: np.ndarray, nodes: np.ndarray, distances: np.ndarray
        ) -> Iterator:
            level = self._levels[depth]
            distances += np.bitwise_count(
                (self.codes[queries] ^ level.pattern[nodes]) & level.mask[nodes]
            )
            candidates = np.flatnonzero(
                (distances <= max_distance) & (level.last[nodes] > queries)
            )
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                if level.children is None:
                    yield queries[batch], nodes[batch]
                    continue
                first_child = level.children[nodes[batch]]
                counts = level.children[nodes[batch] + 1] - first_child
                parents = np.repeat(batch, counts)
                yield from search_level(
                    depth - 1,
                    queries[parents],
                    concat_ranges(first_child, counts),
                    distances[parents],
                )

        all_queries = np.arange(len(self.codes))
        return search_level(
            len(self._levels) - 1,
            all_queries,
            self._roots,
            np.zeros(len(all_queries), np.uint8),
        )
