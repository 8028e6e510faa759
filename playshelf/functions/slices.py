"""Split a task's work into chunks of bounded size."""

from collections.abc import Iterator

import numpy as np


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of `sizes` that each sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = np.append(0, np.cumsum(sizes)), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
