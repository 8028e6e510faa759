"""An inverted index with BM25 weights, searched by block-max WAND (Ding and Suel, 2011).

The search returns every item that meets its own threshold rather than the top k. Items are numbered by ascending
threshold, so the threshold never decreases as the cursors advance, just as in a top-k search.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    size,
    struct,
)

from playshelf.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)
from playshelf.operators.joins import skew_safe_join

BLOCK_POSTINGS = 8

# Weights are integer multiples of this unit, so sums are exact in any order and upper bounds are never rounded down.
_WEIGHT_UNIT = 2**-20


def compute_term_weights(
    items: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute BM25 weights for the distinct words of each row of `items` (item, words), as (item, terms, weights)."""
    item_count, mean_length = items.agg(count("*"), avg(size("words"))).first()
    occurrences = items.select(
        "item", size("words").alias("length"), explode("words").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    postings = skew_safe_join(
        postings, postings.groupBy("term").agg(count("*").alias("items")), "term"
    )
    idf = log1p((item_count - col("items") + 0.5) / (col("items") + 0.5))
    saturation = col("frequency") + k1 * (1 - b + b * col("length") / lit(mean_length))
    weight = ceil(idf * col("frequency") * (k1 + 1) / saturation / _WEIGHT_UNIT)
    by_item = postings.groupBy("item").agg(
        collect_list(struct("term", weight.alias("weight"))).alias("postings")
    )
    return by_item.select(
        "item",
        col("postings.term").alias("terms"),
        col("postings.weight").alias("weights"),
    )


class InvertedIndex:
    """Posting lists for items given as ragged rows of distinct `terms` with positive integer `weights`.

    An item matches when the query terms cover at least `min_share` of its total weight, which is its maximum score.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        min_share: float,
        block: int = BLOCK_POSTINGS,
    ):
        totals = np.add.reduceat(weights, offsets[:-1])
        self._rows = np.argsort(totals, kind="stable")
        self._totals = totals[self._rows]
        self._thresholds = np.ceil(min_share * self._totals).astype(np.int64)
        self._vocabulary, terms = np.unique(terms, return_inverse=True)
        self._end = len(totals)

        # Postings are stored in item order, so sorting cursors orders them by item. Each list ends with a sentinel.
        lengths = np.diff(offsets)[self._rows]
        term_ids = np.arange(len(self._vocabulary))
        posting_order = concat_ranges(offsets[self._rows], lengths)
        self._item = np.append(
            offsets_to_row_indices(lengths_to_offsets(lengths)),
            np.full_like(term_ids, self._end),
        )
        self._term = np.append(terms[posting_order], term_ids)
        self._weight = np.append(weights[posting_order], np.zeros_like(term_ids))

        self._listed = np.argsort(self._term, kind="stable")
        term = self._term[self._listed]
        item = self._item[self._listed]
        weight = self._weight[self._listed]
        heads = run_starts(term)
        self._keys, self._heads = self._key(term, item), self._listed[heads]
        self._list_max = np.maximum.reduceat(weight, heads)[self._term]
        block_starts = np.flatnonzero((np.arange(len(term)) - heads[term]) % block == 0)
        block_ends = np.append(block_starts[1:], len(term)) - 1
        self._block_keys = self._keys[block_ends]
        self._block_last = item[block_ends]
        self._block_max = np.maximum.reduceat(weight, block_starts)

    def _key(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        return terms * (self._end + 1) + items

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return each word's term ID (its posting list index), or -1 if it is not in the vocabulary."""
        return find(self._vocabulary, words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return (query, item row, matched weight share) for all hits of queries given as (query, term ID) pairs.

        All queries advance in lockstep. A cursor packs its query into the high 32 bits and its posting into the low 32.
        """
        cursors = np.sort(queries << 32 | self._heads[terms])
        cursors, hits = cursors[run_starts(cursors)], []
        while len(cursors):
            cursors = self._advance(cursors, hits)
            cursors.sort()
        return hits

    def _advance(self, cursors: np.ndarray, hits: list) -> np.ndarray:
        """Advance each query past its next pivot: the first item whose score upper bound meets its threshold."""
        query = cursors >> 32
        posting = cursors & 0xFFFFFFFF
        item = self._item[posting]
        bounds = np.append(run_starts(query), len(query))
        max_sums = lengths_to_offsets(self._list_max[posting])
        candidates = np.flatnonzero(
            max_sums[1:] - np.repeat(max_sums[bounds[:-1]], np.diff(bounds))
            >= self._thresholds[item]
        )
        pivot_idx = candidates[run_starts(query[candidates])]
        if not len(pivot_idx):
            return cursors[:0]

        # Only queries with a pivot stay active. Cursors at or before the pivot are leading; the tail is not advanced.
        pivot = item[pivot_idx]
        active = np.searchsorted(bounds, pivot_idx, side="right")
        start, end = bounds[active - 1], bounds[active]
        tail_start = np.searchsorted(
            query << 32 | item, query[pivot_idx] << 32 | pivot, side="right"
        )
        leading = concat_ranges(start, tail_start - start)
        offsets = lengths_to_offsets(tail_start - start)
        query_idx = offsets_to_row_indices(offsets)
        term = self._term[posting[leading]]

        # If the block-max bound at the pivot is below the threshold, skip ahead until a block ends or another list starts.
        block = np.searchsorted(self._block_keys, self._key(term, pivot[query_idx]))
        can_match = (
            np.add.reduceat(self._block_max[block], offsets[:-1])
            >= self._thresholds[pivot]
        )
        next_list_item = np.where(
            tail_start < end, item[np.minimum(tail_start, len(item) - 1)], self._end
        )
        skip_to = np.minimum(
            np.minimum.reduceat(self._block_last[block], offsets[:-1]) + 1,
            next_list_item,
        )
        position = np.searchsorted(
            self._keys, self._key(term, np.where(can_match, pivot, skip_to)[query_idx])
        )

        on_pivot = self._item[self._listed[position]] == pivot[query_idx]
        scores = np.add.reduceat(
            self._weight[self._listed[position]] * on_pivot, offsets[:-1]
        )
        hit = scores >= self._thresholds[pivot]
        hits += zip(
            query[pivot_idx[hit]],
            self._rows[pivot[hit]],
            scores[hit] / self._totals[pivot[hit]],
            strict=True,
        )

        next_posting = self._listed[position + on_pivot]
        advanced_cursors = (query[leading] << 32 | next_posting)[
            self._item[next_posting] < self._end
        ]
        return np.concatenate(
            [advanced_cursors, cursors[concat_ranges(tail_start, end - tail_start)]]
        )
