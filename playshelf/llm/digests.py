"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each sliding byte window is assigned an entropy class, and classes are ranked by their rarity in a corpus.
A window is selected as a feature if it is the rarest in enough of the neighbourhoods that contain it. Features are
inserted into a chain of small Bloom filters, and similarity is the filters' bit overlap above that expected by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from playshelf.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_slices,
    concat_ranges,
    row_sums,
    run_starts,
)
from playshelf.llm.texts import (
    Spans,
    binary_array,
    map_texts,
    split_text_batches,
    to_utf8_buffers,
)

WINDOW_BYTES = 32

_MAX_ENTROPY_CLASS = 1000
# Windows at or below this class are mostly one repeated byte, so they are uninformative even when rare.
_LOW_ENTROPY_CLASS = 100
# Sentinel class for positions where no complete window starts.
_NO_WINDOW = _MAX_ENTROPY_CLASS + 1

_ADDRESS_BITS = 11
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
_FILTER_BITS = 1 << _ADDRESS_BITS
_CHANCE_DEVIATIONS = 3
_FILTER_PAIR_BATCH_SIZE = 1 << 14


def compute_entropy_classes(
    data: np.ndarray, byte_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the entropy of the window starting at each byte, in thousandths of the maximum entropy.

    Entropy is derived from the sum of c * log(c) over the window's byte counts. The rolling sum uses integer
    arithmetic, so a window's class does not depend on its position.
    """
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, window):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    counts = np.arange(1, window + 1)
    terms = np.rint(
        counts * np.log(counts) / (window * np.log(window)) * (_MAX_ENTROPY_CLASS << 10)
    )
    increments = np.diff(terms, prepend=0).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[window:] -= increments.take(matches_after[:-window])
    sums = np.cumsum(deltas, out=deltas)[window - 1 :]

    classes = np.empty(len(data), np.int16)
    tail_lengths = np.minimum(np.diff(byte_offsets), window - 1)
    classes[: len(sums)] = _MAX_ENTROPY_CLASS - (sums >> 10)
    classes[concat_ranges(byte_offsets[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW
    return classes


@dataclass(frozen=True)
class Digester:
    """Computes digests. Only digests from the same digester are comparable, so store `class_counts` with them."""

    class_counts: np.ndarray
    window: int = WINDOW_BYTES

    def features(self, texts: pa.Array) -> Spans:
        """Select windows that are the rarest (leftmost on ties) in at least a quarter of their neighbourhoods."""
        data, byte_offsets = to_utf8_buffers(texts)
        ranks = np.append(
            np.argsort(np.argsort(self.class_counts, kind="stable")), _NO_WINDOW + 1
        )
        ranks[: _LOW_ENTROPY_CLASS + 1] = _NO_WINDOW
        classes = np.append(
            np.full(self.window - 1, _NO_WINDOW, np.int16),
            compute_entropy_classes(data, byte_offsets, self.window),
        )
        rolling_min = ranks.take(classes) << 32 | np.arange(len(classes))
        width = 1
        while step := min(width, self.window - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_offsets = run_starts(rolling_min)
        selected = (
            rolling_min[
                run_offsets[
                    np.diff(run_offsets, append=len(rolling_min)) >= self.window // 4
                ]
            ]
            & 0xFFFFFFFF
        )
        selected = selected[classes[selected] != _NO_WINDOW] - (self.window - 1)

        lengths = np.diff(byte_offsets)
        starts = np.sort(
            np.append(
                selected, byte_offsets[:-1][(lengths > 0) & (lengths < self.window)]
            )
        )
        offsets = np.searchsorted(starts, byte_offsets)
        return Spans(
            data,
            starts,
            np.minimum(
                starts + self.window, byte_offsets[offsets_to_row_indices(offsets) + 1]
            ),
            offsets,
        )

    def digests(self, texts: pa.Array) -> pa.Array:
        features = self.features(texts)
        hashes = features.hashes()
        text_idx = offsets_to_row_indices(features.offsets)
        unique_idx = np.sort(
            np.unique(extend_hash(hashes, text_idx.view(np.uint64)), return_index=True)[
                1
            ]
        )
        hashes = hashes[unique_idx]
        text_idx = text_idx[unique_idx]
        offsets = np.searchsorted(unique_idx, features.offsets)
        chain_offsets = lengths_to_offsets(-(np.diff(offsets) // -_FEATURES_PER_FILTER))
        filter_idx = (
            chain_offsets[text_idx]
            + (np.arange(len(text_idx)) - offsets[text_idx]) // _FEATURES_PER_FILTER
        )
        bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
        for i in range(_BITS_PER_FEATURE):
            bits[filter_idx, (hashes >> (i * _ADDRESS_BITS)) % _FILTER_BITS] = True
        return binary_array(
            np.packbits(bits), chain_offsets * (_FILTER_BITS // 8)
        ).cast(pa.binary())

    def digest(self, text: Column | str) -> Column:
        """Return the Bloom filter chain as a binary column, with 256 bytes per 160 distinct features.

        A text shorter than one window is treated as a single feature. A null or empty text has an empty digest.
        """
        return map_texts(text, self.digests, "binary")


def fit_digester(documents: DataFrame, window: int = WINDOW_BYTES) -> Digester:
    """Fit a digester by counting windows per entropy class in the `text` column. Only 1,001 totals are collected."""
    if not 4 <= window <= 256:
        raise ValueError("a window has 4 to 256 bytes")

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NO_WINDOW + 1, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                compute_entropy_classes(*to_utf8_buffers(batch["text"]), window),
                minlength=len(counts),
            )
        observed_classes = np.flatnonzero(counts[:_NO_WINDOW])
        yield pa.record_batch(
            {"class": observed_classes, "windows": counts[observed_classes]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_classes, "class bigint, windows bigint"
    )
    totals = dict(partial_counts.groupBy("class").sum("windows").collect())
    return Digester(
        np.array([totals.get(entropy, 0) for entropy in range(_NO_WINDOW)]), window
    )


class _Chains:
    """A batch of digests, stored as Bloom filters, their set-bit counts and per-digest offsets."""

    def __init__(self, digests: pa.Array):
        data, byte_offsets = to_utf8_buffers(digests)
        self.filters = data.view(np.uint64).reshape(-1, _FILTER_BITS // 64)
        self.offsets = byte_offsets // (_FILTER_BITS // 8)
        self.bits = np.bitwise_count(self.filters).sum(axis=1, dtype=np.float64)

    def share_in(self, other: "_Chains") -> np.ndarray:
        """Return the containment of each digest in the same row of `other`, using each filter's best match."""
        row_idx = offsets_to_row_indices(self.offsets)
        pair_counts = np.diff(other.offsets)[row_idx]
        best_scores = np.zeros(len(row_idx))
        for batch in chunk_slices(
            lengths_to_offsets(pair_counts), _FILTER_PAIR_BATCH_SIZE
        ):
            left_idx = batch.start + offsets_to_row_indices(
                lengths_to_offsets(pair_counts[batch])
            )
            right_idx = concat_ranges(other.offsets[row_idx[batch]], pair_counts[batch])
            shared_bits = np.bitwise_count(
                self.filters[left_idx] & other.filters[right_idx]
            ).sum(axis=1)
            bits = self.bits[left_idx]
            density = other.bits[right_idx] / _FILTER_BITS
            noise_floor = bits * density + _CHANCE_DEVIATIONS * np.sqrt(
                bits * density * (1 - density)
            )
            np.maximum.at(
                best_scores,
                left_idx,
                (shared_bits - noise_floor) / np.maximum(bits - noise_floor, 0.5),
            )
        return row_sums(best_scores * self.bits, self.offsets) / np.maximum(
            row_sums(self.bits, self.offsets), 1
        )


def digest_similarity(digest: Column | str, other: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of one text contained in the other, taking the maximum of both directions.

    Identical digests score 1. A null digest is treated as empty and scores 0 against any non-empty digest.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        left_chains = _Chains(left)
        right_chains = _Chains(right)
        both_empty = np.diff(left_chains.offsets) + np.diff(right_chains.offsets) == 0
        return pa.array(
            np.where(
                both_empty,
                1.0,
                np.maximum(
                    left_chains.share_in(right_chains),
                    right_chains.share_in(left_chains),
                ),
            )
        )

    return compare(digest, other)
