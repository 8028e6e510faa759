"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with per-coordinate FTRL-Proximal (McMahan et al., 2013), whose L1 term leaves most weights at
exactly zero. A text's score is the logistic function of a sparse dot product, so scoring needs no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from playshelf.llm.arrays import (
    extend_hash,
    offsets_to_row_indices,
    row_sums,
    run_starts,
)
from playshelf.llm.sampling import SampleLimits, collect_labelled_sample
from playshelf.llm.texts import map_texts, text_chunk_slices, tokenize

# Sentinel hash for a token repeated within the lookback window, so that all words share the same repetition features.
_DITTO, _DITTO_REACH = 0x5851F42D4C957F2D, 3


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to `longest` tokens (words or symbol runs) to `bits`-bit indices."""

    longest: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of features. The last one is the intercept, which is set for every text."""
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR arrays (indices, values, offsets). Values are square roots of relative n-gram frequencies."""
        tokens = tokenize(texts, symbols=True)
        hashes = tokens.hashes()
        text_indices = offsets_to_row_indices(tokens.offsets)
        unigrams = hashes.copy()
        for lag in range(1, _DITTO_REACH + 1):
            unigrams[lag:][
                (hashes[lag:] == hashes[:-lag])
                & (text_indices[lag:] == text_indices[:-lag])
            ] = _DITTO
        flat_indices = [np.arange(1, len(texts) + 1) * self.size - 1]
        ngrams = unigrams
        for shift in range(self.longest):
            ngrams = extend_hash(ngrams[:-1], unigrams[shift:]) if shift else unigrams
            same_text = text_indices[: len(ngrams)] == text_indices[shift:]
            flat_indices.append(
                (
                    text_indices[shift:] * self.size
                    + (ngrams >> (64 - self.bits)).view(np.int64)
                )[same_text]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        starts = run_starts(flat_indices)
        rows, indices = np.divmod(flat_indices[starts], self.size)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        counts = np.diff(starts, append=len(flat_indices))
        values = np.sqrt(counts / np.maximum(row_sums(counts, offsets) - 1, 1)[rows])
        values[offsets[1:] - 1] = 1
        return indices.astype(np.int32), values.astype(np.float32), offsets


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 5

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the accumulated linearised loss plus the regularisation terms."""
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: list[bool],
        size: int,
    ) -> np.ndarray:
        """Fit `size` weights online, one sparse example (indices, values) at a time."""
        z, grad_sq_sum = np.zeros(size), np.zeros(size)
        for _ in range(self.epochs):
            for (indices, values), label in zip(examples, labels, strict=True):
                old_z = z[indices]
                old_sq_sum = grad_sq_sum[indices]
                weights = self.weights(old_z, old_sq_sum)
                gradient = (_logistic(weights @ values) - label) * values
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
                z[indices] = old_z + gradient - sigma * weights
        return self.weights(z, grad_sq_sum)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: pa.Array, features: HashedNgrams, optimizer: Ftrl
    ) -> "QualityModel":
        examples = []
        for chunk in text_chunk_slices(texts):
            indices, values, offsets = features.vectors(texts[chunk])
            examples += [
                (indices[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
        weights = optimizer.fit(
            examples, labels.cast(pa.bool_()).to_pylist(), features.size
        )
        return cls(features, weights.astype(np.float32))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        indices, values, offsets = self.features.vectors(texts)
        return pa.array(
            _logistic(
                row_sums(self.weights[indices].astype(np.float64) * values, offsets)
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. A null or empty text is scored by the intercept alone."""
        return map_texts(text, self.probabilities, "double")


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    features: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit on a sample of `documents` (doc_id, text) with `labels` (doc_id, label), where 1 means high quality.

    If there are no labels, every text scores 0.5.
    """
    return QualityModel.fit(
        *collect_labelled_sample(documents, labels, limits), features, optimizer
    )
