"""Language identification with a string kernel.

Uses the blended spectrum presence bits kernel (Ionescu, Popescu and Cahill, 2014): the number of character
n-grams, of all lengths up to a limit, shared by two texts and normalised by each text's n-gram count. One-vs-rest
ridge regression is solved in the span of a small set of landmark texts (the Nystroem approximation).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from playshelf.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_slices,
)
from playshelf.llm.sampling import SampleLimits, collect_labelled_sample
from playshelf.llm.texts import CHUNK_BYTES, code_points, map_texts, to_utf8_buffers

UNDETERMINED = "und"

# Maximum number of texts per batch, to limit the memory used by presence bits.
_BATCH_ROWS = 256


@dataclass(frozen=True)
class HashedCharNgrams:
    """Extracts lower-cased n-grams of 1 to `longest` characters, hashed to `bits` bits."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return an n-gram presence matrix with one row per text. ASCII non-letters are treated as spaces."""
        padding = " " * (self.longest - 1)
        padded = pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts.fill_null("")).cast(pa.string()), padding, ""
        )
        characters = np.append(
            code_points(to_utf8_buffers(padded)[0]),
            np.full(self.longest, ord(" "), np.uint32),
        )
        characters[
            (characters < ord("a")) | ((characters > ord("z")) & (characters < 128))
        ] = ord(" ")
        row_starts = (
            offsets_to_row_indices(
                lengths_to_offsets(pc.utf8_length(padded).to_numpy())
            )
            << self.bits
        )
        present = np.zeros(len(texts) << self.bits, bool)
        hashes = np.ones(len(row_starts), np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + characters[offset : offset + len(hashes)]
            ) * np.uint32(0x9E3779B1)
            present[row_starts + (hashes >> (32 - self.bits))] = True
        return present.reshape(len(texts), 1 << self.bits)


@dataclass(frozen=True)
class Landmarks:
    """Landmark texts stored as unit-norm matrix columns, with one row per n-gram found in any landmark."""

    spectrum: HashedCharNgrams
    ngrams: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spectrum: HashedCharNgrams) -> Self:
        present = np.concatenate(
            [spectrum.presence(texts[batch]) for batch in _batch_slices(texts)]
        )
        ngrams = np.flatnonzero(present.any(axis=0))
        return cls(spectrum, ngrams, (present[:, ngrams] / _norms(present)).T)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        blocks = []
        for batch in _batch_slices(texts):
            present = self.spectrum.presence(texts[batch])
            blocks.append(
                present.take(self.ngrams, axis=1).astype(np.float32)
                @ self.matrix
                / _norms(present)
            )
        return np.concatenate(blocks, dtype=np.float64)


def _batch_slices(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return list(
        chunk_slices(
            lengths_to_offsets(np.maximum(sizes, CHUNK_BYTES // _BATCH_ROWS)),
            CHUNK_BYTES,
        )
    )


def _norms(present: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum([[np.count_nonzero(row)] for row in present], 1), dtype=np.float32
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: pa.Array
    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: pa.Array,
        spectrum: HashedCharNgrams,
        size: int,
        ridge: float,
    ) -> Self:
        """Fit the model, selecting up to `size` landmark texts round-robin across languages."""
        if not len(texts):
            return cls(
                pa.array([UNDETERMINED]),
                Landmarks.of(pa.array([""]), spectrum),
                np.zeros((1, 1)),
            )
        languages, classes = np.unique(labels.to_pylist(), return_inverse=True)
        one_hot = classes[:, None] == np.arange(len(languages))
        rank_in_class = one_hot.cumsum(axis=0)[one_hot]
        landmark_idx = np.argsort(rank_in_class, kind="stable")[:size]
        landmarks = Landmarks.of(texts.take(landmark_idx), spectrum)
        kernel = landmarks.kernel(texts)
        # Duplicate landmarks make the landmark kernel singular, so drop components with near-zero eigenvalues.
        eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_idx])
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = kernel @ whitening
        gram = features.T @ features + ridge * np.eye(features.shape[1])
        return cls(
            pa.array(languages),
            landmarks,
            whitening @ np.linalg.solve(gram, features.T @ one_hot),
        )

    def predictions(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.landmarks.kernel(texts) @ self.coefficients
        clipped_scores = raw_scores.clip(0, 1)
        scores = clipped_scores.max(axis=1) / np.maximum(clipped_scores.sum(axis=1), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        languages = pc.if_else(
            has_letter, self.languages.take(raw_scores.argmax(axis=1)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [languages, pc.if_else(has_letter, scores, 0.0)], ["lang", "score"]
        )

    def identify(self, text: Column | str) -> Column:
        """Return a (lang, score) struct with a score from 0 to 1. Null text or text without letters gives ("und", 0).

        Ties between languages are broken alphabetically.
        """
        return map_texts(text, self.predictions, "struct<lang: string, score: double>")


def train_language_identifier(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    spectrum: HashedCharNgrams = HashedCharNgrams(),
    num_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Train on a sample of `documents` (doc_id, text) with language `labels` (doc_id, label).

    The model stores at most `num_landmarks` * 2 ** spectrum.bits values. With no labels, it always predicts "und".
    """
    return LanguageIdentifier.fit(
        *collect_labelled_sample(documents, labels, limits),
        spectrum,
        num_landmarks,
        ridge
    )
