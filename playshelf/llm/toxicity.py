"""A toxicity classifier: subword embeddings, averaged over the text and fed to a linear softmax.

The model follows Joulin et al. (2017) with the subwords of Bojanowski et al. (2017). Each word is represented by
itself and its character n-grams, so an unseen misspelling shares most of its embeddings with the original word.
"""

from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from playshelf.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from playshelf.llm.sampling import SampleLimits, collect_labelled_sample
from playshelf.llm.texts import code_points, map_texts, text_chunk_slices, tokenize


@dataclass(frozen=True)
class SubwordBags:
    """Texts as bags of subwords, stored as a two-level mapping: text to words, and word to subwords."""

    words: np.ndarray
    text_offsets: np.ndarray
    subwords: np.ndarray
    word_offsets: np.ndarray
    sizes: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-subword `values` for each text, or 0 for a text without words."""
        word_sums = row_sums(values[self.subwords], self.word_offsets)
        return row_sums(word_sums[self.words], self.text_offsets) / self.sizes

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate through `average`, converting per-text gradients to per-subword gradients."""
        word_grads = np.bincount(
            self.words, np.repeat(text_grads / self.sizes, np.diff(self.text_offsets))
        )
        return np.bincount(
            self.subwords, np.repeat(word_grads, np.diff(self.word_offsets))
        )


@dataclass(frozen=True)
class HashedSubwords:
    """Feature hasher that maps a word and its character n-grams, including boundary markers, to `bits`-bit indices."""

    shortest: int = 3
    longest: int = 6
    bits: int = 20

    def bags(self, texts: pa.Array) -> SubwordBags:
        tokens = tokenize(texts)
        encoded = pa.array(tokens.hashes()).dictionary_encode()
        words = encoded.indices.to_numpy()
        word_hashes = encoded.dictionary.to_numpy()
        word_to_token = np.zeros(len(word_hashes), np.int64)
        word_to_token[words] = np.arange(len(words))
        lengths = (tokens.ends - tokens.starts)[word_to_token]
        padded = np.full(lengths.sum() + 2 * len(lengths), ord(" "), np.uint8)
        padded[concat_ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
            tokens.data[concat_ranges(tokens.starts[word_to_token], lengths)]
        )
        characters = code_points(padded).astype(np.uint64)
        start_markers, end_markers = (
            np.flatnonzero(characters == ord(" ")).reshape(-1, 2).T
        )

        counts = {
            n: np.maximum(end_markers - start_markers + 2 - n, 0)
            for n in range(self.shortest, self.longest + 1)
        }
        word_offsets = lengths_to_offsets(1 + sum(counts.values()))
        subwords = np.empty(word_offsets[-1], np.int32)
        subwords[word_offsets[:-1]] = word_hashes >> (64 - self.bits)
        write_offsets = word_offsets[:-1] + 1
        ngrams = characters
        for n in range(1, self.longest + 1):
            ngrams = extend_hash(
                ngrams[: len(characters[n - 1 :])], characters[n - 1 :]
            )
            if n in counts:
                subwords[concat_ranges(write_offsets, counts[n])] = ngrams[
                    concat_ranges(start_markers, counts[n])
                ] >> (64 - self.bits)
                write_offsets += counts[n]
        sizes = np.maximum(row_sums(np.diff(word_offsets)[words], tokens.offsets), 1)
        return SubwordBags(words, tokens.offsets, subwords, word_offsets, sizes)


def _softmax(toxic_logits: np.ndarray) -> np.ndarray:
    """Return the toxic class probability. Only the logit difference matters, so the non-toxic logit is fixed at 0."""
    return np.exp(toxic_logits - np.logaddexp(0, toxic_logits))


def _fit_intercept(logits: np.ndarray, labels: np.ndarray, intercept: float) -> float:
    """Fit the intercept with a few damped Newton steps, so that frequent subwords do not absorb the bias."""
    for _ in range(8):
        predicted = _softmax(logits + intercept)
        intercept -= np.clip(
            (predicted - labels).sum() / (predicted @ (1 - predicted) + 1), -2, 2
        )
    return float(intercept)


@dataclass(frozen=True)
class Adagrad:
    """Adagrad hyperparameters. Each mini-batch is one chunk of texts, and learning rates decay linearly to zero.

    Toxicity typically comes from a few words in a long text. Embeddings are therefore kept non-negative and given
    an L1 penalty set by `sparsity`: a subword can only raise the score, and most have no effect. Like the noise it
    must outweigh, the penalty scales with 1 / sqrt(number of texts). `caution` is the weight of false positives
    relative to false negatives in the gradient.
    """

    dimensions: int = 8
    steps: int = 100
    embedding_rate: float = 300.0
    output_rate: float = 0.1
    damping: float = 4e-5
    sparsity: float = 2e-4
    caution: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    subwords: HashedSubwords
    embeddings: np.ndarray
    output: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: pa.Array,
        subwords: HashedSubwords,
        optimizer: Adagrad,
    ) -> "ToxicityModel":
        """Train the embeddings and the output layer jointly."""
        batches = []
        for chunk in text_chunk_slices(texts):
            bags = subwords.bags(texts[chunk])
            encoded = pa.array(bags.subwords).dictionary_encode()
            is_toxic = labels[chunk].cast(pa.bool_()).to_numpy(zero_copy_only=False)
            batches.append(
                (
                    replace(bags, subwords=encoded.indices.to_numpy()),
                    encoded.dictionary.to_numpy(),
                    is_toxic,
                )
            )

        embeddings = np.zeros((1 << subwords.bits, optimizer.dimensions), np.float32)
        output = np.abs(
            np.random.default_rng(optimizer.seed).normal(
                0, optimizer.dimensions**-0.5, optimizer.dimensions
            )
        )
        intercept = 0.0
        grad_sq_sum = np.zeros(len(embeddings), np.float32)
        output_grad_sq_sum = 1e-18
        l1_penalty = optimizer.sparsity / max(len(texts), 1) ** 0.5
        # Most embeddings stay at zero, so track the nonzero ones to keep updates sparse.
        is_nonzero = np.zeros(len(embeddings), bool)
        for step, (bags, rows, is_toxic) in enumerate(
            islice(cycle(batches), optimizer.steps)
        ):
            is_active = is_nonzero[rows]
            subword_logits = np.zeros(len(rows))
            lr_decay = 1 - step / optimizer.steps
            active_embeddings = embeddings[rows[is_active]]
            subword_logits[is_active] = active_embeddings @ output
            logits = bags.average(subword_logits)
            intercept = _fit_intercept(logits, is_toxic, intercept)
            errors = _softmax(logits + intercept) - is_toxic
            # Normalise by the total absolute error so that updates do not shrink as fewer errors remain.
            grads = bags.spread(
                np.where(is_toxic, 1, optimizer.caution)
                * errors
                / (np.abs(errors).sum() + 1e-9)
            )

            output_grad = grads[is_active] @ active_embeddings
            output_grad_sq_sum += output_grad @ output_grad
            grad_sq_sum[rows] += grads**2
            needs_update = is_active | (grads < -l1_penalty)
            update_rows = rows[needs_update]
            rates = (
                lr_decay
                * optimizer.embedding_rate
                / (np.sqrt(grad_sq_sum[update_rows]) + optimizer.damping)
            )
            embeddings[update_rows] = np.maximum(
                embeddings[update_rows]
                - np.outer(rates * (grads[needs_update] + l1_penalty), output),
                0,
            )
            is_nonzero[update_rows] = embeddings[update_rows].any(axis=1)
            output = np.maximum(
                output
                - lr_decay
                * optimizer.output_rate
                * output_grad
                / np.sqrt(output_grad_sq_sum),
                0,
            )
        return cls(subwords, embeddings, output, intercept if batches else -np.inf)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. A null text, or one without words, is scored by the intercept alone.

        Averaging commutes with the output layer, so tasks receive one logit per subword instead of the embedding table.
        """
        subwords = self.subwords
        intercept = self.intercept
        logits = self.embeddings @ self.output.astype(np.float32)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(_softmax(subwords.bags(texts).average(logits) + intercept))

        return map_texts(text, predict_probabilities, "double")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    subwords: HashedSubwords = HashedSubwords(),
    optimizer: Adagrad = Adagrad(),
) -> ToxicityModel:
    """Fit on a sample of `documents` (doc_id, text) with `labels` (doc_id, label), where 1 means toxic.

    If there are no labels, there are no toxic examples to learn from and every text scores 0.
    """
    return ToxicityModel.fit(
        *collect_labelled_sample(documents, labels, limits), subwords, optimizer
    )
