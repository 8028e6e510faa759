"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history is a state. Each observed n-gram is an arc labelled with its last word and weighted by its log
probability. If no arc matches the next word, a failure arc leads to the next shorter history and applies the
backoff weight. Probabilities use interpolated Kneser-Ney smoothing.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from playshelf.llm.arrays import HashIndex, extend_hash

# Hashes of the start-of-text and end-of-text tokens.
START, END = np.uint64(1), np.uint64(2)

_ROOT = 0
_LANE_WORDS = 64


@dataclass(frozen=True)
class NgramTable:
    """Distinct n-grams of one order, sorted by hash. `history` and `suffix` index into the next lower order."""

    keys: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """Corpus-wide statistics for a set of n-grams.

    `count` is the raw count at the highest order and the continuation count (distinct preceding words) at lower
    orders. For an n-gram used as a history, `followers` is the number of distinct next words and `total` is the
    sum of their counts.
    """

    discount: float
    count: np.ndarray
    followers: np.ndarray | None = None
    total: np.ndarray | None = None


@dataclass(frozen=True)
class _Layer:
    """The states for one history length, numbered from `first_state`, and their outgoing arcs.

    Arcs are keyed by n-gram hash, which is derived from the hashes of the state's history and the word.
    """

    first_state: int
    histories: np.ndarray
    failures: np.ndarray
    backoffs: np.ndarray
    arcs: HashIndex
    targets: np.ndarray
    weights: np.ndarray


class BackoffAutomaton:
    """An automaton built from n-gram tables, unigrams first. `words` and `total` are the root's followers and total.

    All out-of-vocabulary words share one extra vocabulary entry, represented by the root's failure arc.
    """

    def __init__(
        self, orders: Iterable[tuple[NgramTable, NgramCounts]], words: int, total: int
    ):
        self._layers = []
        self._start = _ROOT
        first_state = _ROOT
        histories = np.zeros(1, np.uint64)
        failures = np.array([_ROOT])
        padding = np.zeros(1, np.uint64)
        followers = np.array([words])
        totals = np.array([total])
        probabilities = np.array([1 / (words + 1)])
        for ngrams, counts in orders:
            backoff = np.where(
                totals > 0, counts.discount * followers / np.maximum(totals, 1), 1.0
            )
            discounted = (
                np.maximum(counts.count - counts.discount, 0)
                / np.maximum(totals, 1)[ngrams.history]
            )
            probabilities = (
                discounted + backoff[ngrams.history] * probabilities[ngrams.suffix]
            )

            # Each arc targets the state of its n-gram or, at the highest order, the state of the n-gram's suffix.
            seen = np.flatnonzero(counts.count)
            next_first = first_state + len(totals)
            is_highest = counts.total is None
            targets = (
                first_state + ngrams.suffix[seen] if is_highest else next_first + seen
            ).astype(np.int32)
            arcs = HashIndex(ngrams.keys[seen])
            weights = np.log10(probabilities[seen])
            self._layers.append(
                _Layer(
                    first_state,
                    histories,
                    failures,
                    np.log10(backoff),
                    arcs,
                    targets,
                    weights,
                )
            )
            if not is_highest:
                padding = extend_hash(padding, START)
                self._start = next_first + int(np.searchsorted(ngrams.keys, padding[0]))
                histories = ngrams.keys
                failures = first_state + ngrams.suffix
                first_state = next_first
                followers, totals = counts.followers, counts.total
        self._layers[0].backoffs[_ROOT] -= np.log10(words + 1)

    def read(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word hash per state and return the next states and log10 probabilities."""
        pending = words != START
        states = np.where(pending, states, self._start)
        scores = np.zeros(len(words))
        for layer in reversed(self._layers):
            active = np.flatnonzero(pending & (states >= layer.first_state))
            state = states[active] - layer.first_state
            arcs = layer.arcs.find(extend_hash(layer.histories[state], words[active]))
            matched = active[arcs >= 0]
            failed = active[arcs < 0]
            state = state[arcs < 0]
            arcs = arcs[arcs >= 0]
            scores[matched] += layer.weights[arcs]
            states[matched], pending[matched] = layer.targets[arcs], False
            scores[failed] += layer.backoffs[state]
            states[failed] = layer.failures[state]
        return states, scores

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in concatenated texts that each begin with START.

        The words are split into fixed-size lanes and scored in one vectorized left-to-right pass. A state depends
        only on the last few words, so each lane recovers its initial state by first reading the words before it.
        """
        lane_starts = np.arange(0, len(words), _LANE_WORDS)
        scores = np.zeros(len(words) + _LANE_WORDS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(1 - len(self._layers), min(_LANE_WORDS, len(words))):
            states, weights = self.read(
                states, words.take(lane_starts + step, mode="clip")
            )
            if step >= 0:
                scores[lane_starts + step] = weights
        return scores[: len(words)]
