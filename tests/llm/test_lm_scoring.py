import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playshelf.llm.lm_scoring import score_documents
from playshelf.llm.queries import language_model_scores
from playshelf.llm.shared_sums import compress_integers, unpack
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_column_by_id
from tests.support import assert_rows_equal, make_df, collect_records

START, END = " start", " end"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    """Pure-Python reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.tokens = Counter(token for text in texts for token in tokenize(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = Counter()
        self.totals = Counter()
        self.discounts = {}
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[n] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]] += 1
                self.totals[ngram[:-1]] += count

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            (discounted_count + discount * self.followers[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def rows(self, texts) -> list[tuple]:
        total_tokens = self.tokens.total()
        return [
            (
                len(tokenize(text)),
                sum(token in self.tokens for token in tokenize(text)),
                total_tokens,
                sum(
                    math.log10(
                        (self.tokens[token] + 1) / (total_tokens + len(self.tokens) + 1)
                    )
                    for token in tokenize(text)
                ),
                sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
            )
            for text in texts
        ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(["a b a c", "b a b", ""], 3)
    for history in [(START, START), (b"a", b"b"), (b"c", b"a"), (b"new", b"new")]:
        assert sum(
            model.probability((*history, word)) for word in [*model.tokens, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("numbers", [[], [0], [1, 255, 256, 2**40], [2**64 - 1, 0]])
def test_integer_compression_round_trips(numbers):
    assert (
        unpack(compress_integers(np.array(numbers, np.uint64))).view(np.uint64).tolist()
        == numbers
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_bits"),
    [(1, 3000, 8), (2, 800, 2), (3, 3000, 3), (4, 10**6, 8)],
)
def test_scores_match_reference_model(spark, order, block_bytes, fan_bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        prose(1, 3000),
        *(prose(n % 70, n % 50, "a b c") for n in range(120)),
    ]
    model = ReferenceKneserNey([text for n, text in enumerate(texts) if n % 3], order)
    scores_df = score_documents(
        documents(spark, texts), col("doc_id") % 3 > 0, order, block_bytes, fan_bits
    )
    assert_rows_equal(
        scores_df, [(n, n % 3 > 0, *row) for n, row in enumerate(model.rows(texts))]
    )


def test_handles_empty_training_set(spark):
    docs_df = make_df(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id bigint, text string"
    )
    expected = [(None, False, 3, 0, 0, 0.0, 0.0), *[(1, False, 1, 0, 0, 0.0, 0.0)] * 2]
    assert_rows_equal(score_documents(docs_df, col("doc_id") > 5), expected)
    assert score_documents(documents(spark, []), lit(True)).collect() == []


def test_language_model_outperforms_baseline_on_holdout_set(spark, small_archive):
    texts = read_column_by_id(small_archive, "documents", "text")
    is_holdout = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    model = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if not is_holdout[doc_id]], 3
    )
    scores_df = language_model_scores(spark, small_archive)
    assert_rows_equal(
        scores_df,
        [
            (*assignment, *row)
            for assignment, row in zip(is_holdout.items(), model.rows(texts.values()))
        ],
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in collect_records(scores_df)
            if row["held_out"]
        )
        > 0
    )
