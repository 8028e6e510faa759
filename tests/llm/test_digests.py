import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playshelf.llm.digests import (
    WINDOW_BYTES,
    Digester,
    compute_entropy_classes,
    fit_digester,
    digest_similarity,
)
from playshelf.llm.texts import to_utf8_buffers
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import evaluate_column_function, make_df, collect_tuples

TEXTS = [prose(n, 150) for n in range(40)]


@pytest.fixture(scope="module")
def digester(spark) -> Digester:
    return fit_digester(documents(spark, TEXTS + EDGE_CASE_TEXTS))


def get_entropy_classes(text: str) -> list[int]:
    return compute_entropy_classes(*to_utf8_buffers(pa.array([text])), WINDOW_BYTES)[
        : 1 - WINDOW_BYTES
    ].tolist()


def compute_similarities(spark, digester: Digester, pairs) -> list[float]:
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    similarities_df = pairs_df.select(
        "n", digest_similarity(digester.digest("a"), digester.digest("b"))
    )
    return [value for _, value in sorted(collect_tuples(similarities_df))]


def test_rolling_entropy_matches_shannon_entropy():
    text = "a" * 40 + prose(1, 30) + "é" * 20
    windows = [
        text.encode()[start : start + WINDOW_BYTES]
        for start in range(len(text.encode()) - WINDOW_BYTES + 1)
    ]
    distributions = (
        [count / WINDOW_BYTES for count in Counter(window).values()]
        for window in windows
    )
    expected = [
        -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in distribution)
        for distribution in distributions
    ]
    assert get_entropy_classes(text) == pytest.approx(expected, abs=1.01)


def test_class_counts_include_every_corpus_window(digester):
    sizes = (len((text or "").encode()) for text in TEXTS + EDGE_CASE_TEXTS)
    assert digester.class_counts.sum() == sum(
        max(size - WINDOW_BYTES + 1, 0) for size in sizes
    )


def test_feature_selection_matches_reference_implementation(digester):
    ranks = [
        (digester.class_counts[entropy], entropy, start)
        for start, entropy in enumerate(get_entropy_classes(TEXTS[0]))
    ]
    rank_windows = (
        ranks[max(end - WINDOW_BYTES, 0) : end]
        for end in range(1, len(ranks) + WINDOW_BYTES)
    )
    popularity_scores = Counter(min(window)[2] for window in rank_windows)
    expected = sorted(
        start
        for start, count in popularity_scores.items()
        if count >= WINDOW_BYTES // 4
    )
    assert digester.features(pa.array(TEXTS[:1])).starts.tolist() == expected


def test_digest_is_independent_of_other_texts_in_batch(spark, digester):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[:3],
        *(TEXTS[0][:size] for size in (31, 32, 32, 33)),
    ]
    expected = [
        digester.digests(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert evaluate_column_function(spark, digester.digest, texts) == expected
    assert [bool(digest) for digest in expected] == [bool(text) for text in texts]


def test_similarity_reflects_content_overlap(spark, digester):
    text = prose(100, 1500)
    other_text = prose(101, 1500)
    long_text = prose(102, 200_000)
    pairs = [
        (
            text,
            text[: len(text) * quarters // 4] + other_text[len(text) * quarters // 4 :],
        )
        for quarters in (3, 2, 1, 0)
    ]
    scores = compute_similarities(
        spark,
        digester,
        [
            *pairs,
            pairs[0][::-1],
            (long_text, long_text),
            (long_text[:5000], long_text),
            (other_text, long_text),
        ],
    )
    assert scores[:4] == pytest.approx([0.75, 0.5, 0.25, 0], abs=0.12)
    assert (
        scores[4] == scores[0]
        and scores[5] == 1
        and scores[6] > 0.9
        and scores[7] < 0.05
    )


def test_similarity_handles_edge_case_texts(spark, digester):
    assert set(
        compute_similarities(
            spark, digester, [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, "")]
        )
    ) == {1}
    assert set(
        compute_similarities(spark, digester, [(None, "a"), (TEXTS[0], ""), ("a", "b")])
    ) == {0}


def test_digester_fitted_on_empty_corpus_produces_digests(spark):
    digester = fit_digester(documents(spark, []))
    assert (
        not np.any(digester.class_counts)
        and len(evaluate_column_function(spark, digester.digest, TEXTS[:1])[0]) == 256
    )
