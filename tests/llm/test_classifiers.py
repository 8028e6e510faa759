"""Tests for the quality, toxicity and language classifiers. The toxic and low-quality texts are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playshelf.llm import queries
from playshelf.llm.language_id import (
    Landmarks,
    LanguageIdentifier,
    HashedCharNgrams,
    train_language_identifier,
)
from playshelf.llm.quality import Ftrl, HashedNgrams, train_quality
from playshelf.llm.sampling import SampleLimits, collect_labelled_sample
from playshelf.llm.toxicity import HashedSubwords, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels,
    prose,
    read_column_by_id,
    write_corpus,
)
from tests.support import evaluate_column_function, collect_records, collect_tuples

LONG_TEXT = prose(0, 300_000)


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{prose(seed, 30)} {insult}, {prose(seed + 1, 30)} {insult}"


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        make_toxic_text(n, ["nincompoop", "blockhead"][n % 2]) if n < 40 else prose(n)
        for n in range(160)
    ]
    return train_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS),
        make_labels(spark, [1] * 40 + [0] * 125 + [None]),
    )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    texts = [f"{n:010}" for n in range(2000)]
    labels = [int(n % 20 == 0) for n in range(2000)]
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, labels)
    sample, sample_labels = collect_labelled_sample(
        docs_df, labels_df, SampleLimits(rows=100)
    )
    assert len(sample) == 100 and 35 <= sum(sample_labels.to_pylist()) <= 65
    assert (
        collect_labelled_sample(
            docs_df.union(docs_df).repartition(5), labels_df, SampleLimits(rows=100)
        )[0]
        == sample
    )
    assert (
        len(collect_labelled_sample(docs_df, labels_df, SampleLimits(bytes=255))[0])
        == 25
    )


def test_ftrl_update_matches_published_formula():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=2.0, epochs=1)
    weights = optimizer.fit([(np.array([0, 2]), np.array([1.0, 0.1]))], [True], 3)
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1.0 + 0.5) / 0.5 + 2.0), 0, 0]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b c", *EDGE_CASE_TEXTS, "c a"]
    features, values, offsets = HashedNgrams().vectors(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        single = HashedNgrams().vectors(pa.array([text], pa.string()))
        assert (single[0].tolist(), single[1].tolist()) == (
            features[start:end].tolist(),
            values[start:end].tolist(),
        )


def test_detects_low_quality_text_with_unseen_words(spark):
    repetitive_texts = [" ".join([prose(n, 1)] * 40) for n in range(20)]
    overpunctuated_texts = [prose(n).replace(" ", "!!! ") for n in range(20)]
    texts = [*repetitive_texts, *overpunctuated_texts, *map(prose, range(60))]
    model = train_quality(
        documents(spark, texts), make_labels(spark, [0] * 40 + [1] * 60)
    )
    low_quality_texts = ["zyx " * 50, "qq!!! ww!!! ee!!! rr!!! " * 9]
    scores = evaluate_column_function(
        spark, model.score, [*low_quality_texts, prose(99), LONG_TEXT, *EDGE_CASE_TEXTS]
    )
    assert max(scores[:2]) < 0.3 < min(scores[2:4])
    assert all(0 <= score <= 1 for score in scores) and scores[4] == scores[5]


def test_toxicity_detects_unseen_misspellings(spark, toxicity):
    obfuscated = [
        make_toxic_text(500, word)
        for word in ("nincompoopz", "BLOCKHEADED", "ninc0mpoop")
    ]
    scores = evaluate_column_function(
        spark, toxicity.score, [*obfuscated, prose(500), LONG_TEXT, *EDGE_CASE_TEXTS]
    )
    assert min(scores[:3]) >= 0.3 > max(scores[3:])
    assert min(scores) >= 0 and scores[5] == scores[6]


def test_toxicity_score_is_softmax_over_mean_embedding(spark, toxicity):
    text = f"blockhead {prose(3, 120)}"
    bags = toxicity.subwords.bags(pa.array([text]))
    subword_ids = np.concatenate(
        [
            bags.subwords[bags.word_offsets[word] : bags.word_offsets[word + 1]]
            for word in bags.words
        ]
    )
    logit = (
        toxicity.embeddings[subword_ids].mean(axis=0) @ toxicity.output
        + toxicity.intercept
    )
    assert evaluate_column_function(spark, toxicity.score, [text]) == pytest.approx(
        [math.exp(logit) / (1 + math.exp(logit))], rel=1e-4
    )


def test_subwords_use_characters_not_bytes():
    assert HashedSubwords(3, 4).bags(pa.array(["été", "a a"])).sizes.tolist() == [
        1 + 3 + 2,
        2 * (1 + 1),
    ]


def test_string_kernel_counts_shared_ngrams():
    def extract_ngrams(text: str) -> set:
        padded = f"   {text}   "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    texts = ["abab", "baé ab", "", "xyz"]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:2]]
        for a in ngram_sets
    ]
    kernel = Landmarks.of(pa.array(texts[:2]), HashedCharNgrams(3, 20)).kernel(
        pa.array(texts)
    )
    assert kernel == pytest.approx(np.array(expected), rel=1e-6)


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks():
    texts = pa.array([prose(n, 10) for n in range(12)])
    labels = ["x", "y", "z"] * 4
    model = LanguageIdentifier.fit(texts, pa.array(labels), HashedCharNgrams(), 12, 0.1)
    kernel = Landmarks.of(texts, HashedCharNgrams()).kernel(texts)
    targets = np.tile(np.eye(3), (4, 1))
    expected = kernel @ np.linalg.solve(kernel + 0.1 * np.eye(12), targets)
    assert model.landmarks.kernel(texts) @ model.coefficients == pytest.approx(
        expected, abs=1e-4
    )


def test_language_identifier_handles_edge_case_texts(spark):
    other_syllables = "ßch ün ör ätz pf"
    texts = [
        prose(n) if n % 2 else prose(n, syllables=other_syllables) for n in range(30)
    ]
    model = train_language_identifier(
        documents(spark, texts * 2 + EDGE_CASE_TEXTS),
        make_labels(spark, "yx" * 32, "string"),
    )
    predictions = evaluate_column_function(
        spark,
        model.identify,
        [LONG_TEXT, prose(77, 3, other_syllables), None, "", "12 !? 😀", "日本"],
    )
    assert [pred["lang"] for pred in predictions[:5]] == [
        "x",
        "y",
        "und",
        "und",
        "und",
    ] and predictions[5]["lang"] in "xy"
    assert all(0 <= pred["score"] <= 1 for pred in predictions)


def test_empty_training_set_yields_constant_predictions(spark):
    empty_df = documents(spark, [])
    assert evaluate_column_function(
        spark, train_quality(empty_df, make_labels(spark, [])).score, ["a", None]
    ) == [0.5, 0.5]
    assert evaluate_column_function(
        spark, train_toxicity(empty_df, make_labels(spark, [])).score, ["a", None]
    ) == [0, 0]
    identifier = train_language_identifier(empty_df, make_labels(spark, [], "string"))
    assert evaluate_column_function(spark, identifier.identify, ["a"]) == [
        {"lang": "und", "score": 0}
    ]


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "folds", "fold", "bar"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0, 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 4, 2, 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2, 0.98),
    ],
)
def test_holdout_accuracy_meets_threshold(
    spark, large_archive, job, table, truth, guess, folds, fold, bar
):
    labels = read_column_by_id(large_archive, table, truth)
    rows = collect_records(job(spark, large_archive))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_id(large_archive, "documents", "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[guess] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean(is_correct) >= bar


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    holdout_ids = [n for n in range(60) if zlib.crc32(b"%d" % n) % 5 == 0]
    corpus_path = write_corpus(
        tmp_path,
        documents=[(n, prose(n), None, None, None) for n in range(60)],
        labels=[(n, 0, 0) for n in holdout_ids],
    )
    assert collect_tuples(
        queries.quality_scores(spark, corpus_path).agg(F.min("score"), F.max("score"))
    ) == [(0.5, 0.5)]
