"""Tests for shuffle volume during training, using synthetic ratings."""

import threading
import time

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from playshelf.functions import vectors
from playshelf.recommend import blocks
from playshelf.recommend.least_squares import UpdateRule, RatingBlocks
from playshelf.recommend.model import FactorModel, RatingMatrix
from playshelf.settings import Training
from tests.support import spark_setting, collect_tuples


@pytest.fixture(scope="module")
def ratings(spark):
    """Return ratings for 100 users who all play app 0."""
    return spark.range(300).selectExpr(
        "string(id div 3) user_id", "id % 3 * (id % 17) appid", "1d + id % 5 rating"
    )


def test_vectors_are_sent_once_per_block_without_ids(spark, ratings):
    app_factors = ratings.selectExpr(
        "appid", "array(1d, appid / 9) AS factors"
    ).distinct()
    user_blocks = RatingBlocks(ratings, "user_id")
    messages = user_blocks.answer(
        user_blocks.send(app_factors), UpdateRule.of(Training(factors=2))
    )
    assert collect_tuples(messages.select("kind", length("values"))) == [
        (blocks.VECTORS, 100 * 2 * 8)
    ]


def test_implicit_model_is_unchanged_when_hot_key_is_split_across_blocks(
    spark, ratings
):
    config = Training(factors=3, iterations=2, regularisation=0.1, confidence=2.0)
    unsplit_model = RatingMatrix(ratings, "rating").fit(config)
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        split_model = RatingMatrix(ratings, "rating", per_block=60).fit(config)
    for expected_df, actual_df in (
        (unsplit_model.users, split_model.users),
        (unsplit_model.apps, split_model.apps),
    ):
        expected, actual = sorted(collect_tuples(expected_df)), sorted(
            collect_tuples(actual_df)
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert np.array([row[2] for row in actual]) == pytest.approx(
            np.array([row[2] for row in expected]), rel=1e-9
        )


def test_normal_equations_are_sent_only_for_hot_keys(spark, ratings):
    user_factors = ratings.selectExpr(
        "user_id", "array(1d, double(user_id)) AS factors"
    ).distinct()
    app_blocks = RatingBlocks(ratings, "appid", per_block=60)
    messages = app_blocks.answer(
        app_blocks.send(user_factors), UpdateRule.of(Training(factors=2))
    )
    hot_key_indices = [
        index
        for kind, index in collect_tuples(messages.select("kind", "number"))
        if kind == blocks.HOT_EQUATIONS
    ]
    assert set(hot_key_indices) == {0} and len(hot_key_indices) <= 2 * 5


def test_implicit_vectors_are_encoded_in_seven_bytes_per_element(spark, ratings):
    app_factors = ratings.selectExpr(
        "appid", "transform(sequence(1, 16), i -> sin(i + appid)) AS factors"
    ).distinct()
    user_blocks = RatingBlocks(ratings, "user_id")
    messages = user_blocks.answer(
        user_blocks.send(app_factors),
        UpdateRule.of(Training(factors=16, confidence=2.0)),
    )
    assert collect_tuples(
        messages.filter(col("kind") != blocks.PRODUCTS).select(length("values"))
    ) == [(100 * 114,)]


def test_quantized_vectors_preserve_double_precision_at_any_magnitude():
    matrix = (
        np.random.default_rng(5).normal(size=(601, 4))
        * np.logspace(-300, 300, 601)[:, None]
    )
    matrix = np.vstack([matrix, np.zeros(4), np.nextafter([1, -1, 1, -1], 0)])
    errors = np.abs(
        vectors.dequantize_vectors(vectors.quantize_vectors(matrix)) - matrix
    )
    assert (errors.max(axis=1) <= 2.0**-55 * np.abs(matrix).max(axis=1)).all()
    with pytest.raises(ValueError, match="finite"):
        vectors.quantize_vectors(np.array([[1.0, np.nan]]))


def test_model_is_unchanged_by_vector_quantization(spark, ratings, monkeypatch):
    matrix = RatingMatrix(ratings, "rating")
    config = Training(factors=3, iterations=3, confidence=2.0)
    quantized_factors = [
        row[2] for row in sorted(collect_tuples(matrix.fit(config).users))
    ]
    monkeypatch.setattr(UpdateRule, "compact", False)
    unquantized_factors = [
        row[2] for row in sorted(collect_tuples(matrix.fit(config).users))
    ]
    assert np.array(quantized_factors) == pytest.approx(
        np.array(unquantized_factors), abs=1e-12
    )


def test_blockwise_squared_error_matches_prediction_error(spark, ratings):
    hot_user_ratings = spark.range(150).selectExpr(
        "concat('c', id % 2) user_id", "id % 70 appid", "2d + id % 7 rating"
    )
    matrix = RatingMatrix(ratings.union(hot_user_ratings), "rating", per_block=60)
    _, (_, squared_error) = matrix.fit_in_stages(Training(factors=2), (1, 2))
    predictions = matrix.fit(Training(factors=2, iterations=2)).predict(matrix.ratings)
    assert squared_error == pytest.approx(
        predictions.selectExpr("sum(pow(rating - score, 2))").first()[0], rel=1e-9
    )
