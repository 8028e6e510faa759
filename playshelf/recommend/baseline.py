"""Bias-only baseline model: per-game and per-user playtime effects, with no interaction terms."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, lit, log1p

from playshelf.recommend.least_squares import (
    RATINGS_PER_BLOCK,
    UpdateRule,
    RatingBlocks,
    run_alternating_updates,
)
from playshelf.recommend.model import union_sides
from playshelf.sources.scratch import materialize


def _regularised_means(
    counts: np.ndarray, equations: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Compute regularised effects. Each is encoded as (1, effect), so a key's first equation holds unweighted sums."""
    _, effect_sums, residual_sums = equations[:, 0].T
    return np.column_stack(
        [np.ones(len(counts)), (residual_sums - effect_sums) / (counts + shrinkage)]
    )


def fit_playtime_effects(
    ratings: DataFrame,
    iterations: int = 10,
    shrinkage: float = 5.0,
    per_block: int = RATINGS_PER_BLOCK,
) -> DataFrame:
    """Fit a multiplier of typical playtime for each user and app, returning (side, id, ratings, multiplier).

    App and user effects on log minutes are fitted alternately. Each mean is regularised by adding `shrinkage`
    pseudo-ratings with zero effect, which keeps the multiplier near 1 for keys with few ratings. Ratings are
    partitioned into blocks as in the factor model, and only effects are shuffled between blocks.
    """
    log_ratings = materialize(
        ratings.select("user_id", "appid", log1p("playtime").alias("log_minutes"))
    )
    global_mean = log_ratings.select(avg("log_minutes")).first()[0] or 0.0
    residuals = log_ratings.withColumn("rating", col("log_minutes") - global_mean)
    by_user = RatingBlocks(residuals, "user_id", per_block)
    initial_factors = (
        log_ratings.select("user_id").distinct().withColumn("factors", lit([1.0, 0.0]))
    )
    rule = UpdateRule(2, partial(_regularised_means, shrinkage=shrinkage))
    effects = union_sides(
        *run_alternating_updates(
            initial_factors, by_user, by_user.opposite(), rule, iterations
        )
    )
    return effects.select(
        "side", "id", "ratings", exp(col("factors")[1]).alias("multiplier")
    )
