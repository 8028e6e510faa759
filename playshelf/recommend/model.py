"""Matrix factorisation model: a factor vector per user and app, whose dot product predicts the rating."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playshelf.functions import vectors
from playshelf.recommend.least_squares import (
    RATINGS_PER_BLOCK,
    RatingBlocks,
    fit_als,
    fit_als_with_snapshots,
)
from playshelf.session import run_concurrently, configure_session
from playshelf.settings import Training
from playshelf.sources import filesystem
from playshelf.sources.scratch import materialize
from playshelf.sources.tables import AppendTable

_USER_SCHEMA = "user_id string, ratings bigint, factors array<double>"
_APP_SCHEMA = "appid bigint, ratings bigint, factors array<double>"


@dataclass(frozen=True)
class FactorModel:
    """`users` is (user_id, ratings, factors) and `apps` is (appid, ratings, factors), keyed by the original ids."""

    users: DataFrame
    apps: DataFrame
    training: Training

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` for each (user_id, appid) pair, or null if either id is missing from the model."""
        users = self.users.select("user_id", col("factors").alias("user_factors"))
        apps = self.apps.select("appid", col("factors").alias("app_factors"))
        score = vectors.dot(
            col("user_factors"), col("app_factors"), self.training.factors
        )
        joined_df = pairs.join(users, "user_id", "left").join(apps, "appid", "left")
        return joined_df.select(*pairs.columns, score.alias("score"))

    def fold_in(self, ratings: DataFrame, rating: str = "playtime") -> DataFrame:
        """Compute factors in the `users` schema from `ratings` (one inventory per user), without retraining."""
        matched_df = materialize(
            _as_ratings(ratings.join(self.apps, "appid", "left_semi"), rating)
        )
        return RatingBlocks(matched_df, "user_id").solve(
            self.apps, self.training, self.apps.join(matched_df, "appid", "left_semi")
        )

    def for_users(self, ids: DataFrame) -> "FactorModel":
        """Return the model filtered to the user ids in `ids`. Unknown ids are ignored."""
        return replace(
            self,
            users=self.users.join(
                ids.select("user_id").distinct(), "user_id", "left_semi"
            ),
        )

    def save(self, path: str) -> None:
        """Atomically write the factors and training config to a new directory."""
        spark = self.users.sparkSession

        def write_model(staging_dir: str) -> None:
            user_table = _user_table(spark, staging_dir)
            filesystem.write_text(
                spark,
                filesystem.join(staging_dir, "training.json"),
                json.dumps(asdict(self.training)),
            )
            run_concurrently(
                spark,
                lambda: user_table.append(self.users, "trained"),
                lambda: self.apps.write.parquet(filesystem.join(staging_dir, "apps")),
            )

        filesystem.publish(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        filesystem.require(spark, path)
        training = Training(
            **json.loads(
                filesystem.read_text(spark, filesystem.join(path, "training.json"))
            )
        )
        apps = (
            configure_session(spark)
            .read.schema(_APP_SCHEMA)
            .parquet(filesystem.join(path, "apps"))
        )
        return cls(_user_table(spark, path).read(), apps, training)


def _user_table(spark: SparkSession, model_path: str) -> AppendTable:
    return AppendTable(spark, filesystem.join(model_path, "users"), _USER_SCHEMA)


def fold_in_new_users(ratings: DataFrame, model_path: str) -> DataFrame:
    """Fold new users into a saved model and return their factors. Existing factors are unchanged."""
    spark = ratings.sparkSession
    model = FactorModel.load(spark, model_path)
    new_users = materialize(
        model.fold_in(ratings.join(model.users, "user_id", "left_anti"))
    )
    _user_table(spark, model_path).append(new_users)
    return new_users


def union_sides(users: DataFrame, apps: DataFrame) -> DataFrame:
    """Union user and app rows into one DataFrame keyed by (side, id). Each input's first column must be its key."""

    def label_side(side: str, df: DataFrame) -> DataFrame:
        key_col, *value_cols = df.columns
        return df.select(
            lit(side).alias("side"),
            col(key_col).cast("string").alias("id"),
            *value_cols
        )

    return label_side("user", users).union(label_side("app", apps))


def _as_ratings(rows: DataFrame, rating: str) -> DataFrame:
    return rows.select("user_id", "appid", col(rating).cast("double").alias("rating"))


class RatingMatrix:
    """Ratings prepared once for training any number of models.

    `ratings` has user_id, appid and the `rating` column, and is read several times, so it should be
    materialized. A model depends only on the ratings and its config, not on their partitioning or the cluster.

    To avoid aggregating the ratings by user, pass `users`: one row per user_id with its rating `count` and its
    `highest` absolute rating.
    """

    def __init__(
        self,
        ratings: DataFrame,
        rating: str = "playtime",
        per_block: int = RATINGS_PER_BLOCK,
        users: DataFrame | None = None,
    ):
        self.ratings = _as_ratings(ratings, rating)
        # Only the maximum rating is needed to initialise a user's factors.
        self._start_from = (
            users.selectExpr("user_id", "double(highest) AS rating")
            if users
            else self.ratings
        )
        self._by_user = RatingBlocks(self.ratings, "user_id", per_block, users)
        self._by_app = self._by_user.opposite()

    def fit(
        self, training: Training = Training(), read_once: bool = False
    ) -> FactorModel:
        """Fit a model by alternating least squares, solving for the users last.

        Set `read_once` if the model is read only once, e.g. to save it. The last step may then stay lazy, which
        avoids materializing a copy.
        """
        return FactorModel(
            *fit_als(
                self._start_from, self._by_user, self._by_app, training, read_once
            ),
            training
        )

    def fit_in_stages(
        self, training: Training, iterations: Sequence[int]
    ) -> list[tuple[FactorModel, float]]:
        """Train once and return the model and its sum of squared training errors at each count in `iterations`."""
        configs = [replace(training, iterations=count) for count in iterations]
        snapshots = fit_als_with_snapshots(
            self._start_from, self._by_user, self._by_app, training, iterations
        )
        ordered = (snapshots[count] for count in iterations)
        return [
            (FactorModel(users, apps, config), error)
            for config, (users, apps, error) in zip(configs, ordered)
        ]
