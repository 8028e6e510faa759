"""Top-k recommendations from a factor model. `owned` is any DataFrame of (user_id, appid)."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    log1p,
    sort_array,
    struct,
)

from playshelf.catalog.apps import PLATFORMS, select_with_appid_key, filter_base_games
from playshelf.functions import vectors
from playshelf.operators.retrieval import best_matches
from playshelf.recommend.model import FactorModel, RatingMatrix
from playshelf.session import run_concurrently
from playshelf.settings import LIST_LENGTH, Training
from playshelf.sources.lines import (
    read_json_members,
    write_json_document,
    write_keyed_json,
)
from playshelf.sources.scratch import materialize

IMPLICIT_TRAINING = Training(
    factors=16, iterations=8, regularisation=0.1, confidence=2.0
)


def recommend(
    model: FactorModel,
    k: int = LIST_LENGTH,
    owned: DataFrame | None = None,
    slack: float = 0.0,
) -> DataFrame:
    """Return each user's top `k` apps as (user_id, rank, appid, score), excluding `owned` apps if given.

    With a nonzero `slack`, the search skips apps that could exceed the k-th score by at most that fraction.
    """
    return best_matches(
        model.users, model.apps, model.training.factors, k, owned, slack
    )


def recommend_per_platform(
    model: FactorModel, apps: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return (user_id, platform, rank, appid, score, name) for the top `k` released base games on each platform."""
    released_df = select_with_appid_key(
        filter_base_games(apps).filter(col("release_date").isNotNull()),
        "name",
        *PLATFORMS
    )
    games = materialize(model.apps.join(released_df, "appid"))

    def rank_games(platform: str) -> DataFrame:
        ranked = best_matches(
            model.users, games.filter(col(platform) == 1), model.training.factors, k
        )
        return ranked.withColumn("platform", lit(platform))

    platform_dfs = run_concurrently(
        apps.sparkSession, *(partial(rank_games, platform) for platform in PLATFORMS)
    )
    joined_df = reduce(DataFrame.union, platform_dfs).join(
        games.select("appid", "name"), "appid"
    )
    return joined_df.select("user_id", "platform", "rank", "appid", "score", "name")


def find_audiences(
    model: FactorModel, owned: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each app's top `k` non-owners by predicted playtime as (appid, rank, user_id, score)."""
    return best_matches(model.apps, model.users, model.training.factors, k, owned)


def find_nearest_apps(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return each app's `k` nearest other apps by cosine similarity as (appid, rank, neighbour, cosine)."""
    size = model.training.factors
    unit_vectors = model.apps.select(
        "appid", vectors.l2_normalise(col("factors"), size).alias("factors")
    )
    self_pairs = model.apps.select("appid", col("appid").alias("neighbour"))
    neighbours = best_matches(
        unit_vectors,
        unit_vectors.withColumnRenamed("appid", "neighbour"),
        size,
        k,
        self_pairs,
    )
    cosine = least(greatest("score", lit(-1.0)), lit(1.0))
    return neighbours.select("appid", "rank", "neighbour", cosine.alias("cosine"))


def score_backlog(model: FactorModel, holdings: DataFrame) -> DataFrame:
    """Return (user_id, appid, known, score) for owned but unplayed games. `known` is true if the score is not null."""
    scored_df = model.predict(holdings.filter(col("minutes") == 0))
    return scored_df.select(
        "user_id", "appid", col("score").isNotNull().alias("known"), "score"
    )


def fit_implicit_model(
    holdings: DataFrame, training: Training = IMPLICIT_TRAINING
) -> FactorModel:
    """Fit an implicit-feedback model of whether a user would play an app, using log minutes only as confidence."""
    plays = holdings.filter(col("minutes") > 0).withColumn("strength", log1p("minutes"))
    return RatingMatrix(plays, "strength").fit(training)


def _group_adjacent_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group consecutive (user_id, entry) rows with the same user into (user_id, entries), within each batch."""
    for batch in batches:
        user_runs = pc.run_end_encode(batch["user_id"])
        entries = pa.ListArray.from_arrays(
            np.append(0, user_runs.run_ends), batch["entry"]
        )
        yield pa.record_batch({"user_id": user_runs.values, "entries": entries})


def collect_ranked_lists(ranked: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate (user_id, appid, rank) into (user_id, appids) in rank order. Ranks must number a user's rows from 1.

    Set `stored` if the rows are read directly from files, where a user's rows are mostly contiguous. They are then
    read once and grouped within partitions, and only groups shorter than a full list are shuffled.
    """
    entries_df = ranked.select("user_id", struct("rank", "appid").alias("entry"))
    lists_df = entries_df.groupBy("user_id").agg(collect_list("entry").alias("entries"))
    if stored:
        preaggregated_df = entries_df.mapInArrow(
            _group_adjacent_entries, lists_df.schema.simpleString()
        )
        stats_cols = {
            "length": F.size("entries"),
            "last_rank": array_max("entries.rank"),
        }
        groups_df = materialize(preaggregated_df.withColumns(stats_cols))
        is_complete = col("length") == (
            groups_df.select(F.max("last_rank")).first()[0] or 0
        )
        merged_df = (
            groups_df.filter(~is_complete)
            .groupBy("user_id")
            .agg(flatten(collect_list("entries")))
        )
        lists_df = (
            groups_df.filter(is_complete).select(lists_df.columns).union(merged_df)
        )
    return lists_df.select("user_id", sort_array("entries")["appid"].alias("appids"))


def write_lists(
    ranked: DataFrame, path: str, single_document: bool = False, stored: bool = False
) -> None:
    """Write {user id: [appid, ...]} in rank order, as one JSON line per user or as the parts of one JSON document."""
    lists_df = collect_ranked_lists(ranked, stored)
    if single_document:
        write_json_document(materialize(lists_df), "user_id", "appids", path)
    else:
        write_keyed_json(lists_df, "user_id", "appids", path)


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read (user_id, appids) from either format written by `write_lists`."""
    return read_json_members(spark, path, "array<bigint>").toDF("user_id", "appids")
