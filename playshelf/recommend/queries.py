"""Model training and serving jobs that run on an archive.

Jobs that write files put them in the `output` directory. Jobs that serve from the playtime model take the path
of a saved `model`, as written by `als_factors`, and train one first only if none is given. `settings`
controls how that model is trained and the length of the recommendation lists.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.crawl.responses import deciding_responses, parse_response_games
from playshelf.players.inventories import (
    chosen_lines,
    extract_holdings,
    extract_ratings,
)
from playshelf.players.readings import aggregate_holdings
from playshelf.recommend import fallbacks, serving
from playshelf.recommend.baseline import fit_playtime_effects
from playshelf.recommend.model import FactorModel, fold_in_new_users, union_sides
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import DEFAULTS, Settings
from playshelf.sources import filesystem
from playshelf.sources.scratch import materialize, materialize_all
from playshelf.views import Views

logger = logging.getLogger(__name__)


def _train_and_save(views: Views, run: Run) -> str:
    return run.output("model", views.playtime_model().save)


def _get_model_and_holdings(
    views: Views, model_path: str | None
) -> tuple[FactorModel, DataFrame]:
    inventories = materialize(views.chosen_lines())
    return views.playtime_model(
        model_path, extract_ratings(inventories)
    ), extract_holdings(inventories)


def _write_recommendations(ranked: DataFrame, run: Run) -> DataFrame:
    """Write the recommendations as JSON and return exactly the rows that were written."""
    ranked = materialize(ranked)
    run.output("recommendations", partial(serving.write_lists, ranked))
    return ranked


def als_factors(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the playtime model, then return the saved user and app factors."""
    views = Views(spark, archive, settings.training)
    run = Run.open(spark, output, settings)
    saved_model = FactorModel.load(spark, _train_and_save(views, run))
    return union_sides(saved_model.users, saved_model.apps)


def als_fold_in(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fold new users from the latest crawl into the saved model without retraining it."""
    views = Views(spark, archive, settings.training)
    run = Run.open(spark, output, settings)
    valid_responses, model_path = run_concurrently(
        spark,
        lambda: parse_response_games(
            views.documents("inventory_responses"), run.quarantine
        ),
        lambda: model or _train_and_save(views, run),
    )
    return fold_in_new_users(
        extract_ratings(deciding_responses(valid_responses)), model_path
    )


def backlog_scores(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict playtime for games that a user owns but has never played."""
    return serving.score_backlog(
        *_get_model_and_holdings(Views(spark, archive, settings.training), model)
    )


def recommend_listed_users(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend games for the users in the id file, skipping those missing from the saved model."""
    views = Views(spark, archive, settings.training)
    run = Run.open(spark, output, settings)
    saved_model = FactorModel.load(spark, model or _train_and_save(views, run))
    return _write_recommendations(
        serving.recommend(
            saved_model.for_users(views.user_ids()), settings.list_length
        ),
        run,
    )


def recommend_unowned(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top-k games per user, excluding games they already own."""
    factor_model, holdings = _get_model_and_holdings(
        Views(spark, archive, settings.training), model
    )
    return _write_recommendations(
        serving.recommend(factor_model, settings.list_length, owned=holdings),
        Run.open(spark, output, settings),
    )


def approx_recommend_games(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the approximate top-k games per user. No omitted game scores over 10% above the last one listed."""
    factor_model = Views(spark, archive, settings.training).playtime_model(model)
    return serving.recommend(factor_model, settings.list_length, slack=0.1)


def recommend_by_platform(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each user and platform, recommend released base games that support the platform."""
    views = Views(spark, archive, settings.training)
    factor_model, apps = run_concurrently(
        spark, partial(views.playtime_model, model), lambda: materialize(views.apps())
    )
    return serving.recommend_per_platform(factor_model, apps, settings.list_length)


def app_audiences(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each game's top-k non-owners by predicted playtime."""
    factor_model, holdings = _get_model_and_holdings(
        Views(spark, archive, settings.training), model
    )
    return serving.find_audiences(factor_model, holdings, settings.list_length)


def similar_games_by_factors(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each game's k nearest neighbours in the learned factor space."""
    return serving.find_nearest_apps(
        Views(spark, archive, settings.training).playtime_model(model),
        settings.list_length,
    )


def recommend_implicit(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top-k unowned games per user from an implicit-feedback model that uses playtime as confidence."""
    holdings = materialize(aggregate_holdings(Views(spark, archive).readings()))
    ranked = serving.recommend(
        serving.fit_implicit_model(holdings), settings.list_length, owned=holdings
    )
    return _write_recommendations(ranked, Run.open(spark, output, settings))


def cold_user_fallback(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the most played games to the cold-start users in the id file."""
    views = Views(spark, archive)
    inventories = materialize(views.inventories())
    ratings = materialize(extract_ratings(chosen_lines(inventories)))
    ranked = fallbacks.recommend_for_cold_users(
        views.user_ids(), ratings, extract_holdings(inventories), settings.list_length
    )
    return _write_recommendations(ranked, Run.open(spark, output, settings))


def favourite_tag_picks(spark: SparkSession, archive: str) -> DataFrame:
    """Recommend ten catalog games with each user's favourite tag, including games that nobody has played."""
    views = Views(spark, archive)
    return fallbacks.recommend_by_favourite_tag(
        *materialize_all(
            extract_holdings(views.chosen_lines()), views.tags(), views.apps()
        )
    )


def playtime_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a baseline that separates playtime into per-game and per-user effects."""
    return fit_playtime_effects(Views(spark, archive).ratings())
