"""The recommendation pipeline: train on landed inventories and rank the top games for each user."""

from collections.abc import Callable
from datetime import timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from playshelf.functions.dates import to_microseconds
from playshelf.players.inventories import (
    chosen_lines,
    extract_holdings,
    parse_inventories,
    filter_played_entries,
    extract_ratings,
    screen_inventories,
    with_rating_summary,
)
from playshelf.recommend.evaluation import compare_lists
from playshelf.recommend.model import FactorModel, RatingMatrix
from playshelf.recommend.serving import read_lists, recommend, write_lists
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import Settings
from playshelf.sources import filesystem
from playshelf.sources.landings import check_inventories
from playshelf.sources.lines import read_lines
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import materialize
from playshelf.sources.tables import KeyedTable

REFRESH_PERIOD = timedelta(days=7)

_SCORES_SCHEMA = "user_id string, rank int, appid bigint, score double"


def read_scores(run: Run) -> DataFrame:
    """Read the (user_id, rank, appid, score) rows from which the run's recommendations are written."""
    return run.spark.read.schema(_SCORES_SCHEMA).parquet(run.path("scores"))


def build_recommendations(
    run: Run,
    inventory_lines: DataFrame,
    accept: Callable[[DataFrame, Quarantine], DataFrame] = parse_inventories,
) -> None:
    """Run the 'model' (training), 'scores' (per-user app ranking) and 'recommendations' (JSON export) stages.

    `accept` quarantines invalid lines and returns the inventories from the valid ones.
    """
    settings = run.settings

    @cache
    def get_inventories() -> DataFrame:
        return accept(inventory_lines, run.quarantine)

    def write_model(path: str) -> None:
        latest_lines = chosen_lines(filter_played_entries(get_inventories())).select(
            "user_id", "games"
        )
        users = materialize(with_rating_summary(latest_lines))
        RatingMatrix(extract_ratings(users), users=users).fit(
            settings.training, read_once=True
        ).save(path)

    def write_scores(path: str) -> None:
        owned_apps = (
            extract_holdings(chosen_lines(get_inventories()))
            if settings.exclude_owned
            else None
        )
        scores = recommend(
            FactorModel.load(run.spark, run.path("model")),
            settings.list_length,
            owned_apps,
        )
        scores.write.parquet(path, compression="zstd")

    def write_json(path: str) -> None:
        write_lists(read_scores(run), path, settings.single_document, stored=True)

    run.output("model", write_model)
    run.output("scores", write_scores)
    run.output("recommendations", write_json)


def run_recommendations(
    spark: SparkSession,
    inventories_path: str,
    output: str | None,
    settings: Settings = Settings(),
    output_format: str = "json",
    stamp: str | None = None,
) -> Run:
    """Generate recommendations from landed inventories. Pass the `stamp` of an interrupted run to resume it."""
    filesystem.require(spark, inventories_path)
    run = Run.open(spark, output, settings, output_format, stamp)
    build_recommendations(run, read_lines(spark, inventories_path))
    return run


def exclude_last_period(lines: DataFrame, period: timedelta) -> DataFrame:
    """Return the lines that landed at least one `period` before the latest `run_at`."""
    latest_micros = lines.select(unix_micros(F.max("run_at"))).scalar()
    return lines.filter(
        unix_micros("run_at") <= latest_micros - to_microseconds(period)
    )


def build_refresh(
    previous_run: Run, current_run: Run, inventory_lines: DataFrame
) -> None:
    """Build `current_run` from all lines and `previous_run` without the last period. Each line is parsed once."""
    checked = materialize(check_inventories(inventory_lines))
    run_concurrently(
        current_run.spark,
        partial(
            build_recommendations,
            previous_run,
            exclude_last_period(checked, REFRESH_PERIOD),
            screen_inventories,
        ),
        partial(build_recommendations, current_run, checked, screen_inventories),
    )


def get_serving_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the (user_id, appids) table that serves the recommendation lists of an output directory."""
    path = filesystem.join(output, "published_lists")
    return KeyedTable(spark, path, "user_id string, appids array<bigint>", ["user_id"])


def publish_lists(run: Run) -> DataFrame:
    """Atomically overwrite the serving table with the run's lists, and return how each user's list changed."""
    table = get_serving_table(run.spark, run.folder)
    table.replace(
        read_lists(run.spark, run.path("recommendations")), batch=run.identity
    )
    return compare_lists(table.read(before=run.identity), table.read())
