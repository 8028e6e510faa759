"""The full pipeline: ingest a crawl, build and load its catalog, and generate recommendations under one run stamp."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playshelf.catalog.apps import APP_COLUMNS, select_with_appid_key
from playshelf.catalog.store import cast_app_columns
from playshelf.plans.catalog import EXPORTS, build_catalog, stored_table
from playshelf.plans.crawl import CrawlInputs, land_apps, land_users
from playshelf.plans.recommend import build_recommendations, read_scores
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import Settings
from playshelf.sources.csv_files import read_csv
from playshelf.sources.lines import read_lines

STEPS = ("crawl", "catalog", "recommend")


def run_pipeline(
    spark: SparkSession,
    inputs: CrawlInputs,
    output: str | None,
    settings: Settings = Settings(),
    output_format: str = "json",
    stamp: str | None = None,
    until: str = STEPS[-1],
) -> Run:
    """Run STEPS up to and including `until`. Pass the `stamp` of an interrupted run to resume it.

    The catalog depends only on the landed app data and the model only on the user data, so they run concurrently.
    If any stage fails, the run fails.
    """
    steps = STEPS[: STEPS.index(until) + 1]
    inputs.require(spark)
    run = Run.open(spark, output, settings, output_format, stamp)

    def run_app_stages() -> None:
        land_apps(run, inputs)
        if "catalog" in steps:
            build_catalog(run, run.path("details"), run.path("pages"))

    def run_user_stages() -> None:
        land_users(run, inputs)
        if "recommend" in steps:
            build_recommendations(run, read_lines(spark, run.path("inventories")))

    run_concurrently(spark, run_app_stages, run_user_stages)
    return run


def read_named_recommendations(run: Run) -> DataFrame:
    """Return (user_id, rank, appid, score, name) for a completed run. `name` is null for apps without details."""
    apps = cast_app_columns(read_csv(run.spark, run.path("app_table"), APP_COLUMNS))
    scores_with_names = read_scores(run).join(
        select_with_appid_key(apps, "name"), "appid", "left"
    )
    return scores_with_names.select("user_id", "rank", "appid", "score", "name")


def count_outputs(run: Run) -> DataFrame:
    """Return (output, records) with the record count of each stored output of a completed run."""
    line_files = ("inventories", "details", "pages", "recommendations")
    outputs = {
        **{name: read_lines(run.spark, run.path(name)) for name in line_files},
        **{
            name: read_csv(run.spark, run.path(name), ["steam_appid"])
            for name in EXPORTS
        },
        "stored_table": stored_table(run).read(),
    }
    counts = (
        df.select(lit(name).alias("output"), count("*").alias("records"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, counts)
