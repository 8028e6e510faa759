"""Crawl pipeline: convert one crawl's raw responses into four timestamped landing datasets."""

from dataclasses import astuple, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playshelf.crawl import landing
from playshelf.crawl.directory import (
    get_listed_apps,
    read_directory_chunks,
    filter_valid_entries,
)
from playshelf.crawl.ids import read_user_ids
from playshelf.functions.text import trim_white_space
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import Settings
from playshelf.sources import filesystem
from playshelf.sources.archive import read_parquet, spread
from playshelf.sources.lines import read_lines


@dataclass(frozen=True)
class CrawlInputs:
    """Paths to a crawl's raw data. The user id list is text; the others are tables with the archive schemas."""

    user_ids: str
    responses: str
    directory: str
    attempts: str

    def require(self, spark: SparkSession) -> None:
        filesystem.require(spark, *astuple(self))


def land_users(run: Run, inputs: CrawlInputs) -> None:
    """Run the 'inventories' stage."""

    def write(path: str) -> None:
        responses = spread(
            read_parquet(run.spark, inputs.responses, "inventory_responses")
        )
        landing.write_inventories(
            read_user_ids(run.spark, inputs.user_ids), responses, path, run.quarantine
        )

    run.output("inventories", write)


def land_apps(run: Run, inputs: CrawlInputs) -> None:
    """Run the 'directory', 'details' and 'pages' stages. Directory chunks are written unmodified."""
    if run.finished("directory", "details", "pages"):
        return
    chunks = read_directory_chunks(run.spark, inputs.directory)
    apps = filter_valid_entries(chunks, run.quarantine)
    attempts = spread(read_parquet(run.spark, inputs.attempts, "fetch_attempts"))

    def write_details(path: str) -> None:
        landing.write_details(
            landing.resolve_details(apps, attempts, run.settings.max_attempts), path
        )

    def write_pages(path: str) -> None:
        landing.write_pages(
            landing.resolve_pages(apps, attempts, run.settings.max_attempts), path
        )

    run_concurrently(
        run.spark,
        partial(run.output, "directory", chunks.write.parquet),
        partial(run.output, "details", write_details),
        partial(run.output, "pages", write_pages),
    )


def run_crawl(
    spark: SparkSession,
    inputs: CrawlInputs,
    output_dir: str | None,
    settings: Settings = Settings(),
    stamp: str | None = None,
) -> Run:
    """Write one crawl's landing datasets to `output_dir`. Pass an interrupted run's `stamp` to resume it."""
    inputs.require(spark)
    run = Run.open(spark, output_dir, settings, stamp=stamp)
    run_concurrently(
        spark, partial(land_users, run, inputs), partial(land_apps, run, inputs)
    )
    return run


def crawl_report(run: Run, inputs: CrawlInputs) -> DataFrame:
    """Return row counts (stage, requested, landed, landed_null, dropped) based on the run's output files."""
    line = col("raw_line")

    def count_stage_rows(stage: str, requests: DataFrame, is_null: Column) -> DataFrame:
        landed = read_lines(run.spark, run.path(stage)).select(
            count("*").alias("landed"), count_if(is_null).alias("landed_null")
        )
        requested = requests.select(count("*")).scalar()
        return landed.select(
            lit(stage).alias("stage"), requested.alias("requested"), "*"
        )

    apps = get_listed_apps(
        read_parquet(run.spark, run.path("directory"), "app_directory")
    )
    stage_counts = (
        count_stage_rows(
            "inventories",
            read_user_ids(run.spark, inputs.user_ids),
            line.endswith("null}"),
        ),
        count_stage_rows("details", apps, trim_white_space(line) == "null"),
        count_stage_rows("pages", apps, lit(False)),
    )
    return reduce(DataFrame.union, stage_counts).withColumn(
        "dropped", col("requested") - col("landed")
    )
