"""Pipeline runs replayed from an archive. Each writes its run-stamped outputs to the `output` directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from playshelf.catalog.matrix import TagColumns, build_master_table
from playshelf.plans import catalog, crawl, full, recommend
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import DEFAULTS, Settings
from playshelf.sources.archive import (
    read_documents,
    read_table,
    restore_lines,
    table_path,
)
from playshelf.views import Views


def _crawl_inputs(spark: SparkSession, archive: str) -> crawl.CrawlInputs:
    return crawl.CrawlInputs(
        user_ids=restore_lines(spark, archive, "user_id_lines"),
        responses=table_path(archive, "inventory_responses"),
        directory=table_path(archive, "app_directory"),
        attempts=table_path(archive, "fetch_attempts"),
    )


def _restore_apps(run: Run, archive: str) -> DataFrame:
    return catalog.read_apps(run, restore_lines(run.spark, archive, "detail_lines"))


def _restore_tag_lists(run: Run, archive: str) -> DataFrame:
    return catalog.read_tag_lists(run, restore_lines(run.spark, archive, "page_lines"))


def full_run(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the latest crawl, build and load its catalog, and recommend ten games per user, with game names."""
    run = full.run_pipeline(spark, _crawl_inputs(spark, archive), output, settings)
    return full.read_named_recommendations(run)


def full_run_resume(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stop a full run after the catalog load, resume it, and return the record count of each output."""
    inputs = _crawl_inputs(spark, archive)
    partial_run = full.run_pipeline(spark, inputs, output, settings, until="catalog")
    return full.count_outputs(
        full.run_pipeline(
            spark, inputs, partial_run.folder, settings, stamp=partial_run.stamp
        )
    )


def crawl_run(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the latest crawl and report how many users and apps were processed."""
    inputs = _crawl_inputs(spark, archive)
    return crawl.crawl_report(crawl.run_crawl(spark, inputs, output, settings), inputs)


def catalog_run(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the catalog of all landed data and append it to the stored table, which is seeded from the archive."""
    run = Run.open(spark, output, settings)
    table = catalog.stored_table(run)
    details_path, pages_path, _ = run_concurrently(
        spark,
        partial(restore_lines, spark, archive, "detail_lines"),
        partial(restore_lines, spark, archive, "page_lines"),
        partial(table.append, read_table(spark, archive, "stored_apps"), "archive"),
    )
    catalog.run_catalog(
        spark, details_path, pages_path, run.folder, settings, stamp=run.stamp
    )
    return table.read()


def app_table(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export only the app table: one flat row per app."""
    run = Run.open(spark, output, settings)
    apps = _restore_apps(run, archive)
    catalog.export_csv(run, "app_table", apps)
    return apps


def tag_matrix(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export only the one-hot tag matrix, and return each row's tags and empty cell count."""
    run = Run.open(spark, output, settings)
    tag_lists = _restore_tag_lists(run, archive)
    tag_columns = TagColumns.of(tag_lists)
    catalog.export_csv(run, "tag_matrix", tag_columns.widen(tag_lists))
    return tag_lists.withColumn("empty_cells", len(tag_columns.tags) - size("tags"))


def master_table(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export only the wide master table, and return each row as the app columns plus an array of tags."""
    run = Run.open(spark, output, settings)
    apps, tag_lists = run_concurrently(
        spark,
        partial(_restore_apps, run, archive),
        partial(_restore_tag_lists, run, archive),
    )
    master = build_master_table(apps, tag_lists)
    catalog.export_csv(run, "master_table", TagColumns.of(tag_lists).widen(master))
    return master


def typed_app_load(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append apps that fit the relational column types to a typed table, stopping halfway and then resuming."""
    apps = Views(spark, archive).apps()
    partial_run = Run.open(spark, output)
    catalog.load_typed_table(partial_run, apps, until_part=catalog.LOAD_PARTS // 2)
    return catalog.load_typed_table(
        Run.open(spark, partial_run.folder, stamp=partial_run.stamp), apps
    ).read()


def recommend_games(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on all landed inventories and write each user's top ten recommendations as JSON."""
    inventories_path = restore_lines(spark, archive, "inventory_lines")
    return recommend.read_scores(
        recommend.run_recommendations(spark, inventories_path, output, settings)
    )


def recommendation_refresh(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recommendations as of a week before the latest ingestion, then the current ones, and compare them."""
    lines = read_documents(spark, archive, "inventory_lines")
    previous_run = Run.open(spark, output, settings)
    current_run = Run.open(spark, previous_run.folder, settings)
    recommend.build_refresh(previous_run, current_run, lines)
    recommend.publish_lists(previous_run)
    return recommend.publish_lists(current_run)
