"""Catalog pipeline: build three CSV exports and the stored app table from landed details and pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from playshelf.catalog import relational
from playshelf.catalog.apps import APP_COLUMNS, get_latest_apps, parse_details
from playshelf.catalog.matrix import TagColumns, build_master_table
from playshelf.catalog.store import open_app_table, read_app_csv
from playshelf.catalog.tags import get_distinct_tags, parse_pages, collect_tag_lists
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import Settings
from playshelf.sources import filesystem
from playshelf.sources.csv_files import write_csv
from playshelf.sources.lines import read_lines
from playshelf.sources.scratch import materialize
from playshelf.sources.tables import AppendTable

EXPORTS = ("app_table", "tag_matrix", "master_table")
LOAD_PARTS = 4


def read_apps(run: Run, details: str) -> DataFrame:
    """Build the app table from the landing files at `details`."""
    parsed = parse_details(read_lines(run.spark, details), run.quarantine)
    return materialize(
        get_latest_apps(parsed.select("line_id", *APP_COLUMNS)).select(APP_COLUMNS)
    )


def read_tag_lists(run: Run, pages: str) -> DataFrame:
    """Read each app's tag list from the landing files at `pages`."""
    return materialize(
        collect_tag_lists(
            get_distinct_tags(parse_pages(read_lines(run.spark, pages), run.quarantine))
        )
    )


def export_csv(run: Run, name: str, df: DataFrame) -> None:
    run.output(name, partial(write_csv, df))


def stored_table(run: Run) -> AppendTable:
    return open_app_table(run.spark, run.table_path(run.settings.stored_table))


def _load_app_table(run: Run) -> None:
    """Append the exported app CSV. The run identity is used as the load id, so restarts are idempotent."""
    table = stored_table(run)
    table.append(
        read_app_csv(run.spark, run.path("app_table"), run.quarantine),
        load=run.identity,
    )
    if run.settings.stored_table_name:
        table.register(run.settings.stored_table_name)


def _copy_to_database(run: Run) -> None:
    """Append via JDBC, creating the table with the declared types if needed. A retry may write duplicate rows."""
    apps = relational.enforce_declared_types(
        read_app_csv(run.spark, run.path("app_table"), run.quarantine), run.quarantine
    )
    options = {
        "createTableColumnTypes": relational.TYPED_TABLE_DDL,
        **run.settings.jdbc,
    }
    apps.write.save(format="jdbc", mode="append", **options)


def load_typed_table(
    run: Run, apps: DataFrame, until_part: int = LOAD_PARTS
) -> AppendTable:
    """Append the `apps` that conform to the relational schema to the output folder's typed table.

    Rows are staged as a run output and appended in LOAD_PARTS partitions, with load ids based on the run identity.
    A load that failed or stopped at `until_part` resumes from the staged data at the first missing partition.
    """

    def write_staging(path: str) -> None:
        part = pmod(xxhash64("steam_appid"), LOAD_PARTS)
        relational.enforce_declared_types(apps, run.quarantine).withColumn(
            "part", part
        ).write.partitionBy("part").parquet(path)

    table = relational.open_typed_table(run.spark, run.table_path("typed_apps"))
    staged = run.spark.read.schema(f"{table.schema.toDDL()}, part int").parquet(
        run.output("typed_apps", write_staging)
    )
    for part in range(until_part):
        table.append(staged.filter(col("part") == part), load=f"{run.identity}-{part}")
    return table


def build_catalog(run: Run, details: str, pages: str) -> None:
    """Run the stages 'app_table', 'tag_matrix', 'master_table', 'stored_table' and, if configured, 'database'."""
    if not run.finished(*EXPORTS):
        apps, tag_lists = run_concurrently(
            run.spark,
            partial(read_apps, run, details),
            partial(read_tag_lists, run, pages),
        )
        tag_columns = TagColumns.of(tag_lists)
        run_concurrently(
            run.spark,
            lambda: export_csv(run, "app_table", apps),
            lambda: export_csv(run, "tag_matrix", tag_columns.widen(tag_lists)),
            lambda: export_csv(
                run,
                "master_table",
                tag_columns.widen(build_master_table(apps, tag_lists)),
            ),
        )
    run.stage("stored_table", partial(_load_app_table, run))
    if run.settings.jdbc:
        run.stage("database", partial(_copy_to_database, run))


def run_catalog(
    spark: SparkSession,
    details: str,
    pages: str,
    output_dir: str | None,
    settings: Settings = Settings(),
    stamp: str | None = None,
) -> Run:
    """Build and load the catalog from landed details and pages. Pass an interrupted run's `stamp` to resume it."""
    filesystem.require(spark, details, pages)
    run = Run.open(spark, output_dir, settings, stamp=stamp)
    build_catalog(run, details, pages)
    return run
