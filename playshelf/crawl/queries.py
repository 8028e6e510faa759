"""Crawl jobs that run on an archive. Jobs that write files put them in the `output` folder."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playshelf.crawl import landing
from playshelf.crawl.attempts import audit_rate_limit
from playshelf.crawl.compaction import (
    compact_details,
    compact_inventories,
    compact_pages,
)
from playshelf.crawl.directory import (
    get_latest_entries,
    read_documents,
    filter_valid_entries,
    write_documents,
)
from playshelf.crawl.drift import profile_json_fields
from playshelf.crawl.ids import count_id_occurrences, read_user_ids
from playshelf.crawl.schedule import schedule_requests, write_schedule
from playshelf.crawl.validation import (
    summarise_runs,
    count_validation_results,
    validate_landing_lines,
    quarantine_invalid_lines,
    summarise_inventories,
)
from playshelf.crawl.worklists import find_missing_fetches, find_users_to_recrawl
from playshelf.run import Run
from playshelf.session import run_concurrently
from playshelf.settings import DEFAULTS, Settings
from playshelf.sources.archive import read_table, restore_lines, write_tables
from playshelf.sources.lines import read_lines, write_lines
from playshelf.sources.scratch import materialize
from playshelf.views import Views

_LANDING_TABLES = {
    "inventories": "inventory_lines",
    "details": "detail_lines",
    "pages": "page_lines",
}

# By default, a scheduled crawl targets the mirrors of the two services.
MIRROR_CRAWL = Settings(
    url_templates={
        "details": "https://mirror.example.com/details/[app_id]",
        "page": "https://mirror.example.org/page/[app_id]",
    }
)


def _load_landings(views: Views) -> dict[str, DataFrame]:
    return {source: views.documents(table) for source, table in _LANDING_TABLES.items()}


def _get_pending_fetches(
    views: Views, apps: DataFrame, settings: Settings
) -> DataFrame:
    return find_missing_fetches(
        apps,
        views.documents("detail_lines"),
        views.documents("page_lines"),
        settings.url_templates,
    )


def user_id_list(spark: SparkSession, archive: str) -> DataFrame:
    """Count the occurrences of each distinct id in the user id file."""
    return count_id_occurrences(
        read_user_ids(spark, restore_lines(spark, archive, "user_id_lines"))
    )


def directory_entries(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Return the latest statistics and estimated owners for each app in the directory."""
    chunks = Views(spark, archive).documents("app_directory")
    return get_latest_entries(
        filter_valid_entries(chunks, Run.open(spark, output).quarantine)
    )


def land_app_directory(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Land the directory chunks as JSON text, then read back each chunk's status and document."""
    chunks = Views(spark, archive).documents("app_directory")
    run = Run.open(spark, output)
    return read_documents(
        spark,
        run.output(
            "directory_documents", partial(write_documents, chunks, run.quarantine)
        ),
    )


def land_inventories(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Land the listed users' inventories, and summarise each line that was written."""
    run = Run.open(spark, output)
    ids = read_user_ids(spark, restore_lines(spark, archive, "user_id_lines"))
    responses = Views(spark, archive).documents("inventory_responses")
    path = run.output(
        "inventories",
        partial(landing.write_inventories, ids, responses, quarantine=run.quarantine),
    )
    return summarise_inventories(read_lines(spark, path))


def land_app_details(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the app directory unchanged and land one details line for each of its apps."""
    views = Views(spark, archive)
    run = Run.open(spark, output, settings)
    run.output("directory", read_table(spark, archive, "app_directory").write.parquet)
    details = landing.resolve_details(
        views.directory(), views.documents("fetch_attempts"), settings.max_attempts
    )
    run.output("details", partial(landing.write_details, details))
    return details


def land_app_pages(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land the page of each directory app whose page request got a response."""
    views = Views(spark, archive)
    run = Run.open(spark, output, settings)
    attempts = views.documents("fetch_attempts")
    pages = materialize(
        landing.resolve_pages(views.directory(), attempts, settings.max_attempts)
    )
    run.output("pages", partial(landing.write_pages, pages))
    return pages


def fetch_worklist(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the pending details and page requests so that an interrupted crawl can resume."""
    views = Views(spark, archive)
    run = Run.open(spark, output, settings)
    requests = _get_pending_fetches(views, views.directory(), settings)
    return spark.read.schema(requests.schema).json(
        run.output("fetch_worklist", requests.write.json)
    )


def crawl_schedule(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    settings: Settings = MIRROR_CRAWL,
) -> DataFrame:
    """Distribute pending requests across the crawlers, most owned apps first, and write each crawler's schedule."""
    views = Views(spark, archive)
    run = Run.open(spark, output, settings)
    apps = materialize(views.directory().select("app_id", "owners"))
    schedule = schedule_requests(
        _get_pending_fetches(views, apps, settings), apps, settings.crawlers
    )
    run.output(
        "crawl_schedule", partial(write_schedule, schedule, settings.max_attempts)
    )
    return schedule


def user_recrawl_worklist(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write the ids whose inventory is missing or stale as the next crawl's id file."""
    views = Views(spark, archive)
    run = Run.open(spark, output)
    users_to_recrawl = materialize(
        find_users_to_recrawl(views.user_ids(), views.documents("inventory_lines"))
    )
    run.output("user_worklist", partial(write_lines, users_to_recrawl, col("user_id")))
    return users_to_recrawl


def landing_quarantine(
    spark: SparkSession, archive: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines of the three landing tables and write line counts. If `strict`, fail on an invalid line."""
    run = Run.open(spark, output, Settings(strict=strict))
    validated = validate_landing_lines(_load_landings(Views(spark, archive)))
    run.output("line_counts", count_validation_results(validated).write.json)
    return quarantine_invalid_lines(validated, run.quarantine)


def landing_compaction(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Compact the landing tables into a new archive that produces the same catalog and ratings."""
    views = Views(spark, archive)
    compactors = {
        "inventory_lines": compact_inventories,
        "detail_lines": compact_details,
        "page_lines": compact_pages,
    }
    compacted = run_concurrently(
        spark,
        *(
            partial(compact, views.documents(table))
            for table, compact in compactors.items()
        )
    )
    compacted_path = Run.open(spark, output).output(
        "compacted_archive", partial(write_tables, dict(zip(compactors, compacted)))
    )
    stored_tables = (
        read_table(spark, compacted_path, table).select(
            lit(source).alias("source"), "*"
        )
        for source, table in _LANDING_TABLES.items()
    )
    return reduce(DataFrame.union, stored_tables)


def details_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the fields of the landed details by path and JSON type, with how often and when each was seen."""
    return profile_json_fields(Views(spark, archive).documents("detail_lines"))


def landing_run_counters(spark: SparkSession, archive: str) -> DataFrame:
    """Count the lines, rejected lines and keys per landing table and run."""
    return summarise_runs(_load_landings(Views(spark, archive)))


def rate_limit_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report how close each crawler came to the details service's rate limit."""
    return audit_rate_limit(read_table(spark, archive, "fetch_attempts"))
