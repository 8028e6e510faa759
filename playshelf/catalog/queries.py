"""Catalog jobs that run on an archive. Jobs that persist a table write it to the `output` directory."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.catalog import estimates, history, relational, reports, store
from playshelf.catalog.matrix import build_master_table
from playshelf.catalog.similar import find_similar_by_tags
from playshelf.catalog.tags import (
    count_links,
    collect_tag_lists,
    compute_tag_cooccurrence,
)
from playshelf.functions.links import LinkSelector
from playshelf.players.inventories import extract_holdings
from playshelf.run import Run
from playshelf.sources.archive import read_table, restore_csv_files
from playshelf.sources.scratch import materialize_all
from playshelf.views import Views


def app_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Return each app's normalised tags."""
    return Views(spark, archive).tags()


def page_links(spark: SparkSession, archive: str) -> DataFrame:
    """Extract and count the navigation links of each page in a generic pages table."""
    return count_links(
        Views(spark, archive).documents("pages"), "page_id", LinkSelector("nav")
    )


def app_csv_load(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append the legacy CSV exports to the stored app table, creating it if it does not exist."""
    run = Run.open(spark, output)
    table = store.open_app_table(spark, run.table_path(run.settings.stored_table))
    apps = store.read_app_csv(
        spark, restore_csv_files(spark, archive), run.quarantine, windows_ends=True
    )
    table.append(apps, load=run.identity)
    return table.read()


def app_table_upsert(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Upsert the parsed apps into the current apps table, which is seeded from the archive's keyless table."""
    run = Run.open(spark, output)
    table = store.open_current_apps(spark, run.table_path("current_apps"))
    if table.batches():
        existing = table.read()
    else:
        existing = store.deduplicate_apps(
            read_table(spark, archive, "stored_apps"), run.quarantine
        )
    return store.upsert_apps(existing, Views(spark, archive).apps(), table)


def app_history(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Store every version of each app's name, price and critic score with its validity period."""
    table = history.open_history_table(
        spark, Run.open(spark, output).table_path("app_history")
    )
    table.replace(history.build_app_versions(Views(spark, archive).details()))
    return table.read()


def app_field_violations(spark: SparkSession, archive: str) -> DataFrame:
    """Report app values that violate the relational schema, and unparseable release dates."""
    return relational.find_field_violations(Views(spark, archive).apps())


def app_alias_resolution(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve each requested id to its canonical app so that editions can be merged."""
    return history.resolve_aliases(Views(spark, archive).details())


def catalog_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile app ids across sources to find delisted apps, crawl gaps and played games without details."""
    views = Views(spark, archive)
    return reports.reconcile_app_ids(
        views.directory(), views.apps(), views.tags(), views.ratings()
    )


def catalog_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise prices, critic scores and platforms by type and release year."""
    return reports.summarise_catalog(Views(spark, archive).apps())


def owner_estimate_bias(spark: SparkSession, archive: str) -> DataFrame:
    """Compare game ownership among crawled users with the directory's estimates."""
    views = Views(spark, archive)
    return reports.compare_with_estimates(
        views.directory(), extract_holdings(views.inventories())
    )


def tag_cooccurrence(spark: SparkSession, archive: str) -> DataFrame:
    """Compute co-occurrence statistics for tag pairs."""
    return compute_tag_cooccurrence(Views(spark, archive).tags())


def approx_similar_by_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Find up to ten approximate nearest neighbours for each app by tag similarity."""
    return find_similar_by_tags(Views(spark, archive).tags())


def critic_score_model(spark: SparkSession, archive: str) -> DataFrame:
    """Predict a critic score for every app."""
    views = Views(spark, archive)
    return estimates.estimate_critic_scores(
        build_master_table(views.apps(), collect_tag_lists(views.tags()))
    )


def missing_tag_prediction(spark: SparkSession, archive: str) -> DataFrame:
    """Predict three tags for played games that have none, and for a holdout set of tagged games."""
    views = Views(spark, archive)
    return estimates.suggest_tags_with_holdout(
        *materialize_all(views.plays(), views.tags())
    )
