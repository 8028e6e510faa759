"""App version history (SCD Type 2) and resolution of ids that redirect to another app."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from playshelf.operators.graph import follow_pointers
from playshelf.operators.ranking import latest_per_key
from playshelf.sources.scratch import materialize
from playshelf.sources.tables import KeyedTable

TRACKED_COLUMNS = ("name", "initial_price", "score")
_HISTORY_SCHEMA = (
    "steam_appid bigint, version int, name string, initial_price double, score bigint, "
    "valid_from timestamp, valid_to timestamp, runs bigint"
)


def open_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the app version table, creating it if it does not exist."""
    return KeyedTable(spark, path, _HISTORY_SCHEMA, ["steam_appid", "version"])


def get_latest_apps_per_run(details: DataFrame) -> DataFrame:
    """Return the latest record for each app in each run."""
    return latest_per_key(details, ["steam_appid", "run_at"], "line_id")


def build_app_versions(details: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which an app's name, price and critic score were unchanged.

    Lines are first deduplicated by app and run, so each window partition has at most one row per run, no
    matter how often a popular app was fetched.
    """
    app_window = Window.partitionBy("steam_appid").orderBy("run_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    starts_version = ~tracked_values.eqNullSafe(lag(tracked_values).over(app_window))
    versioned_rows = (
        get_latest_apps_per_run(
            details.select("steam_appid", "run_at", "line_id", *TRACKED_COLUMNS)
        )
        .withColumn("starts_version", starts_version)
        .withColumn("version", count_if("starts_version").over(app_window).cast("int"))
    )
    versions = versioned_rows.groupBy("steam_appid", "version", *TRACKED_COLUMNS).agg(
        F.min("run_at").alias("valid_from"), count("*").alias("runs")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("steam_appid").orderBy("version")
    )
    return versions.select(
        "steam_appid",
        "version",
        *TRACKED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        "runs"
    )


def resolve_aliases(details: DataFrame) -> DataFrame:
    """Resolve each requested id to its canonical app, returning (requested_id, canonical_id, hops, looped).

    An id redirects when its latest response describes another app. Ids in a redirect cycle resolve to the
    lowest id in the cycle.
    """
    edges = materialize(
        details.groupBy(col("requested_id").alias("src")).agg(
            max_by("steam_appid", "line_id").alias("dst")
        )
    )
    resolved = follow_pointers(edges.filter(col("src") != col("dst")))
    return edges.join(resolved, "src", "left").select(
        col("src").alias("requested_id"),
        coalesce("end", "src").alias("canonical_id"),
        when(col("end").isNull(), 0).otherwise(col("hops")).cast("int").alias("hops"),
        coalesce("looped", lit(False)).alias("looped"),
    )
