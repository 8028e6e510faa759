"""App table storage: load CSV exports and upsert incoming apps, keeping one row per app."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, struct, when

from playshelf.catalog.apps import APP_COLUMNS, APP_SCHEMA, APP_TYPES
from playshelf.functions.text import blank_to_null
from playshelf.operators.ranking import latest_per_key
from playshelf.sources.csv_files import BAD_RECORD, read_csv
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import materialize
from playshelf.sources.tables import AppendTable, KeyedTable

# Accepted CSV formats for each type; the capture group is the value to cast. Legacy exports write
# integers as 85.0 and dates with a time component.
_CELL_PATTERNS = {
    "bigint": r"(-?[0-9]+)(?:\.0)?",
    "int": r"(-?[0-9]+)(?:\.0)?",
    "double": r"(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]{1,2})?)",
    "date": r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{1,2}:[0-9]{2}.*)?",
}


def _cast_cell(name: str, sql_type: str) -> Column:
    if sql_type == "string":
        return blank_to_null(col(name))
    return blank_to_null(
        regexp_extract(name, rf"\A{_CELL_PATTERNS[sql_type]}\z", 1)
    ).try_cast(sql_type)


def cast_app_columns(raw_apps: DataFrame) -> DataFrame:
    """Cast the app columns from CSV strings to their types. Empty or unparseable values become null."""
    return raw_apps.withColumns(
        {name: _cast_cell(name, sql_type) for name, sql_type in APP_TYPES.items()}
    )


def read_app_csv(
    spark: SparkSession, path: str, quarantine: Quarantine, windows_ends: bool = False
) -> DataFrame:
    """Read app CSV exports into typed rows. Records without exactly eleven fields are quarantined."""
    records = cast_app_columns(read_csv(spark, path, APP_COLUMNS, windows_ends)).select(
        *APP_COLUMNS,
        col("_metadata.file_path").alias("file"),
        when(col(BAD_RECORD).isNotNull(), "wrong_field_count").alias("reason"),
        col(BAD_RECORD).alias("raw_line"),
    )
    return quarantine.screen(records, "app_csv", ("file", "raw_line")).select(
        APP_COLUMNS
    )


def open_app_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the keyless, append-only app table, creating it if it does not exist."""
    return AppendTable(spark, path, APP_SCHEMA)


def open_current_apps(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current apps table (one row per app), creating it if it does not exist."""
    return KeyedTable(spark, path, APP_SCHEMA, ["steam_appid"])


def deduplicate_apps(apps: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Keep the row with the highest row_id for each app. Rows without an app id are quarantined."""
    has_id = col("steam_appid").isNotNull()
    quarantine.keep(
        apps.withColumn("reason", when(~has_id, "no_app_id")),
        "stored_apps",
        apps.columns,
    )
    return latest_per_key(apps.filter(has_id), ["steam_appid"], "row_id").select(
        APP_COLUMNS
    )


def upsert_apps(
    existing: DataFrame, incoming: DataFrame, table: KeyedTable
) -> DataFrame:
    """Upsert `incoming` into `existing` and overwrite `table` with the result.

    Both inputs must have one row per app. Returns the merged rows with an `action` column: 'inserted',
    'updated', 'unchanged', or 'kept' for an app that is absent from `incoming`.
    """

    def pack_values(apps: DataFrame, name: str) -> DataFrame:
        return apps.select("steam_appid", struct(*APP_COLUMNS[1:]).alias(name))

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = pack_values(existing, "old").join(
        pack_values(incoming, "new"), "steam_appid", "full"
    )
    resolved = joined.select(
        "steam_appid", coalesce(new, old).alias("app"), action.alias("action")
    )
    merged = materialize(resolved.select("steam_appid", "app.*", "action"))
    table.replace(merged)
    return merged
