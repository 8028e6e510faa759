"""Enforce the column types of a relational database on the app table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat_ws,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)

from playshelf.catalog.apps import APP_COLUMNS, PLATFORMS, has_unparseable_date
from playshelf.sources import filesystem
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.tables import AppendTable

# The widths of the table's VARCHAR columns, in code points, and its INT columns.
TEXT_WIDTHS = {"name": 500, "type": 15, "release_date": 20, "header_image": 100}
INT_COLUMNS = ("steam_appid", "score", "recommendation")

_TYPES = (
    {"initial_price": "FLOAT"}
    | dict.fromkeys(INT_COLUMNS, "INT")
    | dict.fromkeys(PLATFORMS, "BOOLEAN")
)
TYPED_TABLE_DDL = ", ".join(
    f"{name} {_TYPES.get(name) or f'VARCHAR({TEXT_WIDTHS[name]})'}"
    for name in APP_COLUMNS
)


def _build_violation(
    condition: Column, field: str, problem: str, value_column: str
) -> Column:
    value = col(value_column).cast("string").alias("value")
    return when(
        condition,
        struct(lit(field).alias("field"), lit(problem).alias("problem"), value),
    )


def _type_violations() -> list[Column]:
    return [
        *(
            _build_violation(length(name) > width, name, "too_long", name)
            for name, width in TEXT_WIDTHS.items()
        ),
        *(
            _build_violation(
                ~col(name).between(-(2**31), 2**31 - 1), name, "out_of_range", name
            )
            for name in INT_COLUMNS
        ),
    ]


def find_field_violations(apps: DataFrame) -> DataFrame:
    """Return (steam_appid, field, problem, value) for values a relational load would truncate, reject or lose."""
    date_violation = _build_violation(
        has_unparseable_date(), "release_date", "unreadable", "release_text"
    )
    return apps.select(
        "steam_appid", inline(array_compact(array(*_type_violations(), date_violation)))
    )


def enforce_declared_types(apps: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Cast apps to the declared types. Invalid rows are quarantined in full, with all their violations."""
    violations = array_compact(array(*_type_violations()))
    reasons = array_join(
        transform(violations, lambda v: concat_ws(" ", v["field"], v["problem"])), ", "
    )
    flagged = apps.select(*APP_COLUMNS, when(reasons != "", reasons).alias("reason"))
    valid_apps = quarantine.screen(flagged, "typed_apps", APP_COLUMNS)
    return valid_apps.select(
        *(col(name).cast(_TYPES.get(name, "STRING")) for name in APP_COLUMNS)
    )


def open_typed_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the keyless table of typed apps, creating it and its DDL declaration if they do not exist.

    Parquet has no VARCHAR lengths, so they are stored in the `declaration` directory and checked by
    `enforce_declared_types`.
    """
    ddl_dir = filesystem.join(path, "declaration")
    if not filesystem.exists(spark, ddl_dir):
        filesystem.publish(
            spark,
            ddl_dir,
            lambda tmp_dir: filesystem.write_text(
                spark, f"{tmp_dir}/columns", TYPED_TABLE_DDL
            ),
        )
    if (
        stored_ddl := filesystem.read_text(spark, f"{ddl_dir}/columns")
    ) != TYPED_TABLE_DDL:
        raise ValueError(f"{path} was created with other columns: {stored_ddl}")
    schema = ", ".join(f"{name} {_TYPES.get(name, 'STRING')}" for name in APP_COLUMNS)
    return AppendTable(spark, filesystem.join(path, "rows"), schema)
