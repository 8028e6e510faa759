"""Build the app table, one flat row per app, from the landed details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when, zeroifnull

from playshelf.functions.dates import parse_release_date
from playshelf.functions.text import blank_to_null
from playshelf.sources.landings import check_details
from playshelf.sources.quarantine import Quarantine, select_valid_rows

APP_TYPES = {
    "steam_appid": "bigint",
    "name": "string",
    "type": "string",
    "initial_price": "double",
    "release_date": "date",
    "score": "bigint",
    "recommendation": "bigint",
    "windows": "int",
    "mac": "int",
    "linux": "int",
    "header_image": "string",
}
APP_COLUMNS = list(APP_TYPES)
APP_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in APP_TYPES.items())
PLATFORMS = ("windows", "mac", "linux")

# Fields parsed from the `data` object of a details document.
_DETAILS_FIELD_TYPES = {
    "name": "string",
    "type": "string",
    "is_free": "boolean",
    "price_overview": "struct<initial:bigint>",
    "release_date": "struct<coming_soon:boolean,date:string>",
    "metacritic": "struct<score:bigint>",
    "recommendations": "struct<total:bigint>",
    "platforms": "struct<windows:boolean,mac:boolean,linux:boolean>",
    "header_image": "string",
}


def validate_app_lines(lines: DataFrame) -> DataFrame:
    """Validate details lines and flatten each document into the app columns."""
    # A missing flag does not imply the app is released, so the date is used only when coming_soon is false.
    is_released = ~col("data.release_date.coming_soon")
    extracted_columns = {
        **{
            name: blank_to_null(col(f"data.{name}"))
            for name in ("name", "type", "header_image")
        },
        "price_cents": when(col("data.is_free"), 0).otherwise(
            col("data.price_overview.initial")
        ),
        "release_text": when(is_released, blank_to_null(col("data.release_date.date"))),
        "score": col("data.metacritic.score"),
        "recommendation": col("data.recommendations.total"),
        **{
            platform: zeroifnull(col(f"data.platforms.{platform}").cast("int"))
            for platform in PLATFORMS
        },
    }
    derived_columns = {
        "initial_price": col("price_cents") / 100,
        "release_date": parse_release_date(col("release_text")),
    }
    return (
        check_details(lines, _DETAILS_FIELD_TYPES)
        .withColumns(extracted_columns)
        .withColumns(derived_columns)
        .drop("data")
    )


def has_unparseable_date() -> Column:
    return col("release_text").isNotNull() & col("release_date").isNull()


def parse_details(lines: DataFrame, quarantine: Quarantine | None = None) -> DataFrame:
    """Return one row per successful details line. Supports batch and streaming input.

    The output has the app columns, the source line columns, requested_id, price_cents and release_text.
    Missing, empty or wrongly typed fields become null. If a quarantine is given, invalid lines are written to
    it; rows with unparseable dates are reported there too, but remain in the output.
    """
    validated = validate_app_lines(lines)
    if quarantine is None:
        return select_valid_rows(validated).filter("success").drop("success")
    details = quarantine.screen(validated, "details").filter("success").drop("success")
    flagged = details.withColumn(
        "reason", when(has_unparseable_date(), "unreadable_date")
    )
    quarantine.note(
        flagged, "release_dates", ("line_id", "steam_appid", "release_text")
    )
    return details


def get_latest_apps(details: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate `details` by steam_appid (the id inside the document), keeping all columns.

    Values come from the latest line, nulls included, except that a platform is supported if any line says so.
    `aggregates` overrides the aggregation for specific columns. The output is also valid input, so the
    function can merge stored rows with new lines.
    """
    latest_columns = [
        name
        for name in details.columns
        if name not in ("steam_appid", *PLATFORMS, *aggregates)
    ]
    merged = details.groupBy("steam_appid").agg(
        max_by(struct(*latest_columns), "line_id").alias("newest"),
        *(F.max(platform).alias(platform) for platform in PLATFORMS),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return merged.select(
        *(
            f"newest.{name}" if name in latest_columns else name
            for name in details.columns
        )
    )


def select_with_appid_key(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus steam_appid aliased to `appid`, the join key used by inventories and readings."""
    return catalog.select(col("steam_appid").alias("appid"), *columns)


def filter_base_games(apps: DataFrame) -> DataFrame:
    """Keep only base games, excluding add-ons, demos and tools."""
    return apps.filter(col("type") == "game")
