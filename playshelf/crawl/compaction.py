"""Compaction of the landing tables to the lines that still affect downstream results.

Each line emits retention keys, such as (platform, app id). A line is retained if it has the highest line_id for
any of its keys. Only the keys and line ids are shuffled to find those lines, and duplicate keys are first
aggregated map-side in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from playshelf.catalog.apps import PLATFORMS, validate_app_lines
from playshelf.catalog.tags import parse_pages
from playshelf.crawl.worklists import is_details_response
from playshelf.operators.joins import skew_safe_join
from playshelf.players.inventories import has_played_entry, parse_inventories


def _retention_key(
    category: Column | str, key_col: str, condition: Column | bool = True
) -> Column:
    return when(
        lit(condition), struct(lit(category).alias("about"), col(key_col).alias("key"))
    )


def _select_retained_lines(
    lines: DataFrame, parsed: DataFrame, retention_keys: Column
) -> DataFrame:
    line_keys = parsed.select("line_id", inline(array_compact(retention_keys)))
    latest = line_keys.groupBy("about", "key").agg(F.max("line_id").alias("line_id"))
    return skew_safe_join(
        lines, latest.select("line_id").distinct(), "line_id", "left_semi"
    )


def compact_inventories(lines: DataFrame) -> DataFrame:
    """Keep each user's latest valid line and their latest line with a played game."""
    retention_keys = array(
        _retention_key("valid", "user_id"),
        _retention_key("played", "user_id", has_played_entry()),
    )
    return _select_retained_lines(lines, parse_inventories(lines), retention_keys)


def compact_details(lines: DataFrame) -> DataFrame:
    """Keep the latest response and success per requested id, and the latest success per app and per app platform."""
    is_success = col("reason").isNull() & col("success")
    retention_keys = array(
        _retention_key("answer", "requested_id", is_details_response()),
        _retention_key("success", "requested_id", is_success),
        _retention_key("app", "steam_appid", is_success),
        *(
            _retention_key(platform, "steam_appid", is_success & (col(platform) == 1))
            for platform in PLATFORMS
        ),
    )
    return _select_retained_lines(lines, validate_app_lines(lines), retention_keys)


def compact_pages(lines: DataFrame) -> DataFrame:
    """Keep the latest page per app and per (app, tag). Tags are never empty, so "" is a sentinel for the page itself."""
    retention_keys = transform(
        array_append("tags", ""), lambda tag: _retention_key(tag, "steam_appid")
    )
    return _select_retained_lines(lines, parse_pages(lines), retention_keys)
