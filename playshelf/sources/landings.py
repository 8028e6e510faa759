"""Validation for the three landing datasets, in which each line is a JSON object with a single key.

Each check takes a batch or streaming DataFrame with a raw_line column and returns one row per line: the other
input columns, the parsed content, and `reason`. For invalid lines, `reason` identifies the first failed rule
and raw_line is retained; for valid lines, both are null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, map_entries, when

from playshelf.functions import strict_json
from playshelf.functions.reuse import evaluate_once
from playshelf.functions.text import numeric_id, trim_white_space

GAMES_TYPE = "array<struct<appid:bigint,playtime_forever:bigint>>"

# Matches the text after a JSON key whose value is unambiguously a 64-bit integer or null.
_PLAIN_INTEGER_PATTERN = r": ?(?:-?[0-9]{1,18}+|null)[,}]"


def parse_games(text: Column, schema: str) -> Column:
    """Parse JSON with strict typing. `schema` must have no scalar fields other than those in GAMES_TYPE.

    Games make up most of a crawl, so per-value type checks are skipped when the raw text shows that no type
    coercion can occur, which is almost always the case.
    """
    needs_type_check = text.contains("\\")
    for field_name in ("appid", "playtime_forever"):
        needs_type_check |= text.rlike(f'"{field_name}"(?!{_PLAIN_INTEGER_PATTERN})')
    return when(needs_type_check, strict_json.read(text, schema)).otherwise(
        strict_json.parse(text, schema)
    )


def _extract_key_value(lines: DataFrame, document: Column) -> DataFrame:
    """Add `key` and `value` columns from the `document` map, and set `reason` unless it has exactly one entry."""
    line = col("raw_line")
    entry = get("entries", 0)
    parse_error = (
        when(trim_white_space(line) == "", "blank")
        .when(strict_json.parse(line).isNull(), "malformed")
        .when(trim_white_space(line) == "null", "null_line")
        .otherwise("not_single_key")
    )
    reason = when(~array_size("entries").eqNullSafe(1), parse_error)
    parsed_df = evaluate_once(lines, entries=map_entries(document))
    return parsed_df.withColumns(
        {"reason": reason, "key": entry["key"], "value": entry["value"]}
    )


def _finalize_validation(
    lines: DataFrame, parsed_df: DataFrame, content_reason: Column, *content_cols: str
) -> DataFrame:
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    return evaluate_once(parsed_df, verdict=coalesce("reason", content_reason)).select(
        *passthrough_cols,
        *content_cols,
        col("verdict").alias("reason"),
        when(col("verdict").isNotNull(), col("raw_line")).alias("raw_line"),
    )


def check_inventories(lines: DataFrame) -> DataFrame:
    """Validate {user id: [game, ...]} lines and extract user_id and games; games is null for private profiles."""
    line = col("raw_line")
    parsed_df = _extract_key_value(
        lines, parse_games(line, f"map<string,{GAMES_TYPE}>")
    )
    is_valid_inventory = col("games").isNotNull() | line.rlike(r"null\s*\}\s*\z")
    reason = when(col("user_id") == "", "bad_key").when(
        ~is_valid_inventory, "bad_value"
    )
    return _finalize_validation(
        lines,
        parsed_df.withColumnsRenamed({"key": "user_id", "value": "games"}),
        reason,
        "user_id",
        "games",
    )


def check_details(
    lines: DataFrame, members: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate {requested id: {success, data}} lines and extract requested_id, success, steam_appid and data.

    `members` maps the fields to read from `data`, in addition to steam_appid, to their SQL types.
    """
    fields = ",".join(
        f"{name}:{sql_type}"
        for name, sql_type in {"steam_appid": "bigint", **(members or {})}.items()
    )
    document = strict_json.read(
        col("raw_line"), f"map<string,struct<success:boolean,data:struct<{fields}>>>"
    )
    content_cols = {
        "requested_id": numeric_id(col("key")),
        "success": col("value.success").eqNullSafe(True),
        "steam_appid": col("value.data.steam_appid"),
        "data": col("value.data"),
    }
    reason = (
        when(col("requested_id").isNull(), "bad_key")
        .when(col("value").isNull(), "bad_value")
        .when(col("success") & col("steam_appid").isNull(), "no_app_id")
    )
    return _finalize_validation(
        lines,
        _extract_key_value(lines, document).withColumns(content_cols),
        reason,
        *content_cols,
    )


def check_pages(lines: DataFrame) -> DataFrame:
    """Validate {app id: page} lines and extract steam_appid and html."""
    document = strict_json.read(col("raw_line"), "map<string,string>")
    content_cols = {"steam_appid": numeric_id(col("key")), "html": col("value")}
    reason = when(col("steam_appid").isNull(), "bad_key").when(
        col("html").isNull(), "bad_value"
    )
    return _finalize_validation(
        lines,
        _extract_key_value(lines, document).withColumns(content_cols),
        reason,
        *content_cols,
    )
