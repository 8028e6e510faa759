"""Schema drift profiling of the landed details, to show when the service changes its response format."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline

from playshelf.functions.reuse import evaluate_once
from playshelf.sources.scratch import materialize

_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "number",
}
_FIELDS_ARROW_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string()})
)


def _parse_json_integer(digits: str) -> int | float:
    """Parse a JSON number with no fraction or exponent as an int if it fits in 64 bits, and as a float otherwise."""
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _extract_field_types(line: str) -> list[tuple[str | None, str]]:
    """Return the distinct (path, JSON type) pairs in a line {key: {...}}, with (None, "object") for the inner object."""
    try:
        document = json.loads(line, parse_int=_parse_json_integer, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    if not isinstance(document, dict) or [
        type(value) for value in document.values()
    ] != [dict]:
        return []
    field_types = set()
    stack = [(None, *document.values())]
    while stack:
        path, value = stack.pop()
        field_types.add(
            (path and path.encode(errors="replace").decode(), _JSON_TYPES[type(value)])
        )
        prefix = "" if path is None else f"{path}."
        if isinstance(value, dict):
            stack += ((prefix + name, child) for name, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{prefix}[]", element) for element in value)
    return list(field_types)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return (path, json_type, lines, share, first_run_at, last_run_at) for fields and array elements at any depth.

    A path joins field names with dots and uses [] for an array element, as in data.genres.[].id. `lines` counts the
    lines containing the path with that type, and `share` is their fraction of all lines of the form {key: {...}}.
    """

    @arrow_udf("array<struct<path: string, json_type: string>>")
    def extract_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                list(map(_extract_field_types, batch.fill_null("").to_pylist())),
                _FIELDS_ARROW_TYPE,
            )

    fields = evaluate_once(lines, members=extract_fields("raw_line")).select(
        "run_at", inline("members")
    )
    run_bounds = F.min("run_at").alias("first_run_at"), F.max("run_at").alias(
        "last_run_at"
    )
    profile = materialize(
        fields.groupBy("path", "json_type").agg(count("*").alias("lines"), *run_bounds)
    )
    share = (
        col("lines")
        / profile.filter(col("path").isNull()).select(F.max("lines")).scalar()
    )
    nested_fields = profile.filter(col("path").isNotNull())
    return nested_fields.select(
        "path",
        "json_type",
        "lines",
        share.alias("share"),
        "first_run_at",
        "last_run_at",
    )
