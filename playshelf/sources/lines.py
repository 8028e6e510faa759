"""Readers and writers for text and JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    to_json,
    when,
)

from playshelf.session import configure_session, task_count

# Spark pads part numbers to five digits; beyond that, file names would no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under `path` (a file, folder or glob) as (line_id, raw_line).

    line_id sorts by file path and then by position in the file. Output names include the run timestamp, so a
    greater line_id means a later line. It is derived directly from the scan, so it is stable across retries.
    """
    text_df = configure_session(spark).read.option("lineSep", "\n").text(path)
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
    )
    return text_df.select(line_id.alias("line_id"), col("value").alias("raw_line"))


def write_lines(
    rows: DataFrame, line: Column, path: str, order: str | None = None
) -> None:
    """Write one line of text per row, optionally sorted by the `order` column. read_lines preserves that order."""
    if order:
        num_files = min(task_count(rows.sparkSession), _MAX_ORDERED_FILES)
        rows = rows.repartitionByRange(num_files, order).sortWithinPartitions(order)
    rows.select(line).write.text(path)


def _keyed_json(key_col: str, value_col: str) -> Column:
    return to_json(create_map(col(key_col).cast("string"), col(value_col)))


def write_keyed_json(rows: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write one {key: value} object per line; null values are written as JSON null."""
    write_lines(rows, _keyed_json(key_col, value_col), path)


def write_json_document(
    rows: DataFrame, key_col: str, value_col: str, path: str
) -> None:
    """Write rows with unique keys as part files that form one JSON object when concatenated in name order.

    Output is range-partitioned by key; the minimum key gets the opening brace and the maximum the closing brace.
    `rows` is evaluated multiple times.
    """
    min_key, max_key = rows.select(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        write_lines(rows.sparkSession.range(1), lit("{}"), path)
        return
    entry = _keyed_json(key_col, value_col)
    member = substring(entry, 2, length(entry) - 2)
    prefix = when(col(key_col) == min_key, "{").otherwise(" ")
    suffix = when(col(key_col) == max_key, "}").otherwise(",")
    write_lines(rows, concat(prefix, member, suffix), path, order=key_col)


def read_json_members(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read the output of `write_keyed_json` or `write_json_document` as (key, value) rows.

    Both formats have one key-value pair per line, with a single-character prefix and suffix.
    """
    line = col("raw_line")
    entry = concat(lit("{"), substring(line, 2, length(line) - 2), lit("}"))
    members = from_json(entry, f"map<string,{value_type}>", {"mode": "FAILFAST"})
    return read_lines(spark, path).select(explode(members))
