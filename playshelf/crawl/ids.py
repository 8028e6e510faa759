"""The list of users to crawl: a flat file with one id per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playshelf.functions.text import trim_white_space
from playshelf.sources.lines import read_lines


def parse_user_ids(lines: DataFrame) -> DataFrame:
    """Return the trimmed user_id of each non-blank line, keeping duplicates. Ids are strings, not numbers."""
    return lines.select(trim_white_space(col("raw_line")).alias("user_id")).filter(
        col("user_id") != ""
    )


def read_user_ids(spark: SparkSession, path: str) -> DataFrame:
    return parse_user_ids(read_lines(spark, path))


def count_id_occurrences(ids: DataFrame) -> DataFrame:
    """Return each distinct user_id with the number of `lines` it appears on."""
    return ids.groupBy("user_id").agg(count("*").alias("lines"))
