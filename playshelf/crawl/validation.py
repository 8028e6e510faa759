"""Data quality reports for the landing tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
)

from playshelf.session import run_concurrently
from playshelf.sources.landings import check_details, check_inventories, check_pages
from playshelf.sources.quarantine import Quarantine
from playshelf.sources.scratch import materialize

# The validator for each landing table, and the key column in its output.
_LANDINGS = {
    "inventories": (check_inventories, "user_id"),
    "details": (check_details, "requested_id"),
    "pages": (check_pages, "steam_appid"),
}


def validate_landing_lines(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Return materialized (source, line_id, reason, raw_line) for every line of `landings`, which is keyed by source."""

    def validate_source(source: str) -> DataFrame:
        validator, _ = _LANDINGS[source]
        return validator(landings[source]).select(
            lit(source).alias("source"), "line_id", "reason", "raw_line"
        )

    return materialize(reduce(DataFrame.union, map(validate_source, landings)))


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Return (source, verdict, lines): the number of lines 'accepted', and the number rejected for each reason."""
    status = coalesce("reason", lit("accepted")).alias("verdict")
    return validated.groupBy("source", status).agg(count("*").alias("lines"))


def quarantine_invalid_lines(validated: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Write the invalid lines of each landing table to the quarantine, and read them back."""
    spark = validated.sparkSession
    by_source = {
        source: validated.filter(col("source") == source) for source in _LANDINGS
    }
    run_concurrently(
        spark,
        *(
            partial(quarantine.keep, lines, source)
            for source, lines in by_source.items()
        )
    )
    return spark.read.schema(validated.schema).parquet(*map(quarantine.path, by_source))


def summarise_runs(landings: Mapping[str, DataFrame]) -> DataFrame:
    """Count the lines, rejected lines, distinct keys and first-seen keys per source and run_at."""

    def extract_keys(source: str) -> DataFrame:
        validator, key_col = _LANDINGS[source]
        accepted_key = when(col("reason").isNull(), col(key_col).cast("string"))
        return validator(landings[source]).select(
            lit(source).alias("source"), "run_at", accepted_key.alias("key")
        )

    key_counts = materialize(
        reduce(DataFrame.union, map(extract_keys, landings))
        .groupBy("source", "run_at", "key")
        .count()
    )
    first_seen = key_counts.groupBy("source", "key").agg(
        F.min("run_at").alias("run_at")
    )
    new_id_counts = first_seen.groupBy("source", "run_at").agg(
        count("key").alias("new_ids")
    )
    run_stats = key_counts.groupBy("source", "run_at").agg(
        F.sum("count").alias("lines"),
        F.sum(when(col("key").isNull(), col("count")).otherwise(0)).alias("rejected"),
        count("key").alias("ids"),
    )
    return run_stats.join(new_id_counts, ["source", "run_at"], "left").fillna(
        {"new_ids": 0}
    )


def summarise_inventories(lines: DataFrame) -> DataFrame:
    """Return (user_id, entries, minutes) for each inventory line; both metrics are null for a private profile."""
    minutes = aggregate(
        "games",
        lit(0).cast("bigint"),
        lambda total, entry: total + greatest(entry["playtime_forever"], lit(0)),
    )
    entry_count = array_size("games").cast("bigint")
    return check_inventories(lines).select(
        "user_id", entry_count.alias("entries"), minutes.alias("minutes")
    )
