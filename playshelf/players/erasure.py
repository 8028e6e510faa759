"""Data erasure for users whose profile is now private."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, regexp_extract, struct, when

from playshelf.crawl.responses import parse_response_games
from playshelf.functions.text import trim_white_space
from playshelf.sources.landings import check_inventories
from playshelf.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class ErasureResult:
    """The three tables after erasure, and `receipts` with deleted row counts: (user_id, lines, responses, readings)."""

    lines: DataFrame
    responses: DataFrame
    readings: DataFrame
    receipts: DataFrame


def _extract_line_owners(lines: DataFrame) -> DataFrame:
    """Return (line_id, user_id, is_private). `is_private` is null for malformed lines.

    The user ID of a malformed line is recovered from the text between its first two double quotes.
    """
    is_valid = col("reason").isNull()
    owner_id = when(is_valid, col("user_id")).otherwise(
        regexp_extract("raw_line", '"([^"]*)"', 1)
    )
    is_private = when(is_valid, col("games").isNull())
    return check_inventories(lines).select(
        "line_id", owner_id.alias("user_id"), is_private.alias("is_private")
    )


def _find_private_users(line_owners: DataFrame, responses: DataFrame) -> DataFrame:
    """Find private users from their latest usable response or, if they have none, their latest valid line."""
    response_statuses = parse_response_games(responses).select(
        "user_id", lit(True), "response_id", col("games").isNull()
    )
    line_statuses = line_owners.dropna().select(
        "user_id", lit(False), "line_id", "is_private"
    )
    statuses = response_statuses.union(line_statuses).toDF(
        "user_id", "is_response", "number", "is_private"
    )
    latest_statuses = statuses.groupBy("user_id").agg(
        max_by("is_private", struct("is_response", "number")).alias("private")
    )
    return latest_statuses.filter("private").select("user_id")


def erase_private_users(
    lines: DataFrame, responses: DataFrame, readings: DataFrame
) -> ErasureResult:
    """Remove private users' rows, leaving all others unchanged, including duplicates.

    An empty library does not count as private.
    """
    line_owners = materialize(_extract_line_owners(lines))
    private_users = materialize(_find_private_users(line_owners, responses))
    trimmed_user_id = trim_white_space(responses["user_id"])
    tables = {
        "lines": line_owners,
        "responses": responses.select(trimmed_user_id.alias("user_id")),
        "readings": readings,
    }
    receipts = private_users
    for name, df in tables.items():
        receipts = receipts.join(
            df.groupBy("user_id").agg(count("*").alias(name)), "user_id", "left"
        )
    erased_line_ids, receipts = materialize_all(
        line_owners.join(private_users, "user_id").select("line_id"), receipts.fillna(0)
    )
    return ErasureResult(
        lines.join(erased_line_ids, "line_id", "left_anti"),
        responses.join(
            private_users, trimmed_user_id == private_users["user_id"], "left_anti"
        ),
        readings.join(private_users, "user_id", "left_anti"),
        receipts,
    )
