"""Conversion of a crawl's raw responses into the JSON Lines landing files that all downstream jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from playshelf.crawl.attempts import resolve_attempts
from playshelf.crawl.ids import count_id_occurrences
from playshelf.crawl.responses import deciding_responses, extract_games_json
from playshelf.functions import strict_json
from playshelf.operators.joins import replicate_rows
from playshelf.settings import MAX_ATTEMPTS
from playshelf.sources.lines import write_keyed_json, write_lines
from playshelf.sources.quarantine import Quarantine, select_valid_rows
from playshelf.sources.scratch import materialize


def write_inventories(
    ids: DataFrame, responses: DataFrame, path: str, quarantine: Quarantine
) -> None:
    """Write one {user id: games} line for each line of the id list that has a valid response.

    Invalid responses and listed ids with no valid response are quarantined.
    """
    latest_responses = deciding_responses(extract_games_json(responses, quarantine))
    listed_users = materialize(
        count_id_occurrences(ids).join(latest_responses, "user_id", "left")
    )
    validated = listed_users.withColumn(
        "reason", when(col("response_id").isNull(), "no_usable_response")
    )
    quarantine.keep(validated, "user_ids", ["user_id"])
    lines = replicate_rows(select_valid_rows(validated), col("lines"), "copy")
    write_lines(
        lines, strict_json.wrap_in_json_object(col("user_id"), col("games_json")), path
    )


def resolve_details(
    apps: DataFrame, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return (app_id, attempt, line) with one details document per app, using JSON `null` for a failed fetch."""
    resolved = resolve_attempts(
        attempts, apps, "details", keep_failed=True, max_attempts=max_attempts
    )
    return materialize(
        resolved.select(
            "app_id", "attempt", coalesce("payload", lit("null")).alias("line")
        )
    )


def write_details(details: DataFrame, path: str) -> None:
    """Write resolved details, one document per line.

    Several requested ids can return the same app, in which case the later line takes precedence. Lines are
    therefore sorted by requested id, which keeps the catalog deterministic across runs.
    """
    write_lines(
        details, strict_json.strip_line_breaks(col("line")), path, order="app_id"
    )


def resolve_pages(
    apps: DataFrame, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return (app_id, attempt, html) for each app whose page request got a response."""
    resolved = resolve_attempts(
        attempts, apps, "page", keep_failed=False, max_attempts=max_attempts
    )
    return resolved.withColumnRenamed("payload", "html")


def write_pages(pages: DataFrame, path: str) -> None:
    """Write resolved pages as {app id: page} lines."""
    write_keyed_json(pages, "app_id", "html", path)
