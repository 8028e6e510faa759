"""Answers to owned-games requests, shaped {"response": {"games": [...]}}.

The HTTP status is ignored: the body alone says whether an answer is usable. A private profile gives a usable
answer without games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from playshelf.functions import strict_json
from playshelf.functions.reuse import evaluate_once
from playshelf.functions.text import trim_white_space
from playshelf.operators.ranking import latest_per_key
from playshelf.sources.landings import GAMES_TYPE, parse_games
from playshelf.sources.quarantine import Quarantine, select_valid_rows


def _body_schema(games_type: str) -> str:
    return f"struct<response:struct<games:{games_type}>>"


def _filter_valid_responses(
    responses: DataFrame,
    document: Column,
    content: Column,
    quarantine: Quarantine | None,
) -> DataFrame:
    """Return the valid responses with the trimmed user_id and `content`, which may reference the `document` column."""
    body = col("body")
    user_id = trim_white_space(col("user_id"))
    body_error = when(body.isNull(), "no_answer").when(
        strict_json.parse(body).isNull(), "malformed"
    )
    reason = when(user_id == "", "blank_id").when(
        col("document.response").isNull(), body_error.otherwise("no_response")
    )
    validated = evaluate_once(responses, document=document).withColumn("reason", reason)
    raw_line = when(col("reason").isNotNull(), body).alias("raw_line")
    projected = validated.select(
        "response_id", user_id.alias("user_id"), content, "reason", raw_line
    )
    if quarantine is None:
        return select_valid_rows(projected)
    return quarantine.screen(
        projected, "responses", ("response_id", "user_id", "raw_line")
    )


def parse_response_games(
    responses: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return (response_id, user_id, games) for valid responses, and quarantine the rest if `quarantine` is given."""
    document = parse_games(col("body"), _body_schema(GAMES_TYPE))
    return _filter_valid_responses(
        responses, document, col("document.response.games"), quarantine
    )


def extract_games_json(responses: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return (response_id, user_id, games_json) for valid responses, preserving the full content of each games array."""
    document = strict_json.parse(col("body"), _body_schema("array<struct<>>"))
    # Use the raw JSON: serializing a variant would turn 5.0 into 5, making an invalid entry valid.
    games_json = strict_json.extract_raw_json(col("body"), "response", "games")
    content = when(col("document.response.games").isNotNull(), games_json).alias(
        "games_json"
    )
    return _filter_valid_responses(responses, document, content, quarantine)


def deciding_responses(usable: DataFrame) -> DataFrame:
    """Return the latest valid response for each user."""
    return latest_per_key(usable, ["user_id"], "response_id")
