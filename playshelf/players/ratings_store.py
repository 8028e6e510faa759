"""Persistent ratings table, updated incrementally in batches."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playshelf.functions.dates import utc_month
from playshelf.players.inventories import (
    chosen_lines,
    is_played,
    parse_inventories,
    extract_ratings,
)
from playshelf.sources.landings import GAMES_TYPE
from playshelf.sources.tables import KeyedTable

_SCHEMA = f"user_id string, line_id bigint, run_at timestamp, games {GAMES_TYPE}"


def list_monthly_batches(lines: DataFrame) -> list[tuple[date, str]]:
    """Return (month start, batch ID) for each UTC month with landed lines, oldest first.

    The batch ID changes whenever a line is added to the month, including late arrivals for past months.
    """
    monthly_stats = (
        lines.groupBy(utc_month("run_at")).agg(F.count("*"), F.max("line_id")).collect()
    )
    return [
        (month, f"{month:%Y-%m}_{count}_lines_to_{max_id}")
        for month, count, max_id in sorted(monthly_stats)
    ]


def filter_by_month(lines: DataFrame, month: date) -> DataFrame:
    """Filter lines to one UTC month, using literal bounds on run_at to allow predicate pushdown."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=UTC)
    return lines.filter((col("run_at") >= start) & (col("run_at") < end))


class RatingsStore:
    """Ratings table with one row per user, so a newer inventory replaces all of that user's ratings at once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, ["user_id"])

    def merge(self, lines: DataFrame, batch_id: str | None = None) -> None:
        """Upsert landed lines. The highest line_id is kept, so merges are idempotent and order-independent."""
        inventories = parse_inventories(lines).withColumn(
            "games", F.filter("games", is_played)
        )
        self.table.merge(inventories, chosen_lines, batch_id)

    def catch_up(
        self, lines: DataFrame, monthly_batches: list[tuple[date, str]]
    ) -> None:
        """Merge each monthly batch whose current batch ID is not yet recorded in the table."""
        applied_batch_ids = self.table.batches()
        for month, batch_id in monthly_batches:
            if batch_id not in applied_batch_ids:
                self.merge(filter_by_month(lines, month), batch_id)

    def read(self) -> DataFrame:
        """Return (user_id, appid, playtime, line_id, run_at) for every stored rating."""
        return extract_ratings(self.table.read(), "line_id", "run_at")
