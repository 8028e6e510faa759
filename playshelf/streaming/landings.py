"""Tables maintained incrementally from streams of raw landing lines (line_id, run_at, raw_line).

Records are versioned by line_id alone, so late and out-of-order data do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from playshelf.catalog.apps import APP_SCHEMA, get_latest_apps, parse_details
from playshelf.catalog.tags import parse_pages
from playshelf.players.inventories import has_played_entry, is_played, parse_inventories
from playshelf.streaming.live_table import LiveTable


class UserLibraries(LiveTable):
    """Each user's latest profile state, with the rating count and total minutes of their training inventory."""

    schema = "user_id string, last_line_id bigint, state string, chosen_line_id bigint, ratings bigint, minutes bigint"
    keys = ("user_id",)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        playtimes = F.filter("games", is_played)["playtime_forever"]
        state = (
            when(col("games").isNull(), "private")
            .when(size("games") == 0, "empty")
            .when(has_played_entry(), "playing")
            .otherwise("unplayed")
        )
        updates_df = parse_inventories(batch_df, self.quarantine(batch_id)).select(
            "user_id",
            col("line_id").alias("last_line_id"),
            state.alias("state"),
            when(has_played_entry(), col("line_id")).alias("chosen_line_id"),
            size(playtimes).alias("ratings"),
            aggregate(
                playtimes, lit(0).cast("bigint"), lambda total, minutes: total + minutes
            ).alias("minutes"),
        )
        self.table.merge(updates_df, self._combine, batch_id)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.max("last_line_id").alias("last_line_id"),
            max_by("state", "last_line_id").alias("state"),
            F.max("chosen_line_id").alias("chosen_line_id"),
            *(
                zeroifnull(max_by(name, "chosen_line_id")).alias(name)
                for name in ("ratings", "minutes")
            ),
        )


class AppTable(LiveTable):
    """The latest record for each app, with its line_id and the app's count of valid lines."""

    schema = f"{APP_SCHEMA}, line_id bigint, lines bigint"
    keys = ("steam_appid",)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        details_df = parse_details(batch_df, self.quarantine(batch_id)).withColumn(
            "lines", lit(1)
        )
        self.table.merge(
            details_df, lambda df: get_latest_apps(df, lines=F.sum("lines")), batch_id
        )


class MasterTable(LiveTable):
    """Apps with their tags, built from a stream of detail lines and a stream of page lines.

    A stream-stream join would need unbounded state on both sides, because a matching row can arrive at any
    time. Instead, the streams are unioned into one aggregation that keeps a single state row per app.
    """

    schema = "steam_appid bigint, name string, type string, initial_price double, tags array<string>, tagged_at timestamp"
    keys = ("steam_appid",)

    def transform(
        self, detail_lines_df: DataFrame, page_lines_df: DataFrame
    ) -> DataFrame:
        app_struct = struct("name", "type", "initial_price").alias("app")
        details_df = parse_details(detail_lines_df).select(
            "steam_appid", "line_id", app_struct
        )
        tags_df = parse_pages(page_lines_df).select(
            "steam_appid", "run_at", explode("tags").alias("tag")
        )
        apps_df = (
            details_df.unionByName(tags_df, allowMissingColumns=True)
            .groupBy("steam_appid")
            .agg(
                max_by("app", "line_id").alias("app"),
                sort_array(collect_set("tag")).alias("tags"),
                F.min("run_at").alias("tagged_at"),
            )
        )
        return apps_df.filter(col("app").isNotNull()).select(
            "steam_appid", "app.*", "tags", "tagged_at"
        )
