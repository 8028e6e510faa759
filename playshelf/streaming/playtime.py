"""Incremental aggregates over the stream of playtime readings.

Both jobs keep one row per user and app in a state table. Each micro-batch is compared with the state as of
the previous batch, and only the deltas are added to the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    size,
    zeroifnull,
)

from playshelf.catalog.apps import select_with_appid_key
from playshelf.functions.dates import utc_day
from playshelf.players.readings import filter_played_readings
from playshelf.sources.scratch import materialize
from playshelf.streaming.live_table import LiveTable

_USER_APP_KEYS = ("user_id", "appid")


class DailyPlayers(LiveTable):
    """Distinct and first-time players per game and UTC day. Late data can backdate a player's first day."""

    schema = "day date, appid bigint, players bigint, new_players bigint"
    keys = ("day", "appid")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.visits = self.open_table(
            "visits", "user_id string, appid bigint, days array<date>", _USER_APP_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        visits_df = materialize(
            filter_played_readings(batch_df)
            .groupBy(*_USER_APP_KEYS)
            .agg(collect_set(utc_day("read_at")).alias("seen"))
        )
        previous_df = self.visits.read(only=visits_df, before=batch_id)
        previous_days = coalesce("days", array())
        joined_df = visits_df.join(previous_df, [*_USER_APP_KEYS], "left").select(
            *_USER_APP_KEYS,
            array_union(previous_days, "seen").alias("days"),
            array_except("seen", previous_days).alias("new_days"),
            array_min(previous_days).alias("former_first_day"),
        )
        changed_df = materialize(joined_df.filter(size("new_days") > 0))
        # For each changed key, retract the previous first day and add the current one; if equal, the deltas cancel.
        deltas_df = (
            changed_df.select(explode("new_days"), "appid", lit(1), lit(0))
            .union(changed_df.select(array_min("days"), "appid", lit(0), lit(1)))
            .union(
                changed_df.select("former_first_day", "appid", lit(0), lit(-1)).dropna()
            )
        )
        self.visits.upsert(changed_df, batch_id)
        self.table.merge(
            deltas_df.toDF("day", "appid", "players", "new_players"),
            self._combine,
            batch_id,
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "appid").agg(
            *(F.sum(name).alias(name) for name in ("players", "new_players"))
        )


class TagPlaytime(LiveTable):
    """Plays and minutes per tag. Playtime is cumulative, so only the maximum per user and app is counted."""

    schema = "tag string, plays bigint, minutes bigint, last_read_at timestamp"
    keys = ("tag",)

    def __init__(self, spark: SparkSession, folder: str, tags: DataFrame):
        """`tags` is read for every batch, so it should be materialized."""
        super().__init__(spark, folder)
        self.tags = select_with_appid_key(tags, "tag")
        self.counters = self.open_table(
            "counters", "user_id string, appid bigint, minutes bigint", _USER_APP_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        max_playtime_df = materialize(
            filter_played_readings(batch_df)
            .groupBy(*_USER_APP_KEYS)
            .agg(
                F.max("playtime_forever").alias("minutes"),
                F.max("read_at").alias("last_read_at"),
            )
        )
        previous_df = self.counters.read(
            only=max_playtime_df, before=batch_id
        ).withColumnRenamed("minutes", "known")
        delta = greatest(col("minutes") - zeroifnull("known"), lit(0))
        deltas_df = materialize(
            max_playtime_df.join(previous_df, [*_USER_APP_KEYS], "left").withColumn(
                "gain", delta
            )
        )
        app_deltas_df = deltas_df.groupBy("appid").agg(
            count_if(col("known").isNull()).alias("plays"),
            F.sum("gain").alias("minutes"),
            F.max("last_read_at").alias("last_read_at"),
        )
        self.counters.upsert(deltas_df.filter(col("gain") > 0), batch_id)
        self.table.merge(
            app_deltas_df.join(self.tags, "appid"), self._combine, batch_id
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("tag").agg(
            F.sum("plays").alias("plays"),
            F.sum("minutes").alias("minutes"),
            F.max("last_read_at").alias("last_read_at"),
        )
