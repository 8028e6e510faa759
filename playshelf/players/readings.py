"""Playtime readings: cumulative minute counters, polled intermittently for each user and app."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    first,
    greatest,
    lag,
    lead,
    lit,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from playshelf.functions.dates import utc_day, utc_week
from playshelf.operators.joins import find_large_groups, skew_safe_join
from playshelf.operators.ordered import with_previous_row
from playshelf.operators.ranking import top_k
from playshelf.session import task_count
from playshelf.sources.scratch import materialize

_USER_APP_KEYS = ["user_id", "appid"]
_MICROS_PER_MINUTE = 60_000_000
# Approximate size of a counter's weekly summary row, relative to one reading.
_READINGS_PER_SUMMARY = 1.5


def aggregate_holdings(readings: DataFrame) -> DataFrame:
    """Return one row per observed (user_id, appid) with its maximum `minutes`, or 0 if never played."""
    by_user_app = readings.filter(col("appid").isNotNull()).groupBy(_USER_APP_KEYS)
    return by_user_app.agg(greatest(F.max("playtime_forever"), lit(0)).alias("minutes"))


def filter_played_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(col("appid").isNotNull() & (col("playtime_forever") > 0))


def aggregate_plays(readings: DataFrame) -> DataFrame:
    """Return one row per played (user_id, appid) with its maximum `minutes`."""
    return aggregate_holdings(filter_played_readings(readings))


def _filter_valid_counters(readings: DataFrame) -> DataFrame:
    return readings.filter(col("appid").isNotNull() & (col("playtime_forever") >= 0))


def _weekly_gains(readings: DataFrame) -> DataFrame:
    """Return (user_id, appid, week_start, gain) for each UTC week in which a counter increased.

    Only increases above the running maximum count, so a counter that resets to 0 and then recovers has
    no gain.

    Pre-aggregating by week costs an extra shuffle, which only pays off for frequently polled counters. User-app
    pairs are hashed into one bucket per task, and only buckets that would shrink are pre-aggregated. That includes
    the bucket of any key hot enough to overload a task. At most one number per bucket is collected to the driver.
    """
    counters = _filter_valid_counters(readings)
    num_buckets = task_count(readings.sparkSession)
    bucket = pmod(xxhash64(*_USER_APP_KEYS), num_buckets)
    summary_count = approx_count_distinct(
        xxhash64(*_USER_APP_KEYS, utc_week("read_at"))
    )
    would_shrink = (count("*") > _READINGS_PER_SUMMARY * summary_count).alias("shrinks")
    dense_buckets = [
        index
        for index, _ in counters.groupBy(bucket)
        .agg(would_shrink)
        .filter("shrinks")
        .collect()
    ]
    if not dense_buckets:
        return _gains_from_readings(counters)
    if len(dense_buckets) == num_buckets:
        return _gains_from_summaries(counters)
    is_dense = bucket.isin(dense_buckets)
    return _gains_from_readings(counters.filter(~is_dense)).union(
        _gains_from_summaries(counters.filter(is_dense))
    )


def _gains_from_readings(counters: DataFrame) -> DataFrame:
    """Compute `_weekly_gains` in one shuffle and sort, from the running maximum at each week's last reading."""
    playtime = col("playtime_forever")
    time_window = Window.partitionBy(_USER_APP_KEYS).orderBy("read_at", playtime.desc())
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_stats = counters.select(
        *_USER_APP_KEYS,
        "read_at",
        F.max(playtime).over(running_window).alias("highest"),
        first(playtime).over(running_window).alias("opening"),
        lead("read_at").over(time_window).alias("next_read_at"),
    )
    week = utc_week("read_at")
    last_per_week = running_stats.filter(~week.eqNullSafe(utc_week("next_read_at")))
    previous_max = lag("highest").over(
        Window.partitionBy(_USER_APP_KEYS).orderBy("read_at")
    )
    gain = col("highest") - coalesce(previous_max, "opening")
    return last_per_week.select(
        *_USER_APP_KEYS, week.alias("week_start"), gain.alias("gain")
    ).filter(col("gain") > 0)


def _gains_from_summaries(counters: DataFrame) -> DataFrame:
    """Compute `_weekly_gains` with pre-aggregation, which scales to any number of readings per counter.

    A week's total gain is its maximum minus the previous running maximum, so readings can be aggregated to one
    row per user, app and week before any window function is applied.
    """
    playtime = col("playtime_forever")
    weekly_stats = counters.groupBy(
        *_USER_APP_KEYS, utc_week("read_at").alias("week_start")
    ).agg(
        F.max(playtime).alias("highest"),
        min_by(playtime, struct("read_at", -playtime)).alias("opening"),
    )
    prior_weeks = (
        Window.partitionBy(_USER_APP_KEYS)
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gain = col("highest") - coalesce(F.max("highest").over(prior_weeks), "opening")
    return weekly_stats.select(
        *_USER_APP_KEYS, "week_start", gain.alias("gain")
    ).filter(col("gain") > 0)


def compute_weekly_minutes(readings: DataFrame) -> DataFrame:
    """Return playtime totals per app and UTC week as (week_start, appid, minutes, players)."""
    by_week_app = _weekly_gains(readings).groupBy("week_start", "appid")
    return by_week_app.agg(F.sum("gain").alias("minutes"), count("*").alias("players"))


def _find_first_plays(readings: DataFrame) -> DataFrame:
    """Return (user_id, appid, week_start) for games that appeared, already played, after the user's first reading."""
    playtime = col("playtime_forever")
    pairs = (
        readings.filter(col("appid").isNotNull())
        .groupBy(_USER_APP_KEYS)
        .agg(
            F.min("read_at").alias("first_seen"),
            F.min(when(playtime >= 0, col("read_at"))).alias("first_counted"),
            F.min(when(playtime > 0, col("read_at"))).alias("first_played"),
        )
    )
    pairs = materialize(pairs)
    joined = skew_safe_join(
        pairs,
        pairs.groupBy("user_id").agg(F.min("first_seen").alias("watched_since")),
        "user_id",
    )
    first_plays = joined.filter(
        "first_seen > watched_since AND first_played = first_counted"
    )
    return first_plays.select(
        *_USER_APP_KEYS, utc_week("first_played").alias("week_start")
    )


def retention(readings: DataFrame) -> DataFrame:
    """Return weekly cohort retention as (appid, cohort_week, weeks_later, players, retention).

    A cohort is the users first observed playing an app in the same week: either their counter increased, or the game
    was new to their library and already had playtime. Playtime from before a user's first reading is not attributed
    to any week. Each cohort has a row for every week up to the last one with readings, even if nobody played.
    """
    active = (
        _weekly_gains(readings)
        .drop("gain")
        .union(_find_first_plays(readings))
        .repartition(*_USER_APP_KEYS)
        .distinct()
    )
    cohorts = active.withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy(_USER_APP_KEYS))
    )
    weekly_counts = cohorts.groupBy("appid", "cohort_week", "week_start").count()
    players_by_week = map_from_entries(collect_list(struct("week_start", "count")))
    last_week = lit(
        _filter_valid_counters(readings).select(utc_week(F.max("read_at"))).first()[0]
    ).cast("date")
    week_offsets = sequence(
        lit(0), (date_diff(last_week, "cohort_week") / 7).cast("int")
    )
    cohort_stats = weekly_counts.groupBy("appid", "cohort_week").agg(
        players_by_week.alias("by_week")
    )
    players = zeroifnull(
        col("by_week")[date_add("cohort_week", 7 * col("weeks_later"))]
    )
    retention_rate = players / col("by_week")[col("cohort_week")]
    cohort_stats = cohort_stats.withColumn("weeks_later", explode(week_offsets))
    return cohort_stats.withColumns(
        {"players": players, "retention": retention_rate}
    ).drop("by_week")


def find_trending_games(readings: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` apps per week by increase in minutes over the previous calendar week."""
    weekly = compute_weekly_minutes(readings)
    previous_week = (
        Window.partitionBy("appid")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    deltas = weekly.withColumn(
        "rise", col("minutes") - zeroifnull(F.sum("minutes").over(previous_week))
    )
    ranked = top_k(
        deltas.filter(col("rise") > 0), ["week_start"], [desc("rise"), "appid"], k
    )
    return ranked.select("week_start", "rank", "appid", "minutes", "players", "rise")


def _compute_counter_steps(values: DataFrame, time_bucket: Column | None) -> DataFrame:
    """Return (user_id, appid, read_at, minutes, previous): each counter's maximum per timestamp and its prior row."""
    counters = values.groupBy(*_USER_APP_KEYS, "read_at").agg(
        F.max("playtime_forever").alias("minutes")
    )
    return with_previous_row(
        counters, _USER_APP_KEYS, "read_at", time_bucket, ["read_at", "minutes"]
    )


def find_suspicious_users(
    readings: DataFrame,
    tolerance_minutes: int = 1,
    hot_pair: int = 20_000,
    per_task: int = 250_000,
) -> DataFrame:
    """Return (user_id, steps, too_fast, drops, apps) for users whose playtime fell or grew faster than elapsed time.

    A single shuffle co-locates each counter's readings, with about `per_task` readings per task. Counters with more
    than `hot_pair` readings are partitioned by day instead to limit skew.
    """
    valid = _filter_valid_counters(readings)
    hot_keys = find_large_groups(valid, _USER_APP_KEYS, hot_pair)
    # Size partitions by row count: readings compress so well that sizing by shuffle bytes would overload each task.
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        ceil(valid.count() / per_task),
    )
    if hot_keys.isEmpty():
        steps = _compute_counter_steps(
            valid.repartition(num_partitions, *_USER_APP_KEYS), None
        )
    else:
        steps = _compute_counter_steps(
            valid.join(hot_keys, _USER_APP_KEYS, "left_anti").repartition(
                num_partitions, *_USER_APP_KEYS
            ),
            None,
        )
        steps = steps.union(
            _compute_counter_steps(
                valid.join(hot_keys, _USER_APP_KEYS, "left_semi"), utc_day("read_at")
            )
        )
    playtime_delta = col("minutes") - col("previous.minutes")
    elapsed_minutes = (
        unix_micros("read_at") - unix_micros("previous.read_at")
    ) / _MICROS_PER_MINUTE
    per_app = steps.groupBy(_USER_APP_KEYS).agg(
        count("previous").alias("steps"),
        count_if(playtime_delta - tolerance_minutes > elapsed_minutes).alias(
            "too_fast"
        ),
        count_if(playtime_delta < 0).alias("drops"),
    )
    per_user = per_app.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("steps", "too_fast", "drops")),
        count_if(col("too_fast") + col("drops") > 0).alias("apps"),
    )
    return per_user.filter(col("apps") > 0)
