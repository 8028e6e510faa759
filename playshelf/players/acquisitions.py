"""Game acquisitions in tracked libraries and their relationship to list prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from playshelf.catalog.apps import select_with_appid_key
from playshelf.catalog.history import get_latest_apps_per_run
from playshelf.functions.dates import to_microseconds
from playshelf.operators.joins import skew_safe_join
from playshelf.operators.ordered import as_of_join
from playshelf.session import run_concurrently
from playshelf.sources.scratch import materialize

RESPONSE_PERIOD = timedelta(days=7)


def find_acquisitions(readings: DataFrame) -> DataFrame:
    """Return (user_id, appid, first_seen) for apps that first appeared after the user's first reading."""
    app_readings = readings.filter(col("appid").isNotNull())
    user_apps = materialize(
        app_readings.groupBy("user_id", "appid").agg(
            F.min("read_at").alias("first_seen")
        )
    )
    first_readings = user_apps.groupBy("user_id").agg(
        F.min("first_seen").alias("watched_since")
    )
    return (
        skew_safe_join(user_apps, first_readings, "user_id")
        .filter(col("first_seen") > col("watched_since"))
        .drop("watched_since")
    )


def extract_list_prices(details: DataFrame) -> DataFrame:
    """Return (appid, priced_at, initial_price) for each app and each run that ingested it."""
    return select_with_appid_key(
        get_latest_apps_per_run(details), "run_at", "initial_price"
    ).withColumnRenamed("run_at", "priced_at")


def find_price_changes(details: DataFrame) -> DataFrame:
    """Return (appid, changed_at, old_price, new_price) per price change, skipping null and negative prices."""
    valid_prices = (
        extract_list_prices(details)
        .filter("initial_price >= 0")
        .toDF("appid", "changed_at", "new_price")
    )
    old_price = (
        lag("new_price")
        .over(Window.partitionBy("appid").orderBy("changed_at"))
        .alias("old_price")
    )
    return valid_prices.select("appid", "changed_at", old_price, "new_price").filter(
        col("old_price") != col("new_price")
    )


def _materialize_acquisitions_and_prices(
    readings: DataFrame, prices: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        readings.sparkSession,
        lambda: materialize(find_acquisitions(readings)),
        lambda: materialize(prices),
    )


def join_acquisition_prices(readings: DataFrame, details: DataFrame) -> DataFrame:
    """As-of join acquisitions to list prices. `priced_at` is the time of the run that ingested the price."""
    acquisitions, prices = _materialize_acquisitions_and_prices(
        readings, extract_list_prices(details)
    )
    return as_of_join(acquisitions, prices, ["appid"], "first_seen", "priced_at")


def compute_price_responses(
    readings: DataFrame, details: DataFrame, period: timedelta = RESPONSE_PERIOD
) -> DataFrame:
    """For each price change, count the app's acquisitions in the `period` before it and the one starting at it.

    `days_before` and `days_after` give the days of each period that the readings cover. Near either end of the
    readings' time range, the two counts are comparable only as rates.

    A range join would pair every change with every acquisition of its app. Instead, a running count of
    acquisitions is evaluated at three boundaries: one period before the change, at the change, and one period after.
    """
    acquisitions, price_changes = _materialize_acquisitions_and_prices(
        readings, find_price_changes(details)
    )
    step = col("step")
    running_count = col("running")
    boundary_time = timestamp_micros(
        unix_micros("changed_at") + step * to_microseconds(period)
    )
    change_boundaries = price_changes.withColumn(
        "step", explode(lit([-1, 0, 1]))
    ).withColumn("at", boundary_time)
    boundaries = change_boundaries.select("appid", "at").distinct()
    interval_counts = (
        as_of_join(acquisitions, boundaries, ["appid"], "first_seen", "at")
        .groupBy("appid", "at")
        .count()
    )
    preceding_rows = (
        Window.partitionBy("appid")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = boundaries.join(interval_counts, ["appid", "at"], "left")
    boundary_counts = change_boundaries.join(
        timeline.withColumn("running", zeroifnull(F.sum("count").over(preceding_rows))),
        ["appid", "at"],
    )
    count_at_change = F.max(when(step == 0, running_count))
    responses = boundary_counts.groupBy(price_changes.columns).agg(
        (count_at_change - F.min(running_count)).alias("acquired_before"),
        (F.max(running_count) - count_at_change).alias("acquired_after"),
    )
    read_micros = unix_micros("read_at")
    min_micros, max_micros = (
        readings.dropna(subset="appid")
        .select(F.min(read_micros), F.max(read_micros))
        .first()
    )

    def compute_days_covered(start: Column) -> Column:
        overlap = least(
            start + to_microseconds(period), lit(max_micros or 0)
        ) - greatest(start, lit(min_micros or 0))
        return greatest(overlap, lit(0)) / to_microseconds(timedelta(days=1))

    change_micros = unix_micros("changed_at")
    coverage_columns = {
        "days_before": compute_days_covered(change_micros - to_microseconds(period)),
        "days_after": compute_days_covered(change_micros),
    }
    return responses.withColumns(coverage_columns)
