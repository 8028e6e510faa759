"""Retry resolution and rate limit auditing for the log of details and page requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from playshelf.functions import strict_json
from playshelf.functions.dates import to_microseconds, period_number
from playshelf.functions.reuse import evaluate_once
from playshelf.operators.ranking import top_k
from playshelf.settings import MAX_ATTEMPTS

# The details service's rate limit: CALL_LIMIT calls per crawler within CALL_WINDOW.
CALL_LIMIT = 200
CALL_WINDOW = timedelta(minutes=5)


def is_successful_attempt() -> Column:
    """Check that the payload is well-formed JSON (including `null`) for details, or non-null for any other kind."""
    payload = col("payload")
    return when(
        col("kind") == "details", strict_json.parse(payload).isNotNull()
    ).otherwise(payload.isNotNull())


def resolve_attempts(
    attempts: DataFrame,
    apps: DataFrame,
    kind: str,
    keep_failed: bool,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return (app_id, attempt, payload) of the first successful attempt of `kind` for each app_id in `apps`.

    Apps with no success within `max_attempts` get nulls if `keep_failed` is set, and are dropped otherwise.
    """
    eligible = attempts.filter((col("kind") == kind) & (col("attempt") <= max_attempts))
    successes = evaluate_once(eligible, succeeded=is_successful_attempt()).filter(
        "succeeded"
    )
    first_success = top_k(successes, ["app_id"], ["attempt", "attempt_id"], 1).select(
        "app_id", "attempt", "payload"
    )
    return (
        apps.select("app_id")
        .distinct()
        .join(first_success, "app_id", "left" if keep_failed else "inner")
    )


def count_calls_in_window(calls: DataFrame, window: timedelta) -> DataFrame:
    """Return (worker, at, calls, retries, load) per worker and call timestamp, with `at` in microseconds.

    `load` counts the worker's calls in the sliding `window` ending at that timestamp. Time is bucketed into periods
    of one window. Each call emits +1 when it is made, +1 at the start of the next period and -1 when it expires
    there. A running sum within each period then gives the load, so no task needs all of a worker's calls.
    """
    window_micros = to_microseconds(window)
    called_at = unix_micros("tried_at")
    period = period_number("tried_at", window)

    def build_event(period_offset: int, event_time: Column, delta: int) -> Column:
        is_call = lit(period_offset == 0)
        return struct(
            (period + period_offset).alias("period"),
            event_time.alias("at"),
            lit(delta).alias("change"),
            is_call.alias("is_call"),
            (is_call & (col("attempt") > 1)).alias("is_retry"),
        )

    events = array(
        build_event(0, called_at, 1),
        build_event(1, (period + 1) * window_micros, 1),
        build_event(1, called_at + window_micros, -1),
    )
    event_totals = (
        calls.select("worker", inline(events))
        .groupBy("worker", "period", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if("is_call").alias("calls"),
            count_if("is_retry").alias("retries"),
        )
    )
    load = F.sum("change").over(Window.partitionBy("worker", "period").orderBy("at"))
    return event_totals.select(
        "worker", "at", "calls", "retries", load.alias("load")
    ).filter(col("calls") > 0)


def audit_rate_limit(
    attempts: DataFrame, limit: int = CALL_LIMIT, window: timedelta = CALL_WINDOW
) -> DataFrame:
    """Summarise each worker's details requests: calls, retries, peak load and its time, and calls over the limit."""
    details = attempts.filter(col("kind") == "details")
    calls = details.select("attempt_id", "worker", "attempt", "tried_at").distinct()
    worker_stats = (
        count_calls_in_window(calls, window)
        .groupBy("worker")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("retries").alias("retries"),
            F.max("load").alias("peak_load"),
            max_by("at", struct("load", -col("at"))).alias("peak_at"),
            F.sum(when(col("load") > limit, col("calls")).otherwise(0)).alias(
                "calls_over_limit"
            ),
        )
    )
    return worker_stats.withColumn("peak_at", timestamp_micros("peak_at"))
