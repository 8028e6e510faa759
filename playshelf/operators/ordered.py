"""Skew-safe window calculations that avoid sending all rows for a key to one task.

The caller splits each key's rows into slices with `slice_by`, an expression that is non-decreasing in the
sort order, such as the day of a timestamp. Windows run within each slice, and one or two rows per slice
carry state forward to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from playshelf.functions.dates import utc_day
from playshelf.functions.reuse import evaluate_once
from playshelf.operators.joins import skew_safe_join


def id_slice(column: str) -> Column:
    """Bucket an integer column into ranges of 65,536 values. Intended for ids that occur in dense ranges."""
    return shiftright(column, 16)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_by: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row with the same key, or null for the first row.

    If every key is known to have few rows, pass None for `slice_by` to save a shuffle.
    """
    value = struct(*columns)
    if slice_by is None:
        return df.withColumn(
            "previous", lag(value).over(Window.partitionBy(*keys).orderBy(order))
        )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_next": lead(order).over(slice_window),
        }
    )
    # The first and last rows of a key's slices share one window partition; interior rows stay partitioned by slice.
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_slice"))
    ).orderBy(order)
    return lagged.withColumn(
        "previous", coalesce("previous", lag(value).over(boundary_window))
    ).drop("_slice", "_next")


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    column: str,
) -> DataFrame:
    """Add `running`, the cumulative sum of `column` per key, including the current row. The input is read twice."""
    sliced = df.withColumn("_slice", slice_by)
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(column).alias(column))
    offsets = totals.select(
        *keys,
        "_slice",
        F.sum(column).over(_preceding_slices_window(keys)).alias("_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = zeroifnull("_carried") + F.sum(column).over(running_window)
    return (
        sliced.join(offsets, [*keys, "_slice"])
        .withColumn("running", running_sum)
        .drop("_slice", "_carried")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time, with nulls if none exists.

    Versions are aggregated into one row per key and day, holding that day's versions and the latest earlier one.
    Events are joined to those rows rather than sorted in a window, so Spark can split a skewed (key, day).
    `versions` must have one row per key and time. `events` is read twice.
    """
    version = struct(
        version_time,
        *(name for name in versions.columns if name not in (*keys, version_time))
    )
    sliced = events.withColumn("_slice", utc_day(event_time))
    event_days = (
        sliced.select(*keys, "_slice").distinct().withColumn("_version", lit(None))
    )
    all_days = event_days.union(versions.select(*keys, utc_day(version_time), version))
    daily = all_days.groupBy(*keys, "_slice").agg(
        collect_list("_version").alias("_versions")
    )
    previous = F.max(array_max("_versions")).over(_preceding_slices_window(keys))
    matched = skew_safe_join(
        sliced,
        daily.withColumn("_versions", array_append("_versions", previous)),
        [*keys, "_slice"],
    )
    latest = array_max(
        F.filter("_versions", lambda v: v[version_time] <= col(event_time))
    )
    return evaluate_once(matched, _newest=latest).select(*events.columns, "_newest.*")
