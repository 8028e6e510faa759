"""Helpers for reusing an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    With withColumn, the optimizer inlines an expression into every downstream filter on it, so a document
    would be parsed many times. A single-row generator adds the same columns but is never inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
