"""Top-k selection per group and deterministic key indexing."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from playshelf.functions.literals import array_literal

_NUM_INDEX_BUCKETS = 4096


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order`, with a 1-based `rank`.

    Spark also applies the row_number limit before the shuffle, so each task emits at most `k` rows per
    group, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` value for each key."""
    return top_k(df, keys, [desc(order)], 1).drop("rank")


def row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id() % 2**33


def partition_offset(df: DataFrame, partition_id: Column) -> Column:
    """Count the rows with a lower `partition_id`, a small 0-based integer. Collects one count per partition."""
    sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return array_literal(offsets, "bigint")[partition_id]


def _index_bucket(key: str) -> Column:
    return pmod(xxhash64(key), _NUM_INDEX_BUCKETS).cast("int")


def _row_index_in_bucket(key: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(_index_bucket(key)).orderBy(key))
        .cast("bigint")
        - 1
    )


def with_dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign indices 0 to n - 1 to n distinct keys. The input is read twice.

    Keys are numbered within fixed hash buckets and offset by the sizes of the preceding buckets, so no single
    task processes every key. Only the bucket sizes are collected to the driver.
    """
    return df.withColumn(
        index_col, partition_offset(df, _index_bucket(key)) + _row_index_in_bucket(key)
    )
