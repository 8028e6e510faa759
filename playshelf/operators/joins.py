"""Skew-aware joins and row expansions that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playshelf.session import task_count
from playshelf.sources.scratch import materialize

TILE_SIDE = 1024
MAX_COPIES_PER_TASK = 512
PAIRING_BATCH_SIZE = 256


def find_large_groups(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Eagerly compute (*keys, count) for groups with more than `threshold` rows."""
    return materialize(df.groupBy(*keys).count().filter(col("count") > threshold))


def skew_safe_join(
    fact_df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `fact_df`, which may have skewed keys, to an aggregate.

    Spark cannot split a skewed join whose other side comes directly from an aggregation, and it can only
    estimate that side's size. Materializing the aggregate lets Spark broadcast it if it is small enough, or
    otherwise shuffle both sides and split the skewed partitions.
    """
    return fact_df.join(materialize(agg_df), on, how)


def replicate_rows(
    df: DataFrame, copies: Column, index_col: str, at_once: int = MAX_COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row `copies` times (at least once), numbering the copies from 1 in `index_col`.

    Rows needing more than `at_once` copies are first split into chunks of that size and repartitioned across
    tasks. Other rows are not shuffled. `df` is read twice.
    """
    start = col("_start")
    small = df.filter(copies <= at_once).withColumn("_start", lit(1))
    large = df.filter(copies > at_once).withColumn(
        "_start", explode(sequence(lit(1), copies, lit(at_once)))
    )
    chunks = small.union(
        large.repartition(task_count(df.sparkSession), df.columns[0], "_start")
    )
    return chunks.withColumn(
        index_col, explode(sequence(start, least(start + at_once - 1, copies)))
    ).drop("_start")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    group: str,
    member_col: str,
    condition: Column,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Join on `group` and `condition`, with the inputs aliased as `a` and `b` in the condition and the result.

    Adaptive query execution splits joins by input size, so it misses groups where only the output is large.
    Groups with more than `side` rows on the right are salted into a square grid of tiles by hashing `member_col`.
    Each pair is evaluated exactly once, and each tile holds at most roughly side * side pairs.
    `left` should be `right` or a subset of it. `right` is read twice.
    """
    large_groups = find_large_groups(right, [group], side).select(
        group, ceil(col("count") / side).alias("_cuts")
    )
    num_partitions = task_count(left.sparkSession)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_splits = coalesce("_cuts", lit(1))
        salted = df.join(large_groups, group, "left").select(
            *df.columns,
            pmod(xxhash64(member_col), num_splits).alias(salt_col),
            explode(sequence(lit(0), num_splits - 1)).alias(replica_col),
        )
        return salted.repartition(num_partitions, group, "_row", "_column")

    same_tile = [
        col(f"a.{name}") == col(f"b.{name}") for name in (group, "_row", "_column")
    ]
    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return left_tiles.alias("a").join(
        right_tiles.alias("b").hint("merge"), [*same_tile, condition]
    )


def expand_member_pairs(
    group_pairs: DataFrame, members: DataFrame, side: int = PAIRING_BATCH_SIZE
) -> DataFrame:
    """Expand each row of `group_pairs` (src_group, dst_group, ...) into the cross product of the groups' members.

    `members` has the group key as its first column and is read twice. Its other columns become the `src` and `dst`
    structs. Groups are hashed into slices of about `side` members. Each pair of slices forms a tile that any task
    can process, so pair generation for a large group is distributed across the cluster.
    """
    group, *member_cols = members.columns
    members = members.select(
        col(group).alias("group"), struct(*member_cols).alias("member")
    )
    slice_counts = materialize(
        members.groupBy("group").agg(ceil(count("*") / side).alias("cuts"))
    )
    salted = members.join(slice_counts, "group").withColumn(
        "slice", pmod(xxhash64("member"), "cuts")
    )
    slices = materialize(
        salted.groupBy("group", "slice").agg(collect_list("member").alias("members"))
    )
    num_partitions = task_count(group_pairs.sparkSession)
    tiles = group_pairs
    tile_keys = []
    for end in ("src", "dst"):
        keys = [f"{end}_group", f"{end}_slice"]
        tiles = tiles.join(slice_counts.toDF(keys[0], "cuts"), keys[0])
        tiles = tiles.withColumn(
            keys[1], explode(sequence(lit(0), col("cuts") - 1))
        ).drop("cuts")
        tiles = tiles.repartition(num_partitions, *keys).join(
            slices.toDF(*keys, end), keys
        )
        tile_keys = tile_keys + keys
    pairs = (
        tiles.repartition(num_partitions, *tile_keys)
        .withColumn("src", explode("src"))
        .withColumn("dst", explode("dst"))
    )
    return pairs.select(*group_pairs.columns, "src", "dst")
