"""Tests for change detection between a user's inventory snapshots and its shuffle behaviour, on synthetic data."""

import pytest

from playshelf.players.inventories import compute_library_changes
from playshelf.sources.landings import GAMES_TYPE
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    count_rows_per_partition,
    spark_setting,
    without_broadcasts,
)


def make_inventories(spark, lines):
    """Build a DataFrame of parsed inventories from (line_id, user_id, games) tuples."""
    schema = f"line_id bigint, user_id string, games {GAMES_TYPE}, run_at timestamp"
    return make_df(spark, [(*line, timestamp_at()) for line in lines], schema)


def test_libraries_are_shuffled_once(spark, capsys):
    changes_df = compute_library_changes(
        make_inventories(spark, [(0, "u", [(1, 5)]), (2**40, "u", [(1, 6)])])
    )
    changes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(changes_df, [(2**40, 1, "u", timestamp_at(), "played", 5, 6)])


def test_skewed_user_is_split_across_partitions(spark):
    lines = [(i * 4096, "hot", [(1, i)]) for i in range(800)] + [
        (1, "u", []),
        (2, "u", [(1, 0)]),
    ]
    with without_broadcasts(spark), spark_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = count_rows_per_partition(
            compute_library_changes(make_inventories(spark, lines), hot_user=100)
        )
    assert sum(partition_sizes) == 800 > 2 * max(partition_sizes)


@pytest.mark.parametrize("hot_user", [100, 3, 0], ids=["whole", "mixed", "sliced"])
def test_edge_cases_are_consistent_across_skew_thresholds(spark, hot_user):
    lines = [
        *[(-1, "a", [(1, 5), (1, 2), (None, 9), None, (2, None)])] * 2,
        (1, "a", None),
        (2, "a", [(2, -4), (1, 5)]),
        *[(2**40, "a", [(1, 4), (3, None)])] * 2,
        *[(3, None, [(1, 1)]), (2**41, None, [(1, 2)])],
        *[(4, "emptied", [(1, None)]), (5, "emptied", []), (6, "emptied", [None])],
        (7, "once", [(1, 1)]),
    ]
    expected = [
        *[
            (2**40, 1, "a", "lowered", 5, 4),
            (2**40, 2, "a", "removed", 0, None),
            (2**40, 3, "a", "added", None, 0),
        ],
        *[(2**41, 1, None, "played", 1, 2), (5, 1, "emptied", "removed", 0, None)],
    ]
    assert_rows_equal(
        compute_library_changes(make_inventories(spark, lines), hot_user).drop(
            "run_at"
        ),
        expected,
    )


def test_empty_input_returns_no_changes(spark):
    assert compute_library_changes(make_inventories(spark, [])).isEmpty()
