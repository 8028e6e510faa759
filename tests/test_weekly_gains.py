"""Test weekly playtime aggregation and its shuffle behavior, using synthetic readings."""

import re
from datetime import date

import pytest

from playshelf.players import readings
from playshelf.session import task_count
from tests.support import assert_rows_equal, timestamp_at, table

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 8, 15))
WEEKLY_READINGS = [
    (f"user{user}", 2, 5 * week, timestamp_at(weeks=week))
    for user in range(200)
    for week in range(2)
]


@pytest.fixture
def shuffles_of_pairs(capsys):
    def count_shuffles(df) -> int:
        df.explain()
        return len(
            re.findall(r"Exchange hashpartitioning\(user_id", capsys.readouterr().out)
        )

    return count_shuffles


def test_counters_with_few_readings_are_shuffled_once(spark, shuffles_of_pairs):
    trending_df = readings.find_trending_games(
        table(spark, "playtime_readings", WEEKLY_READINGS)
    )
    assert shuffles_of_pairs(trending_df) == 1
    assert_rows_equal(trending_df, [(SECOND, 1, 2, 1000, 200, 1000)])


def test_hot_key_is_preaggregated_before_shuffle(spark, monkeypatch):
    hot_key_rows = [
        ("hot", 1, minute, timestamp_at(minutes=minute)) for minute in range(1000)
    ]
    original_func = readings._gains_from_readings
    captured_dfs = []
    monkeypatch.setattr(
        readings,
        "_gains_from_readings",
        lambda df: captured_dfs.append(df) or original_func(df),
    )
    weekly_df = readings.compute_weekly_minutes(
        table(spark, "playtime_readings", WEEKLY_READINGS + hot_key_rows)
    )
    assert_rows_equal(weekly_df, [(FIRST, 1, 999, 1), (SECOND, 2, 1000, 200)])
    assert (
        captured_dfs[0].filter("user_id = 'hot'").isEmpty()
        and captured_dfs[0].count() > len(WEEKLY_READINGS) / 2
    )


def test_all_counters_are_preaggregated_when_all_have_frequent_readings(
    spark, shuffles_of_pairs
):
    num_users = 30 * task_count(spark)
    rows = [
        (f"user{user}", 1, day, timestamp_at(days=day))
        for user in range(num_users)
        for day in range(7)
    ]
    weekly_df = readings.compute_weekly_minutes(table(spark, "playtime_readings", rows))
    assert shuffles_of_pairs(weekly_df) == 2
    assert_rows_equal(weekly_df, [(FIRST, 1, 6 * num_users, num_users)])


@pytest.mark.parametrize(
    "way", ["_weekly_gains", "_gains_from_readings", "_gains_from_summaries"]
)
def test_weekly_gain_implementations_agree_on_edge_cases(spark, way):
    rows = [
        *[
            ("tied", 1, 3, timestamp_at()),
            ("tied", 1, 9, timestamp_at()),
            ("tied", 1, 10, timestamp_at(days=1)),
            ("tied", 1, 12, timestamp_at(days=1)),
        ],
        *[
            ("falls", 1, 50, timestamp_at(days=7, microseconds=-1)),
            ("falls", 1, 0, timestamp_at(days=7)),
            ("falls", 1, 54, timestamp_at(days=14)),
        ],
        *[
            ("undated", 1, 2, None),
            ("undated", 1, 6, None),
            ("undated", 1, 7, timestamp_at()),
            ("undated", 2, 8, None),
        ],
        *[(None, 1, 0, timestamp_at()), (None, 1, 2**63 - 1, timestamp_at(days=7))] * 2,
        *[
            ("bad", 1, None, timestamp_at()),
            ("bad", 1, -1, timestamp_at(days=1)),
            ("bad", 1, 5, timestamp_at(days=2)),
            ("bad", None, 9, timestamp_at()),
        ],
    ]
    expected_gains = [
        ("tied", 1, FIRST, 3),
        ("falls", 1, THIRD, 4),
        ("undated", 1, FIRST, 1),
        (None, 1, SECOND, 2**63 - 1),
    ]
    for input_rows, expected in ((rows, expected_gains), ([], [])):
        assert_rows_equal(
            getattr(readings, way)(
                readings._filter_valid_counters(
                    table(spark, "playtime_readings", input_rows)
                )
            ),
            expected,
        )
