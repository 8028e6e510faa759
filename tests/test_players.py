"""Tests for inventories and playtime readings, using small synthetic datasets that can be verified by hand."""

from datetime import date

import pytest
from pyspark.errors import PythonException

from playshelf.catalog.apps import get_latest_apps, parse_details
from playshelf.players import acquisitions, engagement, inventories, profiles, readings
from playshelf.players.queries import ratings_incremental_merge
from playshelf.players.ratings_store import RatingsStore, list_monthly_batches
from playshelf.sources.quarantine import Quarantine
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    details,
    make_df,
    make_inventory_line,
    make_landing,
    table,
    collect_tuples,
    write_archive,
)


def make_inventories(spark, *lines: str):
    return inventories.parse_inventories(make_landing(spark, *lines))


def make_counter_readings(spark, *values: tuple):
    """Build playtime readings for a single user and app from (read_at, minutes) tuples."""
    return table(
        spark,
        "playtime_readings",
        [("u", 1, minutes, read_at) for read_at, minutes in values],
    )


def test_ratings_use_latest_line_with_played_game(spark, tmp_path):
    excluded_games = [
        (3, 0),
        (4, -1),
        (5, None),
        (6, "7"),
        (7, 1.5),
        (None, 9),
        ("8", 9),
    ]
    lines = make_landing(
        spark,
        make_inventory_line("a", [(1, 1)]),
        make_inventory_line("a", [(2**40, 5), (2**40, 6), *excluded_games]),
        *(make_inventory_line("a", games) for games in (None, [], [(1, 0)])),
        make_inventory_line("A", [(1, 2)]),
    )
    quarantine = Quarantine(str(tmp_path))
    ratings = inventories.extract_ratings(
        inventories.chosen_lines(inventories.parse_inventories(lines, quarantine))
    )
    assert_rows_equal(ratings, [("a", 2**40, 5), ("a", 2**40, 6), ("A", 1, 2)])
    quarantined_df = spark.read.parquet(quarantine.path("inventory_entries"))
    assert_rows_equal(quarantined_df.select("line_id", "position"), [(1, 7), (1, 8)])


def test_user_index_is_independent_of_line_order(spark):
    lines = [make_inventory_line(f"user{index}", None) for index in range(200)]
    forward_rows, reversed_rows = (
        collect_tuples(inventories.index_users(make_inventories(spark, *ordered_lines)))
        for ordered_lines in (lines, lines[::-1])
    )
    assert sorted(index for _, index, _, _ in forward_rows) == list(range(200))
    assert_rows_equal(forward_rows, reversed_rows)


def test_library_changes_skip_private_inventories(spark):
    libraries = [
        [(1, 5), (2, 5), (3, 5)],
        None,
        [(1, 2), (1, 9), (2, -1), (4, None)],
        [(4, 0), (2, 0), (1, 9)],
        [],
    ]
    changes = inventories.compute_library_changes(
        make_inventories(
            spark, *(make_inventory_line("u", games) for games in libraries)
        )
    )
    expected = [
        *[
            (2, 1, "played", 5, 9),
            (2, 2, "lowered", 5, 0),
            (2, 3, "removed", 5, None),
            (2, 4, "added", None, 0),
        ],
        *[
            (4, 1, "removed", 9, None),
            (4, 2, "removed", 0, None),
            (4, 4, "removed", 0, None),
        ],
    ]
    assert_rows_equal(changes.drop("user_id", "run_at"), expected)


def test_library_value_counts_each_app_once(spark):
    prices = {1: 1999, 2: 500, 3: -100}
    lines = make_landing(
        spark,
        *(
            details(app, price_overview={"initial": cents})
            for app, cents in prices.items()
        ),
    )
    inventories_df = make_inventories(
        spark,
        make_inventory_line("a", [(1, 0), (1, 3), (2, 0), (3, 0), (4, 8), (None, 8)]),
        make_inventory_line("a", None),
        make_inventory_line("emptied", [(1, 1)]),
        make_inventory_line("emptied", []),
    )
    values = profiles.compute_library_values(
        inventories_df, get_latest_apps(parse_details(lines))
    )
    assert_rows_equal(values, [("a", 4, 2, 2, 2499, 500), ("emptied", 0, 0, 0, 0, 0)])


def test_tag_shares_include_untagged_games(spark):
    rows = [("u", 1, 30), ("u", 2, 10), ("u", 3, 60), ("untagged", 3, 5)]
    playtime_df = make_df(spark, rows, "user_id string, appid bigint, minutes bigint")
    tags = make_df(
        spark,
        [(1, "😀"), (1, "\uffee"), (1, "z"), (2, "z"), (2, "a")],
        "steam_appid bigint, tag string",
    )
    assert_rows_equal(
        profiles.top_tags(playtime_df, tags, k=2),
        [("u", 1, "z", 40, 2, 0.4), ("u", 2, "\uffee", 30, 1, 0.3)],
    )


def test_medians_are_exact(spark):
    minutes_by_app = {
        1: [0, 0],
        2: [1, 2, 900_000],
        3: [0, 1, 2, 900_000, 900_000],
        4: [5, 5, 5, 9],
    }
    rows = [
        (f"user{n}", app, value)
        for app, values in minutes_by_app.items()
        for n, value in enumerate(values)
    ]
    owned_games_df = make_df(
        spark, rows, "user_id string, appid bigint, minutes bigint"
    )
    report = engagement.compute_engagement(
        owned_games_df, make_df(spark, [], "steam_appid bigint, name string")
    )
    assert_rows_equal(
        report.select("appid", "median_minutes"),
        [(1, None), (2, 2.0), (3, 450_001.0), (4, 5.0)],
    )


def test_counter_recovery_after_drop_is_not_counted_as_playtime(spark):
    week_end = timestamp_at(days=7, microseconds=-1)
    readings_df = make_counter_readings(
        spark,
        (timestamp_at(), 90),
        (timestamp_at(), 100),
        (week_end, 110),
        (timestamp_at(days=7), 0),
        (timestamp_at(days=14), 115),
    )
    assert_rows_equal(
        readings.compute_weekly_minutes(readings_df),
        [(date(2024, 1, 1), 1, 10, 1), (date(2024, 1, 15), 1, 5, 1)],
    )
    assert_rows_equal(
        readings.find_trending_games(readings_df).select("rise"), [(10,), (5,)]
    )


@pytest.mark.parametrize("hot_pair", [100, 1], ids=["whole", "day_by_day"])
def test_suspicious_user_check_allows_one_minute_tolerance(spark, hot_pair):
    readings_df = make_counter_readings(
        spark,
        *[
            (timestamp_at(minutes=-5), 0),
            (timestamp_at(minutes=5), 11),
            (timestamp_at(minutes=5), 3),
            (timestamp_at(minutes=6), -1),
        ],
        *[(timestamp_at(minutes=15, microseconds=-1), 22), (timestamp_at(days=3), 21)],
    )
    assert_rows_equal(
        readings.find_suspicious_users(readings_df, hot_pair=hot_pair),
        [("u", 3, 1, 1, 1)],
    )


def test_prices_are_joined_as_of_acquisition_time(spark):
    price_history = [
        (timestamp_at(days=2), {"initial": 100}),
        (timestamp_at(days=2), {"initial": 200}),
        (timestamp_at(days=4), None),
    ]
    lines = [
        (line_id, run_at, details(1, price_overview=price))
        for line_id, (run_at, price) in enumerate(price_history)
    ]
    reading_rows = [
        (f"day{day}", app, None, timestamp_at(days=day * app))
        for day in (0, 1, 2, 5)
        for app in (0, 1)
    ]
    priced_df = acquisitions.join_acquisition_prices(
        table(spark, "playtime_readings", reading_rows),
        parse_details(table(spark, "detail_lines", lines)),
    )
    expected = [
        ("day1", None, None),
        ("day2", timestamp_at(days=2), 2.0),
        ("day5", timestamp_at(days=4), None),
    ]
    assert_rows_equal(
        priced_df.select("user_id", "priced_at", "initial_price"), expected
    )


def test_counts_acquisitions_before_and_after_price_change(spark):
    price_history = [
        (timestamp_at(), {"initial": 2000}),
        (timestamp_at(days=5), None),
        (timestamp_at(days=10), {"initial": 500}),
    ]
    price_history.append((timestamp_at(days=6), {"initial": -1}))
    lines = [
        (line_id, run_at, details(1, price_overview=price))
        for line_id, (run_at, price) in enumerate(price_history)
    ]
    acquisition_times = [
        timestamp_at(days=day, microseconds=offset)
        for day in (3, 10, 17)
        for offset in (-1, 0)
    ] + [timestamp_at(days=10)]
    reading_rows = [
        (f"user{n}", app, 0, acquired_at if app else timestamp_at())
        for n, acquired_at in enumerate(acquisition_times)
        for app in (0, 1)
    ]
    responses = acquisitions.compute_price_responses(
        table(spark, "playtime_readings", reading_rows),
        parse_details(table(spark, "detail_lines", lines)),
    )
    assert_rows_equal(
        responses, [(1, timestamp_at(days=10), 20.0, 5.0, 2, 3, 7.0, 7.0)]
    )


def test_price_response_windows_report_days_covered_by_readings(spark):
    lines = [
        (day, timestamp_at(days=day), details(1, price_overview={"initial": day}))
        for day in (0, 2, 30)
    ]
    readings_df = make_counter_readings(
        spark, (timestamp_at(hours=12), 0), (timestamp_at(days=5), 0)
    )
    responses = acquisitions.compute_price_responses(
        readings_df, parse_details(table(spark, "detail_lines", lines))
    )
    expected = [(timestamp_at(days=2), 1.5, 3.0), (timestamp_at(days=30), 0.0, 0.0)]
    assert_rows_equal(
        responses.select("changed_at", "days_before", "days_after"), expected
    )


def test_game_played_once_starts_cohort_with_zero_retention(spark):
    rows = [
        ("u", 1, 500, timestamp_at()),
        ("u", 2, 20, timestamp_at(weeks=1)),
        ("u", 2, 20, timestamp_at(weeks=3)),
    ]
    expected = [
        (2, date(2024, 1, 8), week_offset, players, float(players))
        for week_offset, players in enumerate([1, 0, 0])
    ]
    assert_rows_equal(
        readings.retention(table(spark, "playtime_readings", rows)), expected
    )


def test_top_tags_raises_on_int64_overflow(spark):
    playtime_df = make_df(
        spark,
        [("u", 1, 2**62), ("u", 2, 2**62)],
        "user_id string, appid bigint, minutes bigint",
    )
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        profiles.top_tags(
            playtime_df,
            make_df(spark, [(1, "z"), (2, "z")], "steam_appid bigint, tag string"),
        ).collect()


def test_incremental_merge_includes_late_data_for_processed_months(spark, tmp_path):
    inventory_rows = [
        (1, timestamp_at(), make_inventory_line("a", [(1, 1)])),
        (3, timestamp_at(days=40), make_inventory_line("b", [(1, 1)])),
    ]
    ratings_incremental_merge(
        spark,
        write_archive(tmp_path / "then", inventory_lines=inventory_rows),
        str(tmp_path),
    )
    inventory_rows += [
        (2, timestamp_at(), make_inventory_line("late", [(2, 2)])),
        (4, timestamp_at(days=41), make_inventory_line("b", [(3, 3)])),
    ]
    merged_df = ratings_incremental_merge(
        spark,
        write_archive(tmp_path / "now", inventory_lines=inventory_rows),
        str(tmp_path),
    )
    assert_rows_equal(
        merged_df.select("user_id", "appid", "playtime"),
        [("a", 1, 1), ("late", 2, 2), ("b", 3, 3)],
    )


def test_retention_cohort_starts_at_first_playtime_increase(spark):
    counters = {
        "loyal": [0, 5, 6, 7],
        "returns": [9, 12, 12, 13],
        "idle": [4, 4, 4, 4],
        "later": [0, 0, 0, 1],
    }
    rows = [
        (user, 1, value, timestamp_at(weeks=week))
        for user in counters
        for week, value in enumerate(counters[user])
    ]
    second_week = date(2024, 1, 8)
    fourth_week = date(2024, 1, 22)
    expected = [
        (1, second_week, 0, 2, 1.0),
        (1, second_week, 1, 1, 0.5),
        (1, second_week, 2, 2, 1.0),
        (1, fourth_week, 0, 1, 1.0),
    ]
    assert_rows_equal(
        readings.retention(table(spark, "playtime_readings", rows)), expected
    )


def test_ratings_store_keeps_highest_line_id_and_persists_progress(spark, tmp_path):
    rows = [
        (
            5,
            timestamp_at(days=31, microseconds=-1),
            make_inventory_line("late", [(1, 1)]),
        ),
        (1, timestamp_at(), make_inventory_line("replaced", [(1, 1), (2, 2)])),
        (4, timestamp_at(days=31), make_inventory_line("late", [(9, 9)])),
        (2, timestamp_at(days=31), make_inventory_line("replaced", [(3, 3), (3, 4)])),
    ]
    lines = table(spark, "inventory_lines", rows)
    path = str(tmp_path)
    RatingsStore(spark, path).catch_up(lines, list_monthly_batches(lines)[:1])
    store = RatingsStore(spark, path)
    store.catch_up(lines, list_monthly_batches(lines))
    assert store.table.batches() == ["2024-01_2_lines_to_5", "2024-02_2_lines_to_4"]
    assert_rows_equal(
        store.read().drop("run_at"),
        [("late", 1, 1, 5), ("replaced", 3, 3, 2), ("replaced", 3, 4, 2)],
    )
