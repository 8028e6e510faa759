"""Test reports and simple recommenders against hand-computed results on a small synthetic catalog."""

import math
from datetime import date

import pytest

from playshelf.catalog import reports
from playshelf.catalog.apps import APP_SCHEMA
from playshelf.catalog.estimates import suggest_tags
from playshelf.catalog.tags import compute_tag_cooccurrence
from playshelf.coplay.bundles import generate_association_rules
from playshelf.crawl.validation import summarise_runs
from playshelf.players.engagement import rank_games_per_tag
from playshelf.players.inventories import merge_editions
from playshelf.recommend import fallbacks
from playshelf.recommend.baseline import fit_playtime_effects
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_inventory_line,
    table,
)

HOLDINGS_SCHEMA = "user_id string, appid bigint, minutes bigint"
TAGS_SCHEMA = "steam_appid bigint, tag string"


@pytest.fixture(scope="module")
def apps(spark):
    rows = [
        (1, "One", "game", 10.0, date(2015, 1, 1), 80, 5, 1, 1, 0, None),
        (2, "Two", "game", 0.0, date(2015, 6, 1), 60, 9, 1, 0, 0, None),
        (3, "Three", "dlc", 4.0, None, None, 99, 1, 0, 0, None),
        (4, "Four", "game", 20.0, None, None, None, 0, 0, 1, None),
    ]
    return make_df(spark, rows, APP_SCHEMA)


@pytest.fixture(scope="module")
def tags(spark):
    return make_df(
        spark,
        [
            (1, "racer"),
            (1, "co_op"),
            (2, "racer"),
            (3, "racer"),
            (4, "racer"),
            (5, "co_op"),
        ],
        TAGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def holdings(spark):
    rows = [
        ("a", 1, 30),
        ("a", 2, 10),
        ("b", 1, 5),
        ("b", 3, 7),
        ("c", 2, 50),
        ("c", 1, 0),
        ("idle", 1, 0),
    ]
    return make_df(spark, rows, HOLDINGS_SCHEMA)


@pytest.fixture(scope="module")
def plays(holdings):
    return holdings.filter("minutes > 0")


def test_catalog_summary(apps):
    expected = [
        ("type_year", "game", 2015, 2, 1, 10.0, 70.0, 2, 1, 0),
        ("type_year", "game", None, 1, 0, 20.0, None, 0, 0, 1),
        ("type_year", "dlc", None, 1, 0, 4.0, None, 1, 0, 0),
        ("type", "game", None, 3, 1, 15.0, 70.0, 2, 1, 1),
        ("type", "dlc", None, 1, 0, 4.0, None, 1, 0, 0),
        ("year", None, 2015, 2, 1, 10.0, 70.0, 2, 1, 0),
        ("year", None, None, 2, 0, 12.0, None, 1, 0, 1),
        ("all", None, None, 4, 1, 34 / 3, 70.0, 3, 1, 1),
    ]
    assert_rows_equal(reports.summarise_catalog(apps), expected)


def test_catalog_coverage(spark, apps, tags, plays):
    coverage_df = reports.reconcile_app_ids(
        make_df(spark, [(1,), (6,)], "app_id bigint"), apps, tags, plays.union(plays)
    )
    catalog_rows = [
        (1, True, True, 2, 2),
        (2, False, True, 1, 2),
        (3, False, True, 1, 1),
        (4, False, True, 1, 0),
    ]
    assert_rows_equal(
        coverage_df, [*catalog_rows, (5, False, False, 1, 0), (6, True, False, 0, 0)]
    )


def test_owner_estimate_bias(spark, holdings):
    directory_df = make_df(
        spark,
        [(1, 100), (2, 100), (3, 0), (4, 100), (5, None)],
        "app_id bigint, owners bigint",
    )
    expected = [(1, 100, 4, 2.0, 2.0), (2, 100, 2, 2.0, 1.0), (4, 100, 0, 2.0, 0.0)]
    assert_rows_equal(reports.compare_with_estimates(directory_df, holdings), expected)


def test_tag_cooccurrence(tags):
    assert_rows_equal(
        compute_tag_cooccurrence(tags), [("co_op", "racer", 1, 1 / 5, 5 / 8)]
    )


def test_edition_ratings(spark, holdings):
    merged_df = merge_editions(
        holdings,
        make_df(spark, [(1, 1), (2, 1)], "requested_id bigint, canonical_id bigint"),
    )
    assert_rows_equal(
        merged_df, [("a", 1, 40, 2), ("b", 1, 5, 1), ("b", 3, 7, 1), ("c", 1, 50, 1)]
    )


def test_top_games_per_tag(apps, tags, plays):
    game_one = (1, "One", 10.0, 2, 35)
    game_two = (2, "Two", 0.0, 2, 60)
    assert_rows_equal(
        rank_games_per_tag(plays, tags, apps),
        [("racer", 1, *game_two), ("racer", 2, *game_one), ("co_op", 1, *game_one)],
    )


def test_bundle_rules(spark, plays):
    itemsets_df = make_df(spark, [([1, 3], 1)], "appids array<bigint>, users bigint")
    assert_rows_equal(
        generate_association_rules(itemsets_df, plays, min_confidence=0.6),
        [([3], 1, 1, 1.0, 1.5)],
    )


def test_cold_start_fallback(spark, holdings, plays):
    recommendations_df = fallbacks.recommend_for_cold_users(
        make_df(spark, zip(["a", "idle", "new"]), "user_id string"),
        plays,
        holdings,
        k=2,
    )
    assert_rows_equal(
        recommendations_df,
        [("idle", 1, 2, 2), ("idle", 2, 3, 1), ("new", 1, 1, 2), ("new", 2, 2, 2)],
    )


def test_favourite_tag_recommendations(apps, tags, holdings):
    game_two = (2, "racer", 9)
    game_four = (4, "racer", None)
    expected = [
        ("a", 1, *game_four),
        ("b", 1, *game_two),
        ("b", 2, *game_four),
        ("c", 1, *game_four),
    ]
    assert_rows_equal(
        fallbacks.recommend_by_favourite_tag(holdings, tags, apps), expected
    )


def test_playtime_baseline(spark):
    ratings_df = make_df(
        spark,
        [("a", 1, 0), ("b", 2, 255)],
        "user_id string, appid bigint, playtime bigint",
    )
    expected = [
        ("app", "1", 1, 1 / 4),
        ("app", "2", 1, 4.0),
        ("user", "a", 1, 1 / 2),
        ("user", "b", 1, 2.0),
    ]
    assert_rows_equal(
        fit_playtime_effects(ratings_df, iterations=1, shrinkage=1), expected
    )


def test_landing_run_counters(spark):
    lines = [
        make_inventory_line("a", []),
        make_inventory_line("a", None),
        make_inventory_line("b", []),
        "{",
    ]
    landing_df = table(
        spark,
        "inventory_lines",
        [(i, timestamp_at(), line) for i, line in enumerate(lines)],
    )
    assert_rows_equal(
        summarise_runs({"inventories": landing_df}),
        [("inventories", timestamp_at(), 4, 1, 2, 2)],
    )


def test_suggestions_consider_tags_outside_each_players_top_ten(spark):
    user_specific_tags = [
        (app + 10 * user, f"{user}_{n}")
        for user in range(3)
        for app in (1, 2)
        for n in range(10)
    ]
    tags_df = make_df(
        spark,
        user_specific_tags + [(3 + 10 * user, "shared") for user in range(3)],
        TAGS_SCHEMA,
    )
    play_rows = [
        (str(user), app, 1)
        for user in range(3)
        for app in (99, *(10 * user + n for n in (1, 2, 3)))
    ]
    assert_rows_equal(
        suggest_tags(
            make_df(spark, play_rows, HOLDINGS_SCHEMA), tags_df, k=1, min_players=3
        ),
        [(99, 1, "shared")],
    )
