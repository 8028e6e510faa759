"""Tests for how many times a run scans its intermediate tables, using synthetic data."""

import pytest
from pyspark.sql.functions import udf

from playshelf.catalog.matrix import TagColumns
from playshelf.plans.recommend import build_recommendations
from playshelf.players.inventories import (
    chosen_lines,
    parse_inventories,
    extract_ratings,
)
from playshelf.recommend import least_squares, model
from playshelf.recommend.serving import collect_ranked_lists
from playshelf.run import Run
from playshelf.settings import Settings, Training
from playshelf.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    make_df,
    make_inventory_line,
    make_landing,
    collect_tuples,
)


def with_read_counter(df, accumulator):
    """Return `df` with a pass-through filter that increments `accumulator` each time a row is read."""
    return df.filter(
        udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


@pytest.fixture
def seen(spark):
    return spark.sparkContext.accumulator(0)


def test_run_matches_direct_fit_and_scans_ratings_three_times(
    spark, tmp_path, monkeypatch, seen
):
    lines = make_landing(
        spark,
        make_inventory_line("a", [(1, 900)]),
        *[
            make_inventory_line(
                "a", [(1, 5), (1, 7), (2, 0), (None, 99), (3, -99), (4, None)]
            )
        ]
        * 2,
        make_inventory_line("b", [(1, 2**62 + 1), (2, 3)]),
        *[make_inventory_line("b", None), make_inventory_line("empty", []), "{"],
    )
    config = Training(iterations=1)
    expected = model.RatingMatrix(
        materialize(extract_ratings(chosen_lines(parse_inventories(lines))))
    ).fit(config)
    original_as_ratings = model._as_ratings
    run = Run.open(spark, str(tmp_path), Settings(training=config))
    monkeypatch.setattr(
        model,
        "_as_ratings",
        lambda *args: with_read_counter(original_as_ratings(*args), seen),
    )
    build_recommendations(run, lines)
    actual = model.FactorModel.load(spark, run.path("model"))
    assert sorted(collect_tuples(actual.users)) == sorted(
        collect_tuples(expected.users)
    )
    assert sorted(collect_tuples(actual.apps)) == sorted(collect_tuples(expected.apps))
    assert seen.value == 3 * 4


@pytest.mark.parametrize(
    "users",
    [[], [None, *"ccaaabbbd"], [None] * 3 + [*"abc"]],
    ids=["empty", "mixed", "hot_null"],
)
def test_total_and_hot_users_are_computed_in_single_scan(spark, seen, users):
    ratings = make_df(spark, zip(users), "user_id string")
    total, hot_users = least_squares._collect_total_and_hot_users(
        with_read_counter(ratings, seen).groupBy("user_id").count(), 2
    )
    assert total == seen.value == len(users)
    assert collect_tuples(hot_users) == collect_tuples(
        least_squares._find_hot_keys(ratings, "user_id", 2)
    )


def test_stored_scores_are_read_once(spark, seen):
    rows = [
        ("a", 1, 7),
        ("a", 2, 7),
        ("cut", 2, 5),
        (None, 1, 3),
        (None, 2, None),
        ("cut", 1, 6),
        ("short", 1, 4),
    ]
    ranked_df = materialize(
        make_df(spark, rows, "user_id string, rank int, appid bigint").coalesce(1)
    )
    lists = collect_ranked_lists(with_read_counter(ranked_df, seen), stored=True)
    assert_rows_equal(
        lists, [("a", [7, 7]), ("cut", [6, 5]), (None, [3, None]), ("short", [4])]
    )
    assert seen.value == len(rows)


def test_tag_columns_use_single_scan_and_raise_instead_of_truncating(spark, seen):
    tags_df = make_df(
        spark,
        [(1, ["b", "a"]), (1, ["a", "c"]), (None, []), (2, None)],
        "id int, tags array<string>",
    )
    assert TagColumns.of(with_read_counter(tags_df, seen), max_tags=3).tags == [
        "a",
        "b",
        "c",
    ]
    assert seen.value == 4
    with pytest.raises(ValueError, match="3 tags are more than the 1 "):
        TagColumns.of(tags_df, max_tags=1)
