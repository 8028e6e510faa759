"""Tests for physical plan properties that results on small inputs would not reveal."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from playshelf.jobs import JOBS
from playshelf.operators.ranking import latest_per_key
from playshelf.players.lookalikes import find_lookalike_users
from playshelf.players.ratings_store import filter_by_month
from playshelf.recommend.baseline import fit_playtime_effects
from playshelf.recommend.least_squares import RatingBlocks
from playshelf.settings import Training
from playshelf.sources.archive import read_table, restore_lines
from playshelf.views import Views
from tests.support import (
    count_rows_per_partition,
    spark_setting,
    collect_tuples,
    without_broadcasts,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with spark_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_latest_per_key_applies_window_group_limit_before_shuffle(
    spark, small_archive, plan_of
):
    plan = plan_of(
        latest_per_key(
            read_table(spark, small_archive, "stored_apps"), ["steam_appid"], "row_id"
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_rate_limit_audit_prunes_payload_column(spark, small_archive, plan_of):
    plan = plan_of(JOBS["rate_limit_audit"](spark, small_archive))
    assert "EqualTo(kind,details)" in plan and "payload" not in plan


def test_month_filter_is_pushed_down_to_scan(spark, small_archive, plan_of):
    plan = plan_of(
        filter_by_month(
            Views(spark, small_archive).documents("inventory_lines"), date(2024, 2, 1)
        )
    )
    assert "GreaterThanOrEqual(run_at" in plan and "LessThan(run_at" in plan


def test_downstream_filters_do_not_reparse_json(spark, small_archive, plan_of):
    views = Views(spark, small_archive)
    assert (
        plan_of(views.ratings()).count("parseJson")
        == plan_of(views.inventories()).count("parseJson")
        > 0
    )


def test_page_parsing_uses_single_arrow_udf_evaluation(spark, small_archive, plan_of):
    plan = plan_of(JOBS["app_tags"](spark, small_archive))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_pages_are_restored_without_shuffle(spark, small_archive, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda writer, _: plans.append(plan_of(writer._df))
    )
    for name in ("page_lines", "detail_lines"):
        restore_lines(spark, small_archive, name)
    assert ["Exchange" in plan for plan in plans] == [False, True]


def test_account_farm_pairs_are_distributed_across_partitions(spark):
    account_farm_df = spark.range(30_000).selectExpr(
        "string(id div 10) AS user_id", "id % 10 AS appid"
    )
    with without_broadcasts(spark):
        partition_sizes = count_rows_per_partition(
            find_lookalike_users(account_farm_df)
        )
    assert sum(partition_sizes) == math.comb(3000, 2) > 4 * max(partition_sizes)


def test_solve_with_cached_rating_blocks_shuffles_only_vectors(spark, plan_of):
    ratings = spark.range(80_000).selectExpr(
        "string(id div 20) user_id", "id % 97 appid", "1d + id % 5 rating"
    )
    app_factors = spark.range(97).selectExpr(
        "id AS appid", "array(1d, id / 97) AS factors"
    )
    user_blocks = RatingBlocks(ratings, "user_id")
    config = Training(factors=2, confidence=1.0)
    with without_broadcasts(spark), user_blocks.kept() as cached_blocks:
        user_factors = cached_blocks.solve(app_factors, config)
        plan = plan_of(user_factors)
        rows = sorted(collect_tuples(user_factors))
    assert (
        plan.count("InMemoryTableScan") == 2 and plan.count("ENSURE_REQUIREMENTS") == 1
    )
    assert rows == sorted(collect_tuples(user_blocks.solve(app_factors, config)))


def test_playtime_effects_are_unchanged_by_hot_key_splitting(spark):
    ratings = spark.range(300).selectExpr(
        "string(id div 3) AS user_id", "id % 3 * (id % 7) AS appid", "id AS playtime"
    )
    unsplit_effects, split_effects = (
        sorted(collect_tuples(fit_playtime_effects(ratings, 2, per_block=size)))
        for size in (1000, 40)
    )
    assert [row[:3] for row in split_effects] == [row[:3] for row in unsplit_effects]
    assert [row[3] for row in split_effects] == pytest.approx(
        [row[3] for row in unsplit_effects]
    )
