"""Tests for shuffle volume and lossless serialization during retraining and publishing, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size, udf

from playshelf.functions import parcels
from playshelf.plans import queries, recommend
from playshelf.recommend import blocks, least_squares
from playshelf.recommend.least_squares import UpdateRule, RatingBlocks
from playshelf.recommend.model import RatingMatrix
from playshelf.recommend.serving import collect_ranked_lists, write_lists
from playshelf.run import Run
from playshelf.settings import Training
from playshelf.sources.scratch import materialize
from tests.support import (
    timestamp_at,
    make_df,
    make_inventory_line,
    spark_setting,
    collect_tuples,
    write_archive,
)


def measure_shuffle_bytes(spark, action):
    """Run `action` and return its result and the number of shuffle bytes it wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty(30_000)
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return action(), get_shuffle_write_bytes() - bytes_before


def test_building_rating_blocks_shuffles_under_15_bytes_per_rating(spark):
    columns = (
        "string(931e14BD + id div 20) user_id",
        "pmod(hash(id), 500) appid",
        "1d + pmod(hash(-id), 900) rating",
    )
    ratings = materialize(spark.range(40_000).selectExpr(*columns))
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: RatingBlocks(ratings, "user_id")
    )
    assert 0 < shuffle_bytes < 15 * 40_000


def test_serialization_preserves_rows_and_limits_batch_size(monkeypatch):
    monkeypatch.setattr(parcels, "_ROWS_AT_ONCE", 4)
    input_table = pa.table(
        {
            "block": pa.array([2, 0, 2, 2, 0, 2], pa.int32()),
            "key": ["", None, "zoë", "a", "a", "b"],
            "other": [2**63 - 1, -(2**63), None, 0, 1, 1],
            "rating": [0.1, 1e300, 5e-324, None, -1.0, -1.0],
        }
    )
    serialized = pa.Table.from_batches(
        parcels.packed_by(input_table.to_batches(2), "block")
    )
    assert serialized["block"].to_pylist() == [0, 2, 0, 2]
    assert parcels.deserialize_tables(
        serialized.sort_by("block")["parcel"]
    ) == input_table.sort_by("block")


def test_large_vector_batches_are_compressed_losslessly():
    matrix = np.random.default_rng(3).normal(size=(2003, 5))
    matrix[0] = [-0.0, 5e-324, 1e308, np.inf, np.nan]
    messages = blocks.build_message_table(
        0,
        [(0, blocks.VECTORS, 1, matrix[2000:]), (0, blocks.VECTORS, 0, matrix[:2000])],
    )
    assert messages["values"].nbytes < 0.92 * matrix.nbytes
    decoded = blocks.ReceivedMessages(blocks.decode_messages(messages), 5).vectors(
        np.arange(2003), np.empty((0, 5))
    )
    assert decoded.tobytes() == matrix.tobytes()


@pytest.mark.parametrize(
    "per_block, iterations", [(10_000, 1), (600, 2)], ids=["whole_keys", "divided_user"]
)
def test_training_from_seeds_exactly_matches_training_from_full_vectors(
    spark, monkeypatch, per_block, iterations
):
    columns = (
        "string(least(id div 2, 300)) user_id",
        "id % 41 appid",
        "1d + id * id % 977 rating",
    )
    ratings = spark.range(1300).selectExpr(*columns)
    config = Training(factors=7, iterations=iterations)
    user_blocks = RatingBlocks(ratings, "user_id", per_block)
    initial_factors = least_squares._start(ratings, config)
    _, expected = least_squares.run_alternating_updates(
        initial_factors,
        user_blocks,
        user_blocks.opposite(),
        UpdateRule.of(config),
        iterations,
    )
    original_send = RatingBlocks.send
    vector_sizes = []

    def record_size_and_send(rating_blocks, fixed_factors, *args):
        vector_sizes.append(fixed_factors.select(size("factors")).first()[0])
        return original_send(rating_blocks, fixed_factors, *args)

    monkeypatch.setattr(RatingBlocks, "send", record_size_and_send)
    assert sorted(
        collect_tuples(RatingMatrix(ratings, "rating", per_block).fit(config).apps)
    ) == sorted(collect_tuples(expected))
    assert vector_sizes == [3, 7]


@pytest.mark.parametrize("single_document", [False, True], ids=["lines", "document"])
@pytest.mark.parametrize(
    "users",
    [[], ["7", 'a "b",\n\\}', " zoë 🎲", "_corrupt_record"]],
    ids=["empty", "odd_ids"],
)
def test_publishing_lists_does_not_shuffle(spark, tmp_path, single_document, users):
    run = Run.open(spark, str(tmp_path))
    apps = [2**63 - 1, -4, 9]
    rows = [
        (user, rank, app, -1.0 * rank)
        for user in users
        for rank, app in enumerate(apps, 1)
    ]
    make_df(
        spark, rows, "user_id string, rank int, appid bigint, score double"
    ).write.parquet(run.path("scores"))
    write_lists(
        recommend.read_scores(run), run.path("recommendations"), single_document
    )
    changes, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommend.publish_lists(run)
    )
    assert {
        row["user_id"]: row["new_apps"] for row in changes.collect()
    } == dict.fromkeys(users, apps)
    assert shuffle_bytes == 0


def test_refresh_reads_each_line_once_and_quarantines_per_run(
    spark, tmp_path, monkeypatch
):
    daily_lines = [
        (0, make_inventory_line("a", [(1, 5)])),
        (1, "{"),
        (2, make_inventory_line("b", [(1, 9)])),
        (8, "[]"),
    ]
    archive = write_archive(
        tmp_path,
        inventory_lines=[
            (day, timestamp_at(days=day), line) for day, line in daily_lines
        ],
    )
    lines = queries.read_documents(spark, archive, "inventory_lines")
    read_counter = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda line: read_counter.add(1) or line, "string")
    monkeypatch.setattr(
        queries,
        "read_documents",
        lambda *_: lines.withColumn("raw_line", count_reads_udf("raw_line")),
    )
    changes = queries.recommendation_refresh(spark, archive, str(tmp_path / "out"))
    assert {row["user_id"]: row["old_apps"] for row in changes.collect()} == {
        "a": [1],
        "b": None,
    }
    quarantined_dfs = (
        spark.read.parquet(str(folder))
        for folder in sorted((tmp_path / "out").glob("*quarantine*/inventories"))
    )
    assert [
        sorted(row["line_id"] for row in df.collect()) for df in quarantined_dfs
    ] == [[1], [1, 8]]
    assert read_counter.value == len(daily_lines)


def test_stored_lists_with_contiguous_rows_are_not_shuffled(spark):
    columns = "string(id div 10) user_id", "int(10 - id % 10) rank", "id appid"
    ranked_df = materialize(spark.range(0, 20_000, 1, 2).selectExpr(*columns))
    lists, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: dict(collect_ranked_lists(ranked_df, stored=True).collect())
    )
    assert lists == {
        str(user): [10 * user + 9 - index for index in range(10)]
        for user in range(2000)
    }
    assert shuffle_bytes < 1000


@pytest.mark.parametrize(
    "users",
    ["", "aaabbbcdcdc", "abcabcaab"],
    ids=["empty", "cut_and_short", "scattered"],
)
def test_stored_lists_are_complete_regardless_of_row_layout(spark, users):
    rows = [
        (user, users[: index + 1].count(user), index)
        for index, user in enumerate(users)
    ]
    ranked_df = materialize(
        make_df(spark, rows, "user_id string, rank int, appid bigint").coalesce(1)
    )
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        lists = sorted(collect_ranked_lists(ranked_df, stored=True).collect())
    assert lists == [
        (user, [app for row_user, _, app in rows if row_user == user])
        for user in sorted(set(users))
    ]
