"""Tests for stored tables, published outputs and scratch files, including partial write failures."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from playshelf.session import run_concurrently
from playshelf.sources import filesystem
from playshelf.sources.scratch import (
    materialize,
    materialize_all,
    scratch_folder,
    temporary_scratch,
)
from playshelf.sources.tables import AppendTable, KeyedTable
from tests.support import assert_rows_equal, make_df, spark_setting

SCHEMA = "id bigint, amount bigint"


def make_failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "id", "if(id = 7, raise_error('made to fail'), id) AS amount"
    )


def summed(rows):
    return rows.groupBy("id").sum("amount").toDF("id", "amount")


def test_append_with_load_id_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    for load_id in ("first", "first", None, None):
        table.append(make_df(spark, [(1, 1)], SCHEMA), load_id)
    assert_rows_equal(table.read(), 3 * [(1, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(make_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(make_failing_df(spark), "second")
    assert_rows_equal(table.read(), [(1, 1)])

    previous_snapshot_df = table.read()
    table.replace(make_df(spark, [(2, 2)], SCHEMA), "second")
    assert_rows_equal(previous_snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(2, 2)])


def test_merges_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_changes=2)
    for batch_id in (1, 2, 2, 3, 1, 4, 5):
        table.merge(
            make_df(spark, [(0, 1), (0, 1), (batch_id, 10)], SCHEMA),
            summed,
            str(batch_id),
        )
    assert_rows_equal(
        table.read(), [(0, 10), *((batch_id, 10) for batch_id in range(1, 6))]
    )
    assert_rows_equal(
        table.read(only=make_df(spark, [(0,), (4,)], "id bigint"), before="4"), [(0, 6)]
    )
    assert [Path(folder).name[-1] for folder in table.superseded()] == ["1", "2", "3"]


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        filesystem.publish(spark, str(tmp_path), spark.range(1).write.parquet)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    with spark_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with spark_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert scratch_folder(spark, "step").startswith(str(tmp_path))
            outer_scope_df = materialize(spark.range(3))
            paths_before = set(tmp_path.rglob("*"))
            with temporary_scratch(spark):
                materialize_all(spark.range(1), spark.range(2))
                assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before
    assert outer_scope_df.count() == 3


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
