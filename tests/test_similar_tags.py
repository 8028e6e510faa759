"""Tests for the query plans of the tag similarity search, using a synthetic catalog."""

import re

from pyspark.sql import DataFrameWriter

from playshelf.catalog.similar import find_similar_by_tags
from tests.support import assert_rows_equal, make_df


def test_tag_set_tables_are_not_broadcast(spark, capsys, monkeypatch):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = [
        (app, tag)
        for app, tags in enumerate(["abcdefghij", "abcdefghi", "xyz"])
        for tag in tags
    ]
    similar_df = find_similar_by_tags(
        make_df(spark, rows, "steam_appid bigint, tag string"), min_jaccard=0.8
    )
    similar_df.explain()
    assert not re.search(r"BroadcastHashJoin \[(set|other)_id", capsys.readouterr().out)
    assert_rows_equal(similar_df, [(0, 1, 1, 0.9), (1, 1, 0, 0.9)])
