"""Tests for reading and validating landing lines. The malformed lines are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from playshelf.crawl.queries import landing_quarantine
from playshelf.sources.archive import restore_lines
from playshelf.sources.landings import check_details, check_inventories, check_pages
from playshelf.sources.lines import read_lines, write_json_document, write_keyed_json
from playshelf.sources.quarantine import BadInputError, Quarantine
from tests.support import (
    assert_rows_equal,
    make_df,
    make_inventory_line,
    make_landing,
    read_output_text,
    collect_tuples,
    write_archive,
)

COMMON_REJECTION_REASONS = {
    "": "blank",
    " \t\r\f\v": "blank",
    "\u00a0": "malformed",
    '{"1": [': "malformed",
    '{"1": null} trailing': "malformed",
    "<html>busy</html>": "malformed",
    " null ": "null_line",
    '"null"': "not_single_key",
    "[]": "not_single_key",
    "{}": "not_single_key",
    '{"1": null, "2": null}': "not_single_key",
    '{"": 5}': "bad_key",
}
EXPECTED_REASONS = {
    check_inventories: {
        '{"u": null}': None,
        '{"u" : null }\r': None,
        '{" ": []}': None,
        '{"u": [null, 3, {"appid": "x"}]}': None,
        '{"u": "null"}': "bad_value",
        '{"u": {"games": null}}': "bad_value",
    },
    check_details: {
        '{"007": {"success": true, "data": {"steam_appid": 7}}}': None,
        '{"7": {}}': None,
        '{"7": {"success": "true"}}': None,
        '{"7": {"success": true}}': "no_app_id",
        '{"7": {"success": true, "data": []}}': "no_app_id",
        '{"7": {"success": true, "data": {"steam_appid": "7"}}}': "no_app_id",
        '{"7": null}': "bad_value",
        '{"7": [{}]}': "bad_value",
        '{"-7": {}}': "bad_key",
        '{"7\\n": {}}': "bad_key",
        '{"٧": {}}': "bad_key",
    },
    check_pages: {
        '{"999999999999999999": ""}': None,
        '{"1000000000000000000": ""}': "bad_key",
        '{"7": 7}': "bad_value",
        '{"7": null}': "bad_value",
    },
}


@pytest.mark.parametrize("check", EXPECTED_REASONS)
def test_assigns_first_matching_rejection_reason(spark, check):
    expected_reasons = COMMON_REJECTION_REASONS | EXPECTED_REASONS[check]
    validated_df = (
        check(make_landing(spark, *expected_reasons))
        .orderBy("line_id")
        .select("reason", "raw_line")
    )
    assert collect_tuples(validated_df) == [
        (reason, line if reason else None) for line, reason in expected_reasons.items()
    ]


def test_strict_mode_raises_after_quarantining_bad_rows(spark, tmp_path):
    quarantine = Quarantine(str(tmp_path), strict=True)
    assert (
        quarantine.screen(
            check_inventories(make_landing(spark, make_inventory_line("u", None))),
            "good",
        ).count()
        == 1
    )
    with pytest.raises(BadInputError, match="1 bad rows in mixed"):
        quarantine.screen(
            check_inventories(make_landing(spark, make_inventory_line("u", None), "{")),
            "mixed",
        )
    assert_rows_equal(
        spark.read.parquet(quarantine.path("mixed")), [("mixed", 1, "malformed", "{")]
    )


def test_accepted_and_quarantined_counts_reconcile(spark, small_archive, tmp_path):
    quarantined_count = landing_quarantine(spark, small_archive, str(tmp_path)).count()
    counts = [
        json.loads(line)
        for line in read_output_text(*tmp_path.glob("line_counts_*")).splitlines()
    ]
    input_count = spark.read.parquet(
        f"{small_archive}/{{inventory,detail,page}}_lines.parquet"
    ).count()
    assert sum(count["lines"] for count in counts) == input_count
    assert (
        sum(count["lines"] for count in counts if count["verdict"] == "accepted")
        == input_count - quarantined_count
    )


def test_lines_are_ordered_by_file_name_then_position(spark, tmp_path):
    (tmp_path / "20240102.txt").write_text("a much longer and later file\nlast")
    (tmp_path / "20240101.txt").write_bytes(b"first\rstill first\n\n")
    lines_df = (
        read_lines(spark, str(tmp_path / "*.txt")).orderBy("line_id").select("raw_line")
    )
    assert collect_tuples(lines_df) == [
        ("first\rstill first",),
        ("",),
        ("a much longer and later file",),
        ("last",),
    ]


def test_restore_lines_preserves_order_and_content(spark, tmp_path):
    lines = [
        (0, "\ufeffmarked"),
        *((line_id, f"id{line_id}") for line_id in range(40, 1, -1)),
        (1, "padded\n"),
    ]
    restored_path = restore_lines(
        spark, write_archive(tmp_path, user_id_lines=lines), "user_id_lines"
    )
    actual_df = read_lines(spark, restored_path).orderBy("line_id").select("raw_line")
    assert [line.strip() for (line,) in collect_tuples(actual_df)] == [
        line.strip() for _, line in sorted(lines)
    ]


@pytest.mark.parametrize("users", [0, 1, 50])
def test_keyed_json_round_trips_as_lines_and_single_document(spark, tmp_path, users):
    appids_by_user = {
        f'user "{i}"': [i, 2**40] if i % 7 else None for i in range(users)
    }
    df = make_df(
        spark, appids_by_user.items(), "user_id string, appids array<bigint>"
    ).repartition(3, col("user_id"))
    write_keyed_json(df, "user_id", "appids", str(tmp_path / "lines"))
    write_json_document(df, "user_id", "appids", str(tmp_path / "document"))
    assert (
        dict(
            json.loads(line).popitem()
            for line in read_output_text(tmp_path / "lines").splitlines()
        )
        == appids_by_user
    )
    assert json.loads(read_output_text(tmp_path / "document")) == appids_by_user
