"""Test ingestion of raw crawl responses, using synthetic data with common kinds of malformed input."""

import json
import random
from datetime import timedelta

from playshelf.crawl import landing as land
from playshelf.crawl.attempts import audit_rate_limit
from playshelf.crawl.directory import (
    get_latest_entries,
    read_directory_chunks,
    filter_valid_entries,
)
from playshelf.crawl.ids import count_id_occurrences, read_user_ids
from playshelf.crawl.worklists import find_missing_fetches, find_users_to_recrawl
from playshelf.sources.quarantine import Quarantine
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    details,
    make_df,
    make_inventory_line,
    make_landing,
    table,
    read_output_text,
)


def attempts(spark, kind: str, *entries: tuple):
    """Build a fetch log from (app_id, attempt, payload) tuples, numbered in order, with every row duplicated."""
    rows = [
        (n, kind, app_id, attempt, "w", timestamp_at(), 500, payload)
        for n, (app_id, attempt, payload) in enumerate(entries)
    ]
    return table(spark, "fetch_attempts", 2 * rows)


def apps(spark, *ids: int):
    return make_df(spark, zip(ids), "app_id bigint")


def test_user_ids_are_read_as_trimmed_strings(spark, tmp_path):
    (tmp_path / "ids.txt").write_bytes(
        "007\r\n\t007 \f\n\n \v\n7\nMoss\nmoss\n\u00a07".encode()
    )
    id_counts_df = count_id_occurrences(read_user_ids(spark, str(tmp_path / "ids.txt")))
    assert_rows_equal(
        id_counts_df, [("007", 2), ("7", 1), ("Moss", 1), ("moss", 1), ("\u00a07", 1)]
    )


def test_writes_latest_valid_response_per_id_line(spark, tmp_path):
    games = [{"appid": 1, "playtime_forever": 5.0, "name": "Two\nlines"}, None]
    raw_responses = [
        ("a\n", json.dumps({"response": {"games": []}})),
        (" a", json.dumps({"response": {"games": games}}, indent=2)),
        ("a", '{"response": {"games": ['),
        ("private", '{"response": {"games": "hidden"}}'),
        ("lost", '{"response": []}'),
        ("lost", None),
        ("unlisted", '{"response": {}}'),
        ("\n", '{"response": {}}'),
    ]
    rows = [
        (response_id, user_id, timestamp_at(), 500, body)
        for response_id, (user_id, body) in enumerate(raw_responses)
    ]
    responses_df = table(spark, "inventory_responses", rows)
    ids_df = make_df(spark, zip(["a", "a", "private", "lost"]), "user_id string")
    quarantine = Quarantine(str(tmp_path))
    land.write_inventories(ids_df, responses_df, str(tmp_path / "landed"), quarantine)

    lines = sorted(
        json.dumps(json.loads(line))
        for line in read_output_text(tmp_path / "landed").splitlines()
    )
    assert lines == [
        json.dumps(line) for line in ({"a": games}, {"a": games}, {"private": None})
    ]
    assert_rows_equal(
        spark.read.parquet(quarantine.path("user_ids")).select("user_id"), [("lost",)]
    )
    quarantined_df = spark.read.parquet(quarantine.path("responses")).select(
        "response_id", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [(2, "malformed"), (4, "no_response"), (5, "no_answer"), (7, "blank_id")],
    )


def test_directory_preserves_json_numeric_literals(spark, tmp_path):
    values = ['{"a":1e999,"b":[0.12345678901234567890123]}', "1.50", '"#1.50"']
    body = (
        "{"
        + ",".join(f'"{app_id}":{value}' for app_id, value in enumerate(values))
        + "}"
    )
    entries_df = get_latest_entries(
        filter_valid_entries(
            table(spark, "app_directory", [(1, body)]), Quarantine(str(tmp_path))
        )
    )
    assert_rows_equal(entries_df.select("app_id", "stats_json"), enumerate(values))


def test_directory_keeps_latest_entry_per_app(spark, tmp_path):
    documents = [
        '{"1": {"owners": 1}, "2": {"owners": "many"}, "x": {}, "4": "text"}',
        '{"01": {"owners": 2},\n "1": {"owners": 3}, "3": null, "5": {"owners": 1}, "5": {"owners": 5.0}}',
        '{"2": {"owners": 9}, "6": ',
        "{}",
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"piece{i}.json").write_text(document)
    quarantine = Quarantine(str(tmp_path / "quarantine"))
    entries_df = get_latest_entries(
        filter_valid_entries(
            read_directory_chunks(spark, str(tmp_path / "*.json")), quarantine
        )
    )
    expected = [
        (1, 2, 3, '{"owners":3}'),
        (2, 1, None, '{"owners":"many"}'),
        (3, 2, None, None),
        (4, 1, None, '"text"'),
        (5, 2, None, '{"owners":5.0}'),
    ]
    assert_rows_equal(
        entries_df.selectExpr(
            "app_id", "piece_id", "owners", "replace(stats_json, ' ')"
        ),
        expected,
    )
    quarantined_df = spark.read.parquet(quarantine.path("directory")).select(
        "piece_id", "reason", "key"
    )
    assert_rows_equal(quarantined_df, [(1, "bad_key", "x"), (3, "unreadable", None)])


def test_details_resolve_to_first_valid_json_response_or_null(spark):
    attempts_df = attempts(
        spark,
        "details",
        *[(1, 3, "[3]"), (1, 1, '{"cut'), (1, 2, "[\n2]"), (1, 2, "[22]")],
        *[(2, 1, "null"), (2, 2, "{}"), (3, 5, ""), (3, 6, "{}"), (9, 1, "{}")],
    )
    expected = [(1, 2, "[\n2]"), (2, 1, "null"), (3, None, "null"), (4, None, "null")]
    assert_rows_equal(
        land.resolve_details(apps(spark, 1, 1, 2, 3, 4), attempts_df), expected
    )


def test_pages_use_first_non_null_response_and_skip_failed_fetches(spark, tmp_path):
    html = '<p title="é">\r\n\\😀</p>'
    attempts_df = attempts(
        spark,
        "page",
        (1, 1, None),
        (1, 2, html),
        (2, 1, ""),
        (2, 2, "later"),
        (3, 1, None),
    )
    land.write_pages(
        land.resolve_pages(apps(spark, 1, 2, 3), attempts_df), str(tmp_path / "pages")
    )
    assert [
        json.loads(line)
        for line in sorted(read_output_text(tmp_path / "pages").splitlines())
    ] == [{"1": html}, {"2": ""}]


def test_missing_fetches_exclude_completed_requests(spark):
    details_df = make_landing(
        spark,
        details(1, steam_appid=3),
        '{"02": {"success": true}}',
        '{"3": null}',
        "null",
    )
    pages_df = make_landing(spark, '{"1": "error"}', '{"2": {}}', '{"3": ""}')
    missing_df = find_missing_fetches(
        apps(spark, 1, 2, 3),
        details_df,
        pages_df,
        {"details": "d/[app_id]", "page": "p/[app_id]"},
    )
    assert_rows_equal(missing_df, [("details", 3, "d/3"), ("page", 2, "p/2")])


def test_user_is_stale_after_four_full_weeks(spark):
    lines = [
        (0, timestamp_at(), make_inventory_line("just fresh", None)),
        (1, timestamp_at(microseconds=-1), make_inventory_line("stale", [])),
        (2, timestamp_at(days=28), '{"broken": 1}'),
    ]
    ids_df = make_df(
        spark, zip(["just fresh", "stale", "stale", "broken"]), "user_id string"
    )
    recrawl_df = find_users_to_recrawl(ids_df, table(spark, "inventory_lines", lines))
    assert_rows_equal(
        recrawl_df,
        [("stale", "stale", timestamp_at(microseconds=-1)), ("broken", "never", None)],
    )


def test_rate_limit_audit_matches_sliding_window_counts(spark):
    rng = random.Random(3)
    window = timedelta(seconds=10)
    timestamps = [timestamp_at(seconds=rng.randrange(-60, 60)) for _ in range(300)]
    rows = [
        (i, "details", 1, 1 + i % 2, "w", ts, None, None)
        for i, ts in enumerate(timestamps)
    ]
    attempts_df = table(
        spark,
        "fetch_attempts",
        [*rows, *rows[:50], (-1, "page", 1, 1, "w", timestamp_at(), None, None)],
    )
    request_counts = [
        sum(window_end - window < ts <= window_end for ts in timestamps)
        for window_end in timestamps
    ]
    peak_at = min(
        ts
        for ts, count in zip(timestamps, request_counts)
        if count == max(request_counts)
    )
    expected = (
        "w",
        300,
        150,
        max(request_counts),
        peak_at,
        sum(count > 25 for count in request_counts),
    )
    assert_rows_equal(audit_rate_limit(attempts_df, 25, window), [expected])
