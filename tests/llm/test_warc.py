"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest

from playshelf.llm.warc import (
    fetch_records,
    normalise_archives,
    read_index,
    write_archives,
)
from playshelf.llm.warc_records import format_record
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_records

FAKE_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def round_trip(spark, folder, rows, **options) -> list[dict]:
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string").repartition(3)
    )
    write_archives(
        pages_df, f"{folder}/raw files", datetime(2024, 4, 1, tzinfo=UTC), **options
    )
    report = collect_records(
        normalise_archives(spark, f"{folder}/raw files", f"{folder}/seekable")
    )
    assert sum(file_stats["records"] for file_stats in report) == len(rows)
    records_df = fetch_records(read_index(spark, f"{folder}/seekable"), split_bytes=500)
    return [
        dict(row["fields"], payload=row["payload"])
        for row in collect_records(records_df)
    ]


def test_round_trip_preserves_payloads(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS[1:], FAKE_WARC_HEADER, prose(1, 300_000)]
    records = round_trip(
        spark,
        tmp_path,
        [(n, "http://a.example/é \r\nX: 1", text) for n, text in enumerate(texts)],
    )
    assert {
        int(row["warc-page-id"]): row["payload"].decode() for row in records
    } == dict(enumerate(texts))
    assert {row["warc-target-uri"] for row in records} == {
        "http://a.example/%C3%A9%20%0D%0AX:%201"
    }
    assert {row["warc-date"] for row in records} == {"2024-04-01T00:00:00Z"}


@pytest.mark.parametrize(
    ("least", "empty_page"), [(0, ("revisit", "5")), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, least, empty_page
):
    rows = [
        (1, None, "same"),
        (3, "u", "same"),
        (3, "u", "same"),
        (None, "u", "same"),
        (4, "u", None),
        (5, "u", ""),
    ]
    records = round_trip(spark, tmp_path, rows, min_revisit_bytes=least)
    page_id_by_record_id = {
        row["warc-record-id"]: row.get("warc-page-id") for row in records
    }
    actual = [
        (
            row.get("warc-page-id"),
            row["warc-type"],
            page_id_by_record_id.get(row.get("warc-refers-to")),
        )
        for row in records
    ]
    responses = [(page_id, "response", None) for page_id in "335"]
    assert_rows_equal(
        actual,
        [("1", "revisit", "3"), (None, "revisit", "3"), ("4", *empty_page), *responses],
    )


def test_external_archive_becomes_seekable_with_records_unchanged(spark, tmp_path):
    original_records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: folded\r\n\tline\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
        format_record(
            {"WARC-Type": "resource"},
            gzip.compress(b"inner") + FAKE_WARC_HEADER.encode(),
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(original_records)))
    normalise_archives(spark, f"{tmp_path}/*.gz", f"{tmp_path}/out")
    index_df, (warc_path,) = read_index(spark, f"{tmp_path}/out"), tmp_path.glob(
        "out/*.warc.gz"
    )
    members = [
        warc_path.read_bytes()[row["offset"] :][: row["length"]]
        for row in collect_records(index_df.orderBy("offset"))
    ]
    assert (
        list(map(gzip.decompress, members)) == original_records
        and b"".join(members) == warc_path.read_bytes()
    )
    (warcinfo,) = collect_records(
        fetch_records(index_df.filter("record_type = 'warcinfo'"))
    )
    assert dict(warcinfo["fields"])["x-note"] == "folded line"
    with pytest.raises(FileExistsError):
        normalise_archives(spark, f"{tmp_path}/*.gz", f"{tmp_path}/out")


def test_corruption_is_reported_and_earlier_records_are_kept(spark, tmp_path):
    valid_record = format_record({}, b"fine")
    large_record = format_record({}, random.Random(0).randbytes(100_000))
    files = {
        "whole": gzip.compress(valid_record) + gzip.compress(valid_record),
        "truncated": gzip.compress(valid_record + large_record)[:50_000],
        "garbage": gzip.compress(valid_record * 3 + b"<html>"),
        "plain": valid_record,
    }
    for name, content in files.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    report = collect_records(
        normalise_archives(spark, f"{tmp_path}/*.gz", f"{tmp_path}/out")
    )
    actual = [
        (row["file"].split("-")[0], row["records"], row["damage"] is not None)
        for row in report
    ]
    assert_rows_equal(
        actual,
        [
            ("whole", 2, False),
            ("truncated", 1, True),
            ("garbage", 3, True),
            ("plain", 0, True),
        ],
    )
    assert fetch_records(read_index(spark, f"{tmp_path}/out")).count() == 6


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
