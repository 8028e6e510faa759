"""Streams that get their rows shuffled and in parts, with a crash and restarts, end as the SQL says."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playshelf.recommend.model import FactorModel
from playshelf.settings import Training
from playshelf.sources import filesystem
from playshelf.sources.archive import stream_parquet
from playshelf.streaming import queries
from playshelf.streaming.fetches import FetchHealth
from playshelf.streaming.recommendations import LiveRecommendations
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    expected_rows,
    make_df,
    collect_tuples,
    write_table,
)

STREAMED_TABLES = {
    queries.stream_user_libraries: ["inventory_lines"],
    queries.stream_app_table: ["detail_lines"],
    queries.stream_master_table: ["detail_lines", "page_lines"],
    queries.stream_fetch_outcomes: ["fetch_attempts"],
    queries.stream_fetch_health: ["fetch_attempts"],
    queries.stream_daily_players: ["playtime_readings"],
    queries.stream_tag_playtime: ["playtime_readings"],
    queries.stream_recommendations: ["inventory_responses"],
}

# The tables from which a job takes its tags or its model, on its first start only.
STATIC_TABLES = {
    queries.stream_tag_playtime: "page_lines",
    queries.stream_recommendations: "inventory_lines",
}


def deliver_half(source: str, archive: Path, name: str, half: int) -> None:
    rows = pq.read_table(f"{source}/{name}.parquet")
    shuffled = random.Random(1).sample(range(len(rows)), len(rows))
    (archive / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(shuffled[half::2]),
        archive / f"{name}.parquet" / f"half{half}.parquet",
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_crash_in_the_middle_of_a_batch_loses_and_repeats_nothing(
    spark, small_archive, tmp_path, monkeypatch, job
):
    archive = tmp_path / "archive"
    output = str(tmp_path / "output")
    publish = filesystem.publish

    def crash_after_the_first_table_write(session, path: str, write) -> None:
        publish(session, path, write)
        if "/quarantine/" not in path:
            raise OSError("made to fail")

    def deliver(half: int) -> None:
        for name in STREAMED_TABLES[job]:
            deliver_half(small_archive, archive, name, half)

    deliver(0)
    if fixed := STATIC_TABLES.get(job):
        (archive / f"{fixed}.parquet").write_bytes(
            Path(small_archive, f"{fixed}.parquet").read_bytes()
        )
    job(spark, str(archive), output)
    if fixed:
        write_table(archive / f"{fixed}.parquet", fixed, [])
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(filesystem, "publish", crash_after_the_first_table_write)
        job(spark, str(archive), output)
    if job is queries.stream_recommendations:
        wanted = collect_tuples(
            job(spark, small_archive, model=f"{output}/fresh_lists/model")
        )
    else:
        wanted = expected_rows(small_archive, job.__name__)
    assert_rows_equal(job(spark, str(archive), output), wanted)


def test_a_late_older_response_does_not_bring_a_list_back(spark, tmp_path):
    def response(response_id: int, user_id: str, appid: int) -> tuple:
        body = {"response": {"games": [{"appid": appid, "playtime_forever": 101}]}}
        return response_id, user_id, timestamp_at(), 200, json.dumps(body)

    apps = make_df(
        spark,
        [(1, 1, [1.0, 0.0]), (2, 1, [0.0, 1.0])],
        "appid bigint, ratings bigint, factors array<double>",
    )
    model = FactorModel(apps.limit(0), apps, Training(factors=2))
    batches = [
        [
            response(1, "changes", 1),
            response(2, "leaves", 1),
            response(6, "gone", 9),
            response(8, "stays", 1),
        ],
        [
            response(3, "changes\n", 2),
            response(4, "leaves", 9),
            response(5, "gone", 1),
            response(7, "stays", 2),
        ],
    ]
    for number, rows in enumerate(batches):
        write_table(
            tmp_path / "responses" / f"{number}.parquet", "inventory_responses", rows
        )
        stream = stream_parquet(
            spark, str(tmp_path / "responses"), "inventory_responses"
        )
        lists = LiveRecommendations(
            spark, str(tmp_path / "lists"), model, k=1
        ).catch_up(stream)
    assert_rows_equal(lists, [("changes", 1, 2, 100.0, 3), ("stays", 1, 1, 100.0, 8)])


def test_a_monitor_with_a_lateness_limit_ignores_older_rows(spark, tmp_path):
    for number, day in enumerate([5, 0]):
        attempt = (number, "page", 1, 1, "w", timestamp_at(days=day), 200, "")
        write_table(tmp_path / "log" / f"{number}.parquet", "fetch_attempts", [attempt])
        stream = stream_parquet(spark, str(tmp_path / "log"), "fetch_attempts")
        windows = FetchHealth(spark, str(tmp_path / "health"), "2 days").catch_up(
            stream
        )
    assert_rows_equal(
        windows.select("window_start", "calls"),
        [(timestamp_at(days=5, minutes=-back), 1) for back in range(5)],
    )
