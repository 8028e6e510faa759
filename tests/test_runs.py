"""End-to-end tests for output files, restarts and the CLI, using a small synthetic crawl."""

import json
from dataclasses import astuple, replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from playshelf import cli
from playshelf.catalog.relational import TYPED_TABLE_DDL
from playshelf.jobs import JOBS
from playshelf.plans import catalog, full, queries, recommend
from playshelf.plans.crawl import CrawlInputs, crawl_report, run_crawl
from playshelf.run import Run
from playshelf.settings import Settings, Training
from playshelf.sources import filesystem
from playshelf.sources.quarantine import BadInputError
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    read_csv_rows,
    details,
    expected_rows,
    make_tag_page,
    read_output_text,
    collect_tuples,
    write_archive,
)

STAMP = "20240401-120000"
DIRECTORY = '{"1": {"owners": 5},\n "2": null, "3": {}, "4": {}}'
OUTPUT_COUNTS = [
    *[("inventories", 4), ("details", 4), ("pages", 2), ("recommendations", 2)],
    *[("app_table", 2), ("tag_matrix", 2), ("master_table", 2), ("stored_table", 2)],
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> CrawlInputs:
    folder = tmp_path_factory.mktemp("crawl")
    (folder / "ids.txt").write_text("a\nb\nprivate\nunanswered\n\na\n")
    (folder / "directory.json").write_text(DIRECTORY)
    libraries = {"a": {1: 60, 2: 0}, "b": {2: 5, 2**40: 30}}
    responses = {
        user: {
            "games": [
                {"appid": app, "playtime_forever": minutes}
                for app, minutes in library.items()
            ]
        }
        for user, library in libraries.items()
    } | {"private": {}}
    attempts = [
        ("details", 3, details(3, steam_appid=1, name="One, again")),
        ("details", 1, details(1, name="One", platforms={"mac": True})),
        ("details", 2, details(2, name="Two")),
        ("page", 1, make_tag_page("Co-op")),
        ("page", 4, make_tag_page("Racer")),
    ]
    archive = write_archive(
        folder,
        inventory_responses=[
            (
                response_id,
                user,
                timestamp_at(),
                200,
                json.dumps({"response": responses[user]}),
            )
            for response_id, user in enumerate(responses)
        ],
        fetch_attempts=[
            (n, kind, app, 1, "w", timestamp_at(), 200, payload)
            for n, (kind, app, payload) in enumerate(attempts)
        ],
    )
    return CrawlInputs(
        user_ids=str(folder / "ids.txt"),
        responses=f"{archive}/inventory_responses.parquet",
        directory=str(folder / "directory.json"),
        attempts=f"{archive}/fetch_attempts.parquet",
    )


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> Run:
    folder = str(tmp_path_factory.mktemp("output"))
    cli.main(["run", *astuple(inputs), "--output", folder])
    (progress_path,) = Path(folder).glob("progress_*")
    return Run(spark, folder, progress_path.name.removeprefix("progress_"))


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_outputs_share_run_timestamp(finished, inputs):
    names = {path.name for path in Path(finished.folder).iterdir()}
    assert {name for name in names if finished.stamp not in name} == {"stored_apps"}
    assert_rows_equal(full.count_outputs(finished), OUTPUT_COUNTS)
    expected_report = [
        ("inventories", 5, 4, 1, 1),
        ("details", 4, 4, 1, 0),
        ("pages", 4, 2, 0, 2),
    ]
    assert_rows_equal(crawl_report(finished, inputs), expected_report)
    assert_rows_equal(
        finished.spark.read.parquet(finished.path("directory")), [(1, DIRECTORY)]
    )


def test_master_table_keeps_record_from_later_requested_id(finished):
    rows = read_csv_rows(Path(finished.path("master_table")))
    actual = sorted(
        [row[name] for name in ("steam_appid", "name", "mac", "co_op", "racer")]
        for row in rows
    )
    assert actual == [["1", "One, again", "1", "1", ""], ["2", "Two", "0", "", ""]]


def test_written_recommendations_match_returned_rows(finished):
    rows = sorted(collect_tuples(full.read_named_recommendations(finished)))
    assert {(app, name) for _, _, app, _, name in rows} == {
        (1, "One, again"),
        (2, "Two"),
        (2**40, None),
    }
    output_lines = sorted(
        read_output_text(
            Path(finished.folder, f"recommendations_{finished.stamp}.json")
        ).splitlines()
    )
    assert [*map(json.loads, output_lines)] == [
        {user: [row[2] for row in rows if row[0] == user]} for user in "ab"
    ]


def test_resume_after_crash_does_not_repeat_completed_load(
    spark, inputs, tmp_path, monkeypatch
):
    original_create_marker = filesystem.create_marker

    def fail_before_marker_write(session, path: str) -> bool:
        if path.endswith(("/stored_table", "/inventories")):
            raise OSError("made to fail")
        return original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(filesystem, "create_marker", fail_before_marker_write)
        full.run_pipeline(spark, inputs, str(tmp_path), stamp=STAMP)
    failed_run = Run(spark, str(tmp_path), STAMP)
    assert catalog.stored_table(
        failed_run
    ).read().count() == 2 and not failed_run.finished("stored_table")

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(
        full.count_outputs(
            full.run_pipeline(spark, inputs, str(tmp_path), stamp=STAMP)
        ),
        OUTPUT_COUNTS,
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_partial_output_is_not_marked_finished(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise OSError("made to fail")

    run = Run.open(spark, str(tmp_path))
    with pytest.raises(OSError, match="made to fail"):
        run.output("scores", write_then_fail)
    assert not run.finished("scores") and not Path(run.path("scores")).exists()
    assert (
        spark.read.parquet(run.output("scores", spark.range(4).write.parquet)).count()
        == 4
    )


def test_resumed_run_on_sample_archive_produces_complete_outputs(spark, small_archive):
    counts = dict(collect_tuples(queries.full_run_resume(spark, small_archive)))
    landing_counts = {
        stage: line_count
        for stage, _, line_count, _, _ in expected_rows(small_archive, "crawl_run")
    }
    assert landing_counts.items() <= counts.items()
    assert counts["app_table"] == counts["master_table"] == counts["stored_table"] > 0
    players = {
        user
        for user, _, minutes in expected_rows(small_archive, "land_inventories")
        if minutes
    }
    assert counts["recommendations"] == len(players)


def test_runs_in_same_folder_have_unique_timestamps(spark, tmp_path):
    assert len({Run.open(spark, str(tmp_path)).stamp for _ in range(3)}) == 3


def test_invalid_arguments_are_rejected_before_writing_output(
    spark, inputs, finished, tmp_path
):
    missing_path = str(tmp_path / "missing")
    output_path = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError):
        run_crawl(spark, replace(inputs, user_ids=missing_path), output_path)
    with pytest.raises(FileNotFoundError):
        catalog.run_catalog(
            spark, finished.path("details"), f"{missing_path}*", output_path
        )
    with pytest.raises(FileNotFoundError):
        recommend.run_recommendations(spark, missing_path, output_path)
    with pytest.raises(ValueError, match="format"):
        recommend.run_recommendations(
            spark, finished.path("inventories"), output_path, output_format="xml"
        )
    with pytest.raises(ValueError, match="format"):
        full.run_pipeline(spark, inputs, output_path, output_format="html")
    with pytest.raises(FileNotFoundError, match=STAMP):
        cli.main(["run", *astuple(inputs), "--output", output_path, "--resume", STAMP])
    assert not Path(output_path).exists()


def test_strict_catalog_run_fails_on_invalid_line(spark, finished, tmp_path):
    landing_paths = finished.path("details"), finished.path("pages")
    with pytest.raises(BadInputError):
        catalog.run_catalog(spark, *landing_paths, str(tmp_path), Settings(strict=True))
    assert not list(tmp_path.glob("*.csv"))


def test_catalog_runs_append_to_registered_table(spark, finished, tmp_path):
    landing_paths = (finished.path("details"), finished.path("pages"))
    settings = Settings(stored_table_name="loaded_apps")
    for run_count in (1, 2):
        catalog.run_catalog(spark, *landing_paths, str(tmp_path), settings)
        assert_rows_equal(
            spark.sql("SELECT name FROM loaded_apps"),
            run_count * [("One, again",), ("Two",)],
        )


def test_jdbc_write_is_issued_once_per_run(spark, finished, tmp_path, monkeypatch):
    calls = []
    jdbc_options = {"url": "jdbc:made-up://db.example.com/games", "dbtable": "apps"}
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _, **options: calls.append(options)
    )
    landing_paths = finished.path("details"), finished.path("pages")
    for _ in range(2):
        catalog.run_catalog(
            spark, *landing_paths, str(tmp_path), Settings(jdbc=jdbc_options), STAMP
        )
    assert calls == [
        {
            "format": "jdbc",
            "mode": "append",
            "createTableColumnTypes": TYPED_TABLE_DDL,
            **jdbc_options,
        }
    ]


def test_recommend_command_applies_config_file(spark, finished, tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "exclude_owned = true\nsingle_document = true\n[training]\nfactors = 2\niterations = 1\n"
        '[output_names]\nrecommendations = "picks-[timestamp].[format]"\n'
    )
    cli.main(
        [
            "recommend",
            finished.path("inventories"),
            "-o",
            str(tmp_path),
            "-c",
            str(config_path),
            "--publish",
        ]
    )
    expected = {"a": [2**40], "b": [1]}
    assert json.loads(read_output_text(*tmp_path.glob("picks-*.json"))) == expected
    assert_rows_equal(
        recommend.get_serving_table(spark, str(tmp_path)).read(), expected.items()
    )


def test_job_command_writes_result(spark, small_archive, tmp_path):
    cli.main(["job", "user_id_list", small_archive, "--result", str(tmp_path / "ids")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ids")),
        expected_rows(small_archive, "user_id_list"),
    )


def test_example_config_matches_defaults():
    assert (
        Settings.from_toml(str(Path(__file__).parents[1] / "conf" / "playshelf.toml"))
        == Settings()
    )


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    "build",
    [
        lambda: Settings(list_length=0),
        lambda: Settings(url_templates={"details": "d/[app_id]", "page": "no id"}),
        lambda: Settings(output_names={"unknown": "x_[timestamp]"}),
        lambda: Settings(output_names={"pages": "pages.jsonl"}),
        lambda: Settings(output_names={"pages": "details_[timestamp].jsonl"}),
        lambda: Training(regularisation=0),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
