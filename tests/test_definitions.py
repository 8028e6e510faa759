"""Compare jobs that have exact results with their reference SQL, on a sample archive and a skewed copy."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playshelf.catalog import queries as catalog
from playshelf.plans import queries as plans
from playshelf.recommend import queries as recommend
from playshelf.sources.archive import SCHEMAS
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    read_csv_rows,
    collect_records,
    submit_parametrized_jobs,
)

# Columns to skew: a third of the table's rows are set to the same value to create a hot key.
HOT_COLUMNS = {
    "user_id_lines": ["raw_line"],
    "inventory_responses": ["user_id"],
    "inventory_lines": ["raw_line"],
    "detail_lines": ["raw_line"],
    "page_lines": ["raw_line"],
    "stored_apps": ["steam_appid"],
    "playtime_readings": ["user_id", "appid"],
}


@pytest.fixture(scope="module")
def skewed_archive(small_archive, tmp_path_factory) -> str:
    """Write a copy of the small archive with random row order and hot keys."""
    folder = tmp_path_factory.mktemp("skewed")
    rng = random.Random(1)
    for table_name in SCHEMAS:
        source_table = pq.read_table(Path(small_archive, f"{table_name}.parquet"))
        rows = rng.sample(source_table.to_pylist(), len(source_table))
        for column in HOT_COLUMNS.get(table_name, []):
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = rows[0][column]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Convert rows to tuples, parsing `stats_json` so comparisons ignore JSON whitespace and escaping."""
    return [
        tuple(
            json.loads(value) if column == "stats_json" and value else value
            for column, value in record.items()
        )
        for record in collect_records(table)
    ]


def assert_matches_reference(actual: pa.Table, job, archive: str) -> None:
    expected = run_reference_sql(archive, job.__name__)
    assert actual.column_names == expected.column_names
    assert_rows_equal(normalize_rows(actual), normalize_rows(expected))


@pytest.fixture(scope="module")
def sample_results(request, spark, archive):
    yield from submit_parametrized_jobs(
        request, "job", lambda job: job(spark, archive).toArrow()
    )


@pytest.fixture(scope="module")
def skewed_results(request, spark, skewed_archive):
    yield from submit_parametrized_jobs(
        request, "job", lambda job: job(spark, skewed_archive).toArrow()
    )


@pytest.mark.parametrize(
    ("job", "leading"), [(plans.tag_matrix, 1), (plans.master_table, 11)]
)
def test_wide_csv_exports_match_returned_tags(
    spark, small_archive, tmp_path, job, leading
):
    tags_by_app = {
        str(row["steam_appid"]): row["tags"]
        for row in collect_records(job(spark, small_archive, str(tmp_path)))
    }
    tag_cells = {
        row["steam_appid"]: list(row.items())[leading:]
        for row in read_csv_rows(*tmp_path.glob("*.csv"))
    }
    assert {cell for row in tag_cells.values() for _, cell in row} == {"1", ""}
    assert {
        app_id: [column.removeprefix("tag-") for column, cell in row if cell]
        for app_id, row in tag_cells.items()
    } == tags_by_app
