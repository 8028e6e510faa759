"""Shared test helpers. All users, apps and pages built by the tests are synthetic."""

import csv
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.definitions import build_standalone_query
from playshelf.sources.archive import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 1 January 2024."""
    return START + timedelta(**offset)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the archive table `table_name`."""
    return make_df(spark, rows, SCHEMAS[table_name])


def write_table(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)


def write_archive(folder: Path, **tables) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / "archive" / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(folder / "archive")


def read_output_text(folder: Path) -> str:
    """Concatenate the Spark part files in `folder` in filename order."""
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(folder.glob("part-*"))
    )


def read_csv_rows(folder: Path) -> list[dict]:
    """Read a CSV export without Spark, as a downstream consumer would."""
    rows = []
    for path in folder.glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if previous is not None:
            spark.conf.set(key, previous)


def submit_parametrized_jobs(
    request, param_name: str, run_job: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `run_job` for each value of `param_name` in the selected tests using the calling module-scoped fixture.

    A job on small data uses little more than one core, so several run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    values = [
        test.callspec.params[param_name]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {value: pool.submit(run_job, value) for value in values}
        pool.shutdown(cancel_futures=True)


def without_broadcasts(spark: SparkSession):
    """Disable automatic broadcast joins so query plans match those for large inputs."""
    return spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]


def evaluate_column_function(spark: SparkSession, column_fn, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, enumerate(texts), "number int, text string")
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("number", column_fn(col("text")).alias("value")))
        )
    ]


def make_landing(spark: SparkSession, *lines: str) -> DataFrame:
    """Create a landing DataFrame with lines numbered from 0 and ingested one day apart."""
    return table(
        spark,
        "inventory_lines",
        [(i, timestamp_at(days=i), line) for i, line in enumerate(lines)],
    )


def make_inventory_line(user_id: str, games) -> str:
    """Build an inventory JSON line from (appid, minutes) pairs, or from None for a private profile."""
    entries = (
        None
        if games is None
        else [
            {"appid": app_id, "playtime_forever": minutes} for app_id, minutes in games
        ]
    )
    return json.dumps({user_id: entries})


def details(requested_id: int, **data) -> str:
    return json.dumps(
        {requested_id: {"success": True, "data": {"steam_appid": requested_id, **data}}}
    )


def make_tag_page(*tags: str) -> str:
    return (
        '<div class="p-r-30">'
        + "".join(f'<a href="/tag/x">{tag}</a>' for tag in tags)
        + "</div>"
    )


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(data)]


def assert_rows_equal(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else left == right
            )
            assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def group_ranked_records(df: DataFrame, *keys: str) -> dict:
    """Group records by key in rank order, asserting that each group's ranks are consecutive from 1."""
    groups = defaultdict(list)
    for record in sorted(collect_records(df), key=lambda record: record["rank"]):
        group = groups[
            record[keys[0]] if len(keys) == 1 else tuple(record[key] for key in keys)
        ]
        group.append(record)
        assert record["rank"] == len(group)
    return dict(groups)


def group_pairs(pairs) -> dict:
    """Group (key, value, ...) tuples into a set of values per key."""
    groups = defaultdict(set)
    for key, value, *_ in pairs:
        groups[key].add(value)
    return groups


def run_reference_sql(archive: str, query_name: str) -> pa.Table:
    """Run the named reference query against the archive in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{archive}/{table_name}.parquet'"
            )
        return connection.sql(build_standalone_query(query_name)).to_arrow_table()


def expected_rows(archive: str, query_name: str) -> list[tuple]:
    return collect_tuples(run_reference_sql(archive, query_name))
