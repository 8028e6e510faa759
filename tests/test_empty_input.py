"""Test that every job succeeds on empty input."""

import pytest

from playshelf.jobs import JOBS
from tests.support import submit_parametrized_jobs, collect_tuples, write_archive

# Jobs that report output counts, mapped to the expected number of report rows.
REPORT_ROW_COUNTS = {"crawl_run": 3, "full_run_resume": 8}


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, empty_archive):
    yield from submit_parametrized_jobs(
        request, "name", lambda name: JOBS[name](spark, empty_archive).collect()
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in (*REPORT_ROW_COUNTS,)]
)
def test_job_returns_no_rows(results, name):
    assert results[name].result() == []


@pytest.mark.parametrize("name", REPORT_ROW_COUNTS)
def test_report_counts_are_zero(spark, empty_archive, name):
    assert [
        set(row[1:]) for row in collect_tuples(JOBS[name](spark, empty_archive))
    ] == REPORT_ROW_COUNTS[name] * [{0}]
