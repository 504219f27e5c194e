"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from reelkin.cli import discover_jobs
from tests.support import assert_same_rows, run_reference_query, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since running them serially leaves most cores idle."""
    tests = (item for item in request.session.items if "results" in item.fixturenames)
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(data_dir, results, name):
    assert_same_rows(
        results[name].result(),
        run_reference_query(data_dir, get_reference_sql(JOBS[name])),
    )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"als_tune": 6, "approx_distinct_counts": 1}
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
