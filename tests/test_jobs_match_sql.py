"""Check that each job with reference SQL returns the same rows and uses scalable query plans."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skylift.registry import all_jobs, load_reference_sql, sql_files
from tests.support.compare import assert_same_rows, records, run_sql
from tests.support.plans import LARGE_DATA_SETTINGS, only_scalable_writes, settings

JOBS = {name: job for name, job in all_jobs().items() if name in sql_files()}

# Maps each data directory fixture to the Spark settings used to run the jobs on it.
SETTINGS_BY_FIXTURE = {
    "small_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_FIXTURE)
def finished_jobs(request, spark) -> tuple[str, dict[str, Future]]:
    """Run the selected jobs and return the data directory and a future with each job's rows.

    The jobs run concurrently because each uses only one core on inputs this small.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name: str) -> list[dict]:
        return records(JOBS[name](spark, data_dir))

    spark_settings = settings(spark, SETTINGS_BY_FIXTURE[request.param])
    with spark_settings, only_scalable_writes(spark), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(finished_jobs, name):
    data_dir, futures = finished_jobs
    assert_same_rows(
        futures[name].result(), run_sql(load_reference_sql(name), data_dir)
    )
