"""Tests that each job exactly matches its reference SQL, if it has any, and that all jobs handle empty input.

On small tables a job spends most of its time waiting on its own stages, so the selected jobs for each archive run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from signalloom.jobs import JOBS
from signalloom.plain_sql import get_sql_path
from signalloom.sources.archive import SCHEMAS
from tests.building import LARGE_SCALE_CONF, write_archive
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
MAX_CONCURRENT_JOBS = 6


def submit_jobs(
    request, archive_dir: str, conf_overrides: Mapping[str, str]
) -> Iterator[dict[str, Future]]:
    """Submit the jobs for the tests that use the calling fixture in a separate session, and yield futures by job name."""
    spark = request.getfixturevalue("spark").newSession()
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, archive_dir).drop("creation_ns").toArrow()

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, sample_dir):
    yield from submit_jobs(
        request, sample_dir, {"spark.sql.codegen.wholeStage": "true"}
    )


@pytest.fixture(scope="module")
def odd_results(request, odd_dir):
    yield from submit_jobs(
        request,
        odd_dir,
        {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    yield from submit_jobs(
        request,
        write_archive(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())),
        {},
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_archive(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_split_keys_and_no_broadcast(
    odd_results, odd_dir, name
):
    result = odd_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, JOBS[name], odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_on_empty_archive(empty_results, name):
    assert empty_results[name].result().num_rows == 0
