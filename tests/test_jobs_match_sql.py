"""Check that each built-in job with reference SQL exactly matches the result of that SQL in DuckDB."""

import pytest

from stepgate.jobs import get_reference_sql, get_builtin_jobs
from tests.support import assert_matches_sql, run_concurrently

JOBS = {name: job for name, job in get_builtin_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_concurrently(spark, JOBS, tables)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, tables, name):
    assert_matches_sql(results[name].result(), get_reference_sql(JOBS[name]), tables)
