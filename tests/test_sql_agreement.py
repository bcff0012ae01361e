"""Test that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tests.support import assert_same_rows, run_reference_query, run_cases_concurrently
from yardcast.plans import sql
from yardcast.plans.catalog import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, skewed_dir):
    data_dirs = {"ordinary": sample_dir, "awkward": awkward_dir, "skewed": skewed_dir}

    def run_case(name, data):
        return JOBS[name](spark, data_dirs[data]).toArrow(), run_reference_query(
            name, data_dirs[data]
        )

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("data", ["ordinary", "awkward", "skewed"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name, data):
    actual, expected = results(name=name, data=data)
    assert_same_rows(actual, expected)
