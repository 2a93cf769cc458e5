"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from metricframe.cli import jobs
from tests.compare import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_reference_sql(job)}


def assert_job_matches_sql(spark, name, input_dir):
    result = JOBS_WITH_SQL[name](spark, input_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, input_dir, get_reference_sql(JOBS_WITH_SQL[name]))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_dirty_data(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)
