"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from punctua.catalog import recording_jobs
from punctua.definitions import list_sql_definitions, load_sql_definition
from tests.support.compare import assert_same_rows, query

JOBS = recording_jobs()
JOBS_WITH_DEFINITIONS = sorted(set(JOBS) & set(list_sql_definitions()))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(spark, recording, name):
    expected = query(recording, load_sql_definition(name))
    assert expected, "the recording should give the job something to find"
    assert_same_rows(JOBS[name](spark, recording), expected)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_no_rows_for_empty_tables(spark, empty_recording, name):
    assert JOBS[name](spark, empty_recording).collect() == []
