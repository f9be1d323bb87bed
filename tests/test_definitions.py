"""Check that every job with a SQL definition returns the same rows as that definition run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    session_settings,
    run_duckdb_query,
    collect_tuples,
)
from trunkline.definitions import load_definition, definition_files
from trunkline.jobs import find_jobs

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in definition_files()]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in (*JOBS_WITH_SQL, "online_migration_run")
]


def run_jobs_concurrently(request, spark, folder):
    """Run the jobs for all selected tests that use the calling fixture and return their futures by job name.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in dependent_tests)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, data_dir):
    return run_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def skewed_runs(request, spark, skewed_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        return run_jobs_concurrently(request, spark, skewed_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_jobs_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(sample_runs, data_dir, name):
    expected = run_duckdb_query(load_definition(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(sample_runs[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition_with_hot_keys_and_nulls(
    skewed_runs, skewed_dir, name
):
    assert_same_rows(
        skewed_runs[name].result(), run_duckdb_query(load_definition(name), skewed_dir)
    )


@pytest.mark.parametrize(
    "name", ["ingest_structured_tables", "source_column_profile", "bi_extracts"]
)
def test_fixed_row_report_matches_sql_definition_on_empty_tables(
    spark, empty_dir, name
):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_duckdb_query(load_definition(name), empty_dir)
    )


def test_migration_verifies_all_five_tables_when_empty(spark, empty_dir):
    assert (
        collect_tuples(
            JOBS["online_migration_run"](spark, empty_dir), "target_rows", "verified"
        )
        == [(0, True)] * 5
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_definition_returns_no_rows_on_empty_tables(empty_runs, name):
    assert empty_runs[name].result().num_rows == 0
