"""Tests that every job with a reference SQL query exactly matches DuckDB's result for that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from varve.queries import (
    corrections,
    gold,
    loads,
    merges,
    quality,
    reports,
    silver,
    sql_access,
    streams,
    versions,
)

# The reference SQL for job ``name`` is the ``NAME_SQL`` constant in the same module.
SQL_BY_JOB = {
    job: getattr(module, f"{name.upper()}_SQL", None)
    for module in (
        corrections,
        loads,
        streams,
        merges,
        versions,
        sql_access,
        quality,
        reports,
        gold,
        silver,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and not name.endswith("_sql")
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected test case. Jobs run concurrently because a single job leaves most cores idle."""

    def compare(job, folder):
        assert_matches_sql(job(spark, folder), SQL_BY_JOB[job], folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["extracts"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["extracts"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job, sql in SQL_BY_JOB.items() if sql])
@pytest.mark.parametrize("extracts", ["medium_extracts", "awkward_extracts"])
def test_job_matches_reference_sql(comparisons, job, extracts):
    comparisons[job, extracts].result()


def test_only_jobs_with_wall_clock_times_sizes_or_estimates_lack_reference_sql():
    assert {job for job, sql in SQL_BY_JOB.items() if not sql} == {
        versions.history,
        versions.detail_properties,
        versions.compaction,
        merges.changes_of_writes,
        quality.order_profile,
        quality.load_anomalies,
    }
