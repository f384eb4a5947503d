"""Test each built-in job against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_duckdb_query
from tickloom.plans.catalog import discover_jobs

JOBS = discover_jobs()

# Physical operators that evaluate every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_job(session, name, folder, settings):
    for key, value in settings.items():
        session.conf.set(key, value)
    result = JOBS[name].run(session, folder)
    return result, result.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected tests' jobs concurrently to save time, each in a new Spark session."""
    futures, pool = {}, ThreadPoolExecutor(4)
    for item in request.session.items:
        if item.module is request.module and "runs" in item.fixturenames:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            folder = request.getfixturevalue(tables)
            settings = LARGE_SCALE_CONF if tables == "awkward_dir" else {}
            futures[name, tables] = pool.submit(
                run_job, spark.newSession(), name, folder, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if job.sql])
def test_job_matches_reference_sql(runs, request, capsys, name, tables):
    result, actual = runs[name, tables].result()
    expected = run_duckdb_query(request.getfixturevalue(tables), JOBS[name].sql)
    assert expected.num_rows
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

    result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(runs, name, tables):
    result, actual = runs[name, tables].result()
    assert actual.num_rows == 0
    assert not result.sparkSession.streams.active


def test_ohlc_bars_use_single_scan_for_all_resolutions(spark, sample_dir, capsys):
    bars = JOBS["ohlc_bars"].run(spark, sample_dir)
    bars.collect()
    bars.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
