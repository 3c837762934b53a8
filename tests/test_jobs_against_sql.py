"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql
from tests.settings import LARGE_SCALE_CONF, changed
from tillhouse.cli import JOBS
from tillhouse.plain_sql import load_sql

JOB_PACKAGES = {
    name: job.__module__.removesuffix(".jobs") for name, job in JOBS.items()
}
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if (files(JOB_PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]
CONF_BY_FIXTURE = {"retail_folder": {}, "awkward_folder": LARGE_SCALE_CONF}


def compare(spark, job, folder):
    assert_matches_sql(
        JOBS[job](spark, folder), load_sql(JOB_PACKAGES[job], job), folder
    )


@pytest.fixture(scope="module", params=CONF_BY_FIXTURE)
def comparisons(request, spark):
    """Return a comparison future per selected job on one dataset, run concurrently to save time."""
    folder = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}
    jobs = [
        job
        for job in JOBS_WITH_SQL
        if f"test_job[{request.param}-{job}]" in selected_tests
    ]
    with changed(spark, CONF_BY_FIXTURE[request.param]), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, spark, job, folder) for job in jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 2 AS n",
        "SELECT 1 AS m",
        "SELECT 1::BIGINT AS n",
        "SELECT 1 AS n UNION ALL SELECT 1",
    ],
)
def test_comparison_detects_value_name_type_and_duplicate_mismatches(
    spark, statement, empty_folder
):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS n"), statement, empty_folder)
