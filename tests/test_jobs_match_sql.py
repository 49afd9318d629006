"""Tests that every job with a reference SQL query matches it on typical and edge-case input."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, run_concurrently
from traitforge.catalog import get_all_jobs, read_expected_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if read_expected_sql(job)
}
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def run_jobs_with_sql(spark, input_dir, job_names):
    def run_job(job):
        df = job(spark, input_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    return run_concurrently(
        {name: partial(run_job, JOBS_WITH_SQL[name]) for name in job_names}
    )


@pytest.fixture(scope="module", autouse=True)
def every_stored_step_is_checked():
    """Fail a job if the physical plan of any intermediate write contains an unwanted operator."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="class")
def selected_jobs(request):
    """Return the job names used by the selected tests in the requesting class."""
    tests = [test for test in request.session.items if test.cls is request.cls]
    return [test.callspec.params["name"] for test in tests]


@pytest.fixture(scope="class")
def plain_results(spark, small_dir, selected_jobs):
    return run_jobs_with_sql(spark, small_dir, selected_jobs)


@pytest.fixture(scope="class")
def odd_results(strained, odd_dir, selected_jobs):
    return run_jobs_with_sql(strained, odd_dir, selected_jobs)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestPlainInput:
    def test_result_matches_sql(self, name, plain_results, small_dir):
        arrow_table, _ = plain_results[name].result()
        assert arrow_table.num_rows > 0
        assert_matches_sql(
            arrow_table, read_expected_sql(JOBS_WITH_SQL[name]), small_dir
        )

    def test_plan_has_no_cross_join_or_python_udf(self, name, plain_results):
        _, plan = plain_results[name].result()
        assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestOddInputWithHotKeysAndNoBroadcast:
    def test_result_matches_sql(self, name, odd_results, odd_dir):
        arrow_table, _ = odd_results[name].result()
        assert_matches_sql(arrow_table, read_expected_sql(JOBS_WITH_SQL[name]), odd_dir)
