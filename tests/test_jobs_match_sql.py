"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwise.cli import get_all_jobs
from tests.support import assert_same_rows, get_physical_plan, run_sql


def _jobs_with_sql():
    for name, job in get_all_jobs().items():
        module_name = f"{job.__module__}_sql"
        if sql := find_spec(module_name) and getattr(
            import_module(module_name), name.upper(), None
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))
def test_job_matches_sql_on_typical_data(spark, small_dir, job, sql):
    result = job(spark, small_dir)
    assert_same_rows(result.toArrow(), run_sql(sql, small_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)


@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))
def test_job_matches_sql_on_edge_cases_with_many_partitions(
    spark, many_partitions, awkward_dir, job, sql
):
    assert_same_rows(job(spark, awkward_dir).toArrow(), run_sql(sql, awkward_dir))
