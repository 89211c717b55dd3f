"""Test that corpus jobs with a SQL equivalent return the same rows as that query in DuckDB."""

import runpy
from functools import partial

import duckdb
import pytest

from reelwise.llm import jobs, jobs_sql
from tests.support import assert_same_rows, get_physical_plan, read_input


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.warc_round_trip, jobs_sql.WARC_ROUND_TRIP, id="archives"),
        pytest.param(jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS, id="search"),
        pytest.param(
            jobs.near_duplicate_components,
            jobs_sql.NEAR_DUPLICATE_COMPONENTS,
            id="near duplicates",
        ),
        pytest.param(
            partial(jobs.near_duplicate_components, count_links=True),
            jobs_sql.NEAR_DUPLICATE_LINKS,
            id="links",
        ),
        pytest.param(
            jobs.repeated_line_removal, jobs_sql.REPEATED_LINE_REMOVAL, id="lines"
        ),
        pytest.param(
            jobs.benchmark_contamination,
            jobs_sql.BENCHMARK_CONTAMINATION,
            id="benchmark",
        ),
    ],
)
def test_job_matches_sql_on_typical_input(spark, small_dir, job, sql):
    result = job(spark, small_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        assert_same_rows(result.toArrow(), connection.sql(sql).to_arrow_table())
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result)


def test_job_runs_from_cli(spark, monkeypatch, small_dir, tmp_path):
    options = ["--input-dir", small_dir, "--output-dir", str(tmp_path), "--k", "2"]
    monkeypatch.setattr("sys.argv", ["reelwise.llm", "nearest_embeddings", *options])
    runpy.run_module("reelwise.llm", run_name="__main__")
    assert set(read_input(tmp_path, "nearest_embeddings")["rank"].to_pylist()) == {1, 2}
