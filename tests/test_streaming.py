"""Test that streaming results match batch results across micro-batches, mid-batch failures and late files."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from reelwise.ml import forest
from reelwise.runtime import create_literal_df
from reelwise.sources import folders
from reelwise.sources.tables import read_table, write_table
from reelwise.streaming import sinks
from reelwise.streaming.sinks import BatchTable
from tests.support import (
    collect_sorted_rows,
    settings,
)


def run_with_injected_failure(monkeypatch, run_stream):
    """Fail the second micro-batch after it writes its output but before Spark commits it."""
    original_write = BatchTable.write

    def write_and_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id == 1:
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(BatchTable, "write", write_and_fail)
        run_stream()


@pytest.mark.parametrize(
    ("merging", "values"),
    [({}, [3]), ({"summed": "value"}, [6]), ({"precedence": ()}, [0, 1, 2, 3])],
    ids=str,
)
def test_compacts_one_bucket_at_a_time_and_ignores_incomplete_writes(
    spark, tmp_path, merging, values
):
    table = BatchTable(
        str(tmp_path),
        "key long, value long",
        ["key"],
        buckets=2,
        max_parts=2,
        **merging,
    )
    assert table.read(spark).count() == 0
    for batch_id in (0, 1, 2, 2, 3):
        table.write(
            create_literal_df(
                spark, [(key, batch_id) for key in range(8)], table.schema
            ),
            batch_id,
        )
    (tmp_path / "4" / "version-000001" / "bucket_of_2=0" / "whole=true").mkdir(
        parents=True
    )
    result_df = table.read(spark)
    assert collect_sorted_rows(result_df) == [
        (key, value) for key in range(8) for value in values
    ]
    assert {"/".join(path.split("/")[-5:-1]) for path in result_df.inputFiles()} == {
        "2/version-000002/bucket_of_2=0/whole=true",
        "3/version-000001/bucket_of_2=0/whole=false",
        "3/version-000001/bucket_of_2=1/whole=true",
    }
    with pytest.raises(ValueError, match="started with 2 buckets"):
        replace(table, buckets=3).read(spark)


def test_batch_lists_only_current_and_previous_batch_directories(
    spark, monkeypatch, tmp_path
):
    table = BatchTable(
        str(tmp_path), "key long, value long", ["key"], summed="value", buckets=2
    )
    df = create_literal_df(spark, [(key, 1) for key in range(8)], table.schema)
    patterns = []
    original_matching = folders.matching
    for batch_id in range(3):
        table.write(df, batch_id)
    for module in (folders, sinks):
        monkeypatch.setattr(
            module,
            "matching",
            lambda spark, glob: patterns.append(glob) or original_matching(spark, glob),
        )
    table.write(df, 3)
    assert collect_sorted_rows(table.rows_for(df, 3)) == [(key, 4) for key in range(8)]
    assert {
        pattern.partition(f"{tmp_path}/")[2].split("/")[0] for pattern in patterns
    } == {"2", "3"}


def test_no_data_loss_with_missing_manifests_skipped_batch_ids_or_empty_batches(
    spark, monkeypatch, tmp_path
):
    table = BatchTable(
        str(tmp_path), "key long, value long", ["key"], summed="value", buckets=2
    )
    df = create_literal_df(spark, [(key, 1) for key in range(8)], table.schema)
    assert not table.is_started(spark)
    table.write(df, -1)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_lines", lambda *_: None)
        table.write(df, 0)
        table.write(df, 9)
    assert table.is_started(spark) and collect_sorted_rows(table.read(spark)) == [
        (key, 3) for key in range(8)
    ]
    table.write(df.limit(0), 10)
    table.write(df, 11)
    assert collect_sorted_rows(table.read(spark)) == [(key, 4) for key in range(8)]
    assert collect_sorted_rows(table.rows_for(df, 5)) == [(key, 2) for key in range(8)]


def test_user_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    history_table = BatchTable(
        str(tmp_path),
        "user_id bigint, movie_id bigint",
        ["user_id", "movie_id"],
        precedence=(),
    )
    history_table.write(
        spark.range(2_000_000).selectExpr("id % 100000 AS user_id", "id AS movie_id"), 0
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = history_table.rows_for(
            spark.range(0, 100_000, 1_000).toDF("user_id")
        )
        assert len(matched_df.collect()) == 2_000
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        2_000
        <= sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 120_000
    )


def test_large_batch_splits_bucket_across_tasks_despite_user_skew(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 1_000)
    schema = "user_id bigint, movie_id bigint, n bigint"
    key_cols = ["user_id", "movie_id"]
    table = BatchTable(
        str(tmp_path / "history"), schema, key_cols, summed="n", buckets=1, max_parts=1
    )
    skewed_df = spark.range(6_000).selectExpr(
        "IF(id < 4000, 7, id) AS user_id", "id AS movie_id", "1L AS n"
    )
    for batch_id in range(2):
        table.write(skewed_df, batch_id)
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(file_row_counts) == 12_000 and max(file_row_counts) < 1_500
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
        skewed_df.selectExpr(*key_cols, "2L")
    )
    assert table.rows_for(skewed_df.filter("movie_id = 0")).count() == 4_000
