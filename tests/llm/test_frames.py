"""Test the shared DataFrame helpers and WordBatch."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.llm import frames
from reelwise.llm.words import WordBatch
from tests.support import get_physical_plan, collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("ab \t\n\v\f\r\x1c\u00a0é日😀")), min_size=2))
def test_words_and_offsets_match_regex(texts):
    words = WordBatch(pa.array(texts)[1:])
    starts, ends = (
        words.code_point_offsets(offsets, words.text_of)
        for offsets in (words.starts, words.ends)
    )
    expected = [
        (row, m[0], *m.span())
        for row, text in enumerate(texts[1:])
        for m in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert (
        list(zip(words.text_of, words.spellings().to_pylist(), starts, ends))
        == expected
    )


def test_slice_by_bytes_never_splits_a_text():
    slices = frames.slice_by_bytes(pa.array(["ab", "cd", "e" * 50, "", "f"]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 5)]


def test_store_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in frames.store(spark.range(3)).inputFiles()
    )


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    df = spark.range(6000).select(
        "id", F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END").alias("key")
    )
    lookup_df = (
        df.dropna()
        .groupBy("key")
        .agg(F.count("*").alias("weight"), (2 * F.col("key")).alias("value"))
    )
    joined_df = frames.join_lookup(
        df, "found", F.col("key"), lookup_df, spread_by=F.col("id")
    )
    assert (
        joined_df.count() == 6000
        and joined_df.filter("NOT found <=> 2 * key").isEmpty()
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1.15 * min(
        partition_sizes
    )
