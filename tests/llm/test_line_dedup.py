"""Test the Bloom filters and line deduplication on handwritten examples."""

import pytest
from pyspark.sql import functions as F

from reelwise.llm import bloom
from reelwise.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

NOTICE = "twenty code points é"


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "ROWS_PER_BUILDER", 30_000)
    df = spark.range(120_000, numPartitions=6).select(
        F.expr("IF(id < 1000, id DIV 2, id % 119000)").alias("key")
    )
    candidates = bloom.find_duplicate_candidates(df, F.col("key"), 2**20).toPandas().key
    assert (candidates < 500).sum() == 1500 and (
        candidates >= 500
    ).sum() < 0.01 * 120_000
    saturated_candidates = (
        bloom.find_duplicate_candidates(df, F.col("key"), 2**14).toPandas().key
    )
    assert (saturated_candidates < 500).sum() == 1500 and 0.6 < len(
        saturated_candidates
    ) / 120_000 < 0.75


@pytest.mark.parametrize(
    ("keeper", "first", "max_filter_bytes"), [("largest", 3, 2**20), ("smallest", 1, 8)]
)
def test_repeated_line_is_kept_only_in_canonical_document(
    spark, request, keeper, first, max_filter_bytes
):
    if max_filter_bytes == 8:
        request.getfixturevalue("beyond_broadcast")
    retained = ["é" * 19, "", "a line that only two documents hold"]
    shared = [NOTICE, prose(1, 100_000), prose(2)]
    lines = {
        1: [*shared, *retained, NOTICE],
        2: [*retained, f"\t{NOTICE.title()[:-1]}é \r", *shared[1:], NOTICE.upper()],
        3: [*shared, *retained[:2], NOTICE],
    }
    expected = {1: retained, 2: [*retained, NOTICE.upper()], 3: retained[:2]} | {
        first: lines[first]
    }
    docs = documents(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines.items()]
    )
    result = drop_repeated_lines(
        docs, "out", keeper=keeper, max_filter_bytes=max_filter_bytes
    )
    result = result.select("doc_id", "out.*")
    assert collect_sorted_rows(result) == [
        (n, "\n".join(expected[n]), len(lines[n]), len(lines[n]) - len(expected[n]))
        for n in (1, 2, 3)
    ]


def test_duplicate_rows_count_once_and_null_id_rows_are_unchanged(spark):
    other_line = prose(3)
    rows = [(doc_id, other_line) for doc_id in (1, 1, 1, 2, None)] + [
        (doc_id, NOTICE) for doc_id in (5, 6, 7, 7, None)
    ]
    result = drop_repeated_lines(with_clashing_columns(documents(spark, rows)), "out")
    expected = [
        (doc_id, "", 1, 1) if doc_id in (6, 7) else (doc_id, text, 1, 0)
        for doc_id, text in rows
    ]
    assert sorted(
        map(tuple, result.select("doc_id", "out.*").collect()), key=str
    ) == sorted(expected, key=str)
    assert_clashing_columns_preserved(result)


def test_edge_case_texts_are_unchanged_and_empty_input_returns_no_rows(spark):
    result = drop_repeated_lines(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), "lang"
    ).select("doc_id", "lang.*")
    assert collect_sorted_rows(result) == [
        (n, text, (text or "").count("\n") + 1, 0)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
