"""Test the WARC, embedding search and line deduplication jobs end to end against pure-Python references."""

import math
from collections import defaultdict
from hashlib import sha1, sha256
from operator import mul

import pandas as pd

from reelwise.llm import jobs
from tests.support import read_input, collect_sorted_rows


def read_column_by_id(
    folder: str, table: str, id_column: str, value_column: str
) -> dict:
    return {
        row[id_column]: row[value_column]
        for row in read_input(folder, table).sort_by(id_column).to_pylist()
    }


def test_warc_round_trip_with_recrawled_pages(spark, medium_dir, tmp_path):
    crawled = read_input(medium_dir, "pages").to_pandas()
    crawled = pd.concat([crawled, crawled[::3].eval("page_id = page_id + 1000000")])
    crawled.to_parquet(tmp_path / "pages.parquet", index=False)
    pages = {
        n: (html or "").encode()
        for n, html in read_column_by_id(
            str(tmp_path), "pages", "page_id", "html"
        ).items()
    }
    latest_ids = {payload: n for n, payload in pages.items() if len(payload) >= 1000}
    expected = []
    for n, payload in pages.items():
        record_fields = (
            ("response", None)
            if latest_ids.get(payload, n) == n
            else ("revisit", latest_ids[payload])
        )
        expected.append((n, len(payload), sha1(payload).hexdigest(), *record_fields))
    assert collect_sorted_rows(
        jobs.warc_round_trip(spark, str(tmp_path))
    ) == expected and any(row[-1] for row in expected)


def test_nearest_embeddings(spark, medium_dir):
    embeddings = read_column_by_id(medium_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        n: [math.floor(256 * x) for x in vector] for n, vector in embeddings.items()
    }
    expected = []
    for query in (n for n in vectors if n % 50 == 0):
        ranked = sorted(
            (-sum(map(mul, vectors[query], vector)), n)
            for n, vector in vectors.items()
            if n != query
        )
        expected += [
            (query, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], start=1)
        ]
    assert collect_sorted_rows(jobs.nearest_embeddings(spark, medium_dir)) == expected


def test_repeated_line_removal(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "doc_id", "text")
    lines = {n: (text or "").encode().split(b"\n") for n, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for n, doc_lines in lines.items():
        for line in doc_lines:
            if len(line.strip().decode()) >= 20:
                doc_ids_by_line[line.strip().lower()].add(n)

    canonical_ids = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(doc_ids) >= 3
    }
    expected = []
    for n, doc_lines in lines.items():
        retained = [
            line
            for line in doc_lines
            if canonical_ids.get(line.strip().lower(), n) == n
        ]
        expected.append(
            (
                n,
                len(doc_lines),
                len(doc_lines) - len(retained),
                sha256(b"\n".join(retained)).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        jobs.repeated_line_removal(spark, medium_dir)
    ) == expected and any(row[2] for row in expected)
