"""Test Wu-Manber matching and contamination detection against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import wu_manber
from reelwise.llm.decontamination import SHARD_BYTES, find_contamination
from reelwise.llm.wu_manber import WuManber
from reelwise.runtime import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def find_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = [word[0] for word in find_words(text)]
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        matches, hits, matched_ids = find_words(text), set(), set()
        words = tuple(word[0] for word in matches)
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hits.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        bounds = zip(
            sorted(n for n in hits if n - 1 not in hits),
            sorted(n for n in hits if n + 1 not in hits),
        )
        spans = [
            (first, last + 1, matches[first].start(), matches[last].end())
            for first, last in bounds
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(map(str, matched_ids - {None})),
                spans,
            )
        )
    return sorted(results, key=str)


def collect_contamination(
    spark, rows: list[tuple], items: list[tuple], **options
) -> list[tuple]:
    docs = (
        with_clashing_columns(documents(spark, rows))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    results = find_contamination(docs, benchmark(spark, items), **options).collect()
    return sorted(
        ((*row[:-1], list(map(tuple, row.spans))) for row in results), key=str
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 10), st.integers(0, 700), st.integers(1, 30))
def test_wu_manber_finds_all_pattern_occurrences(length, n_symbols, n_patterns):
    rng = np.random.default_rng(n_symbols)
    symbols = rng.integers(2, size=n_symbols)
    patterns = rng.integers(2, size=(n_patterns, length))
    windows = (
        symbols[start : start + length] for start in range(n_symbols - length + 1)
    )
    expected = [
        (start, row)
        for start, window in enumerate(windows)
        for row in np.flatnonzero((patterns == window).all(1))
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


def test_wu_manber_skips_most_positions(monkeypatch):
    symbols = np.random.default_rng(1).integers(5_000, size=100_000)
    matcher = WuManber(symbols[:2_000].reshape(-1, 10))
    hash_counts = []
    row_hashes = wu_manber._row_hashes
    monkeypatch.setattr(
        wu_manber,
        "_row_hashes",
        lambda rows: hash_counts.append(len(rows)) or row_hashes(rows),
    )
    assert (
        sorted(matcher.search(symbols)[0]) == list(range(0, 2_000, 10))
        and sum(hash_counts) < len(symbols) / 5
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        wu_manber, "_row_hashes", lambda rows: np.zeros(len(rows), np.uint64)
    )
    matches = WuManber(np.array([[1, 2, 3], [3, 2, 1], [7, 7, 7]])).search(
        np.array([1, 2, 3, 2, 1, 2])
    )
    assert sorted(zip(*matches)) == [(0, 0), (2, 1)]


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 1_200], ids=["one shard", "several shards"]
)
def test_handles_excerpts_short_items_shared_ngrams_and_edge_cases(
    spark, many_partitions, shard_bytes
):
    rng = random.Random(3)
    items = [(n, prose(n, 25)) for n in range(8, 16)] + [
        (2, prose(10, 25)),
        (9, prose(9, 25)),
        (9, prose(40, 12)),
    ]
    items += [
        (None, prose(41, 10)),
        (50, "ONE"),
        (51, "they ll"),
        (52, "İstanbul ÉCOLE"),
        (53, None),
        (54, " ?! "),
    ]
    items += [(55, "école"), (56, "split here")]

    def sample_excerpt() -> str:
        words = rng.choice(items[:12])[1].split()
        return (
            rng.choice([" ", "_", ",\n"])
            .join(words[rng.randrange(4) :][: rng.choice([9, 10, 30])])
            .upper()
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "words split",
        "here again",
        "ends in one",
        "one starts",
        prose(41, 10),
    ]
    texts += [
        f"Ünï {prose(100 + n, n % 3)} {sample_excerpt()} {prose(200 + n, n % 2)} {sample_excerpt()}"
        for n in range(40)
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    assert collect_contamination(
        spark, rows, items, shard_bytes=shard_bytes
    ) == brute_force_contamination(rows, items)


def test_long_documents_and_items_are_not_truncated(spark):
    items = [(1, f"{prose(1, 60_000)} {prose(2, 10)}"), (2, "ha " * 10)]
    rows = [(1, f"{prose(3, 150_000)} {prose(2, 10)}"), (2, "ha " * 50_000)]
    assert collect_contamination(spark, rows, items) == brute_force_contamination(
        rows, items
    )


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    assert collect_contamination(spark, [], [(1, "word")]) == []
    result = find_contamination(
        create_literal_df(spark, [(1, "a b")], "doc_id bigint, text string"),
        benchmark(spark, []),
    )
    assert "Exchange" not in get_physical_plan(result) and collect_sorted_rows(
        result
    ) == [(1, 2, 0, [], [])]
