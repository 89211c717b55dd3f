"""Test the suffix array, wavelet tree and periodic run detection against brute-force references."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import jobs
from reelwise.llm.periodic_runs import find_runs, detect_periodic_runs, summarise_runs
from reelwise.llm.suffix_index import SuffixArray, WaveletTree
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import get_physical_plan, read_input, collect_sorted_rows


def brute_force_runs(
    symbols: list, min_length: int = 24, min_exponent: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by comparing the sequence with itself at every shift."""
    codes = np.unique(symbols, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(symbols) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, min_exponent * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*run, period) for run, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = brute_force_runs([word.hex() for word in words])
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for index, word in enumerate(words) if index not in dropped
    )
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    most_repeated = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *most_repeated,
        sha256(runs_csv.encode()).hexdigest(),
        sha256(collapsed).hexdigest(),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly truncated nested repeats in which blocks recur in long arithmetic progressions."""
    if depth == 0:
        return [rng.randrange(3)]
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = unit * rng.choice([1, 2, 3, 4, 4, 5, max(3, 40 // len(unit))])
    return (
        repeated[rng.randrange(len(unit)) : len(repeated) - rng.randrange(len(unit))]
        or unit
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2)))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols, np.int64)).order.tolist() == expected


def test_wavelet_tree_finds_successor_in_every_range():
    values = np.random.default_rng(1).integers(16, size=20)
    queries = [
        (low, high, bound)
        for high in range(21)
        for low in range(high + 1)
        for bound in range(19)
    ]
    lows, highs, bounds = np.array(queries).T
    expected = [
        min((x for x in values[low:high] if x >= bound), default=16)
        for low, high, bound in queries
    ]
    assert (
        WaveletTree(values, 16).successor(np.stack([lows, highs]), bounds).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("min_length", "min_exponent"), [(24, 3), (1, 3), (22, 3), (10, 4)]
)
def test_finds_all_nested_and_overlapping_runs(min_length, min_exponent):
    rng = random.Random(min_length)
    for _ in range(150):
        symbols = [
            symbol for _ in range(3) for symbol in generate_nested_repeats(rng, 4)
        ][:900]
        starts, ends, periods = find_runs(np.array(symbols), min_length, min_exponent)
        assert list(zip(starts, ends - starts, periods)) == brute_force_runs(
            symbols, min_length, min_exponent
        )


def test_finds_runs_of_near_uniform_pattern_at_every_alignment():
    for period in (15, 16, 17, 31):
        for prefix_length in range(0, 32, 3):
            for outlier_index in range(0, period, 2):
                symbols = [
                    *range(2, 2 + prefix_length),
                    *[int(index == outlier_index) for index in range(period)] * 3,
                ]
                starts, ends, periods = find_runs(np.array(symbols), 24, 3)
                assert list(zip(starts, ends - starts, periods)) == brute_force_runs(
                    symbols
                )


def test_handles_edge_cases_thresholds_ties_and_duplicate_rows(spark):
    nine_words = prose(1, 9) + " "
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 23,
        "a " * 24,
        "a\n" * 12,
        "a\t" * 12,
        "é 😀\r\n" * 13,
        nine_words * 3,
        (nine_words * 3)[:-3],
    ]
    texts += ["x y " * 24 + "z " * 24, "A a " * 12, ("a " * 30 + "b ") * 4 + "end"]
    rows = [*enumerate(texts), (11, texts[11]), (None, texts[11])]
    result = summarise_runs(
        with_clashing_columns(documents(spark, rows))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        (reference_report(*row) for row in rows), key=str
    )


def test_long_runs_collapse_to_one_period(spark):
    passage = prose(2, 50_000)
    docs = documents(
        spark, [(1, f"intro {passage} {passage} {passage} outro"), (2, "ha " * 300_000)]
    )
    long_period, short_period = (
        result
        for _, result in sorted(
            docs.select("doc_id", detect_periodic_runs("text")).collect()
        )
    )
    assert tuple(long_period) == (
        150_002,
        [(1, 150_000, 50_000)],
        f"intro {passage} outro",
    )
    assert tuple(short_period) == (300_000, [(0, 300_000, 1)], "ha")


def test_handles_empty_input_and_rejects_min_exponent_below_three(spark):
    assert summarise_runs(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(summarise_runs(documents(spark, [(1, None)]))) == [
        reference_report(1, None)
    ]
    with pytest.raises(ValueError, match="three times"):
        detect_periodic_runs("text", min_exponent=2)


def test_job_reports_every_document_with_single_udf_evaluation(spark, small_dir):
    report = jobs.periodic_run_report(spark, small_dir)
    docs = read_input(small_dir, "documents").sort_by("doc_id").to_pylist()
    assert collect_sorted_rows(report) == [
        reference_report(doc["doc_id"], doc["text"]) for doc in docs
    ]
    assert get_physical_plan(report).count(") ArrowEvalPython") == 1
