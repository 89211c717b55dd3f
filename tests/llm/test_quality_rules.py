"""Test text counts against a Python reference, sketches against exact quantiles, and adaptive quality filtering."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import jobs, sketches
from reelwise.llm.quality_rules import (
    QualityPolicy,
    OutlierRule,
    filter_documents,
    evaluate_quality,
    fit_thresholds,
)
from reelwise.llm.signals import compute_text_counts
from reelwise.runtime import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import read_input, collect_sorted_rows

SYMBOLS_ONLY_POLICY = QualityPolicy(rules=[OutlierRule("symbols_per_word")])


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    chars = "".join(words)
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        len(chars),
        len(re.findall("[#*$%&|<>]", chars)),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        sum(map(str.isalpha, chars)),
        sum(map(str.isupper, chars)),
        max(Counter(words).values(), default=0),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


def reference_keep_flags(docs: list[dict], reach: float) -> list[bool]:
    """Compute the expected `kept` flags from exact quartiles snapped to their sketch bucket midpoints."""
    counts = np.array([plain_counts(doc["text"]) for doc in docs]).T
    (
        words,
        chars,
        symbols,
        duplicate_lines,
        repeated_words,
        letters,
        capitals,
        top_word_count,
        adjacent_repeats,
    ) = counts
    signals = np.array(
        [chars, symbols, duplicate_lines, top_word_count - 1, adjacent_repeats]
    ) / words.clip(1)
    signals = np.vstack(
        [signals, np.array([chars - letters, capitals]) / chars.clip(1), words]
    )
    passes_base = (words >= 20) & (100 * repeated_words <= 30 * words)
    groups = [(doc["lang"], doc["source"]) for doc in docs]

    def compute_quartiles(mask: np.ndarray) -> np.ndarray:
        exact = np.quantile(
            signals[:, mask], [0.25, 0.5, 0.75], axis=1, method="inverted_cdf"
        ).clip(1e-6)
        return (
            sketches.BUCKET_GROWTH_FACTOR
            ** np.ceil(np.log(exact) / np.log(sketches.BUCKET_GROWTH_FACTOR))
            * 2
            / (1 + sketches.BUCKET_GROWTH_FACTOR)
        )

    def is_within_thresholds(row: int) -> bool:
        scope_masks = [
            passes_base & [group[:depth] == groups[row][:depth] for group in groups]
            for depth in (2, 1)
        ]
        scope_quartiles = [
            compute_quartiles(mask) for mask in scope_masks if mask.sum() >= 30
        ] + [compute_quartiles(passes_base)]
        (q1, median, q3), iqr = scope_quartiles[0], 1 / scope_quartiles[0][1, -1]
        for low, _, high in reversed(scope_quartiles):
            iqr = np.where(high > low, high - low, iqr)
        margin = reach * iqr * max(1, median[-1] / words[row])
        return bool(
            (signals[:, row] <= q3 + margin)[:-1].all()
            and signals[0, row] >= q1[0] - margin[0]
        )

    return [
        bool(passes_base[row]) and is_within_thresholds(row) for row in range(len(docs))
    ]


def add_symbols(text: str, count: int = -1) -> str:
    return text.replace(" ", "& ", count)


def test_text_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \ny",
        prose(1, 9),
        prose(1, 9),
    ]
    texts.append(f"{prose(1)} z {prose(1, 18)}")
    texts.append(f"{prose(2, 150_000)}\n{prose(2, 90)}")
    counts_df = (
        documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .select("doc_id", compute_text_counts("text"))
    )
    assert [tuple(counts) for _, counts in sorted(counts_df.collect())] == list(
        map(plain_counts, texts)
    )


def test_merged_sketches_match_global_sketch_and_stay_within_error_bound(spark):
    values = np.random.default_rng(1).lognormal(size=5000)
    df = spark.createDataFrame(
        pa.table({"all": np.zeros(5000), "part": np.arange(5000) % 7, "x": values})
    )
    merged_df = sketches.merge(sketches.sketch(df, ["all", "part"], "x"), ["all"])
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        sketches.sketch(df.repartition(5), ["all"], "x")
    )
    estimated = sketches.estimate_quantiles(
        merged_df, ["all"], {"low": 0.25, "high": 0.99}
    ).first()
    exact = np.quantile(values, [0.25, 0.99], method="inverted_cdf")
    assert estimated.n == 5000 and [estimated.low, estimated.high] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_group_and_small_groups_fall_back_to_parent_scope(
    spark, beyond_broadcast
):
    rows = [(n, prose(n), "en", "news") for n in range(200)]
    rows += [(200 + n, add_symbols(prose(n)), "xx", "code") for n in range(40)]
    groups = [
        ("en", "news"),
        ("xx", "code"),
        ("xx", "tiny"),
        ("en", "tiny"),
        (None, None),
    ]
    rows += [
        (1000 + n, add_symbols(prose(999)), *group) for n, group in enumerate(groups)
    ]
    evaluated_df = evaluate_quality(documents(spark, rows), SYMBOLS_ONLY_POLICY)
    rejected_df = evaluated_df.where("NOT kept").select(
        "doc_id", "base_failed", "broken_rules"
    )
    assert collect_sorted_rows(rejected_df) == [
        (doc_id, False, ["symbols_per_word"]) for doc_id in (1000, 1003, 1004)
    ]


def test_thresholds_scale_with_iqr_for_groups_with_equal_medians(spark):
    rows = [
        (n, add_symbols(prose(n, 200), 20 + n % 3 - 1), "en", "steady")
        for n in range(60)
    ]
    rows += [
        (100 + n, add_symbols(prose(n, 200), 20 + 5 * (n % 3 - 1)), "en", "varied")
        for n in range(60)
    ]
    rows += [
        (200 + n, add_symbols(prose(n, 200), 60), "en", source)
        for n, source in enumerate(["steady", "varied"])
    ]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, rows), SYMBOLS_ONLY_POLICY)
        .where("NOT kept")
        .select("doc_id")
    ) == [(200,)]


def test_thresholds_are_inclusive_and_wider_for_shorter_documents(spark):
    quartiles = {"symbols_per_word": (0, 0, 1 / 64), "n_words": (64, 64, 64)}
    schema = "scope array<string>, n_documents long, quartiles map<string, struct<q1 double, median double, q3 double>>"
    cases = [(64, 9), (64, 10), (32, 8), (32, 9)]
    docs_df = documents(
        spark,
        [
            (n, add_symbols(prose(n, n_words), n_symbols))
            for n, (n_words, n_symbols) in enumerate(cases)
        ],
    )
    filtered_df = filter_documents(
        docs_df,
        create_literal_df(spark, [([], 100, quartiles)], schema),
        SYMBOLS_ONLY_POLICY,
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(0,), (2,)]


def test_keep_flags_match_python_reference_with_tight_thresholds(spark, medium_dir):
    evaluated_df = evaluate_quality(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), QualityPolicy(reach=1.1)
    )
    expected = reference_keep_flags(
        read_input(medium_dir, "documents").sort_by("doc_id").to_pylist(), reach=1.1
    )
    assert [
        kept for _, kept in collect_sorted_rows(evaluated_df.select("doc_id", "kept"))
    ] == expected


def test_base_rule_handles_boundary_values_duplicates_and_nulls(spark):
    def make_text(n_words: int, n_repeated: int = 0) -> str:
        words = [
            f"{first}a{second}o" for first in "bcdfghjklm" for second in "bcdfghjklm"
        ][: n_words - n_repeated // 2]
        return " ".join(words + words[: n_repeated // 2])

    rows = [
        (1, make_text(19)),
        (2, make_text(20)),
        (3, make_text(100, 30)),
        (4, make_text(100, 32)),
        (5, None),
        (6, ""),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, rows[1], (None, make_text(50))])
    )
    actual = collect_sorted_rows(
        evaluate_quality(docs_df).select("doc_id", "base_failed", "kept")
    )
    assert actual == [
        (n, n in (1, 4, 5, 6), n in (None, 2, 3)) for n in (None, 1, 2, 2, 3, 4, 5, 6)
    ]

    filtered_df = filter_documents(docs_df, fit_thresholds(docs_df))
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(None,), (2,), (2,), (3,)]
    assert_clashing_columns_preserved(filtered_df)


def test_empty_input_returns_empty_output(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    verdicts = (
        jobs.quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(read_input(medium_dir, "labels").to_pandas())
    )
    keep_rate = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert keep_rate[0] == 0 and keep_rate[1] > 0.99
