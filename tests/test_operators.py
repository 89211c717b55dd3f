"""Tests for relational, ranking, summary, sampling and metric operators on small DataFrames with known results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.hashing import hash_fraction
from reelwise.operators import (
    entities,
    frequencies,
    metrics,
    ranking,
    relational,
    sampling,
    summaries,
    text,
)
from reelwise.operators.tiles import apply_in_tiles
from reelwise.runtime import collect_at_most, create_literal_df
from tests.support import get_physical_plan, collect_sorted_rows

NAN = float("nan")


def numbers(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "x double")


@pytest.fixture
def skewed(spark):
    """Return synthetic pandas and Spark DataFrames with about a third of the rows in group 0 and missing `x` values."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "key": rng.permutation(3000),
            "x": rng.normal(size=3000).round(1),
            "y": rng.integers(9, size=3000),
        }
    )
    pdf["group"] = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(1, 200, 3000))
    pdf.loc[(pdf.y == 0) | (pdf.group == 5), "x"] = NAN
    return pdf, relational.nans_to_nulls(spark.createDataFrame(pdf))


def test_running_totals_accumulate_across_range_partitions(many_partitions, skewed):
    pdf, df = skewed
    result = (
        ranking.with_running_totals(df, ["group"], [F.desc("key")], ["y"])
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    by_group = pdf.set_index("key").sort_index(ascending=False).groupby("group").y
    assert (
        result.y_before + result.y
    ).tolist() == by_group.cumsum().sort_index().tolist()
    assert result.y_total.tolist() == by_group.transform("sum").sort_index().tolist()


def test_row_numbering_splits_single_group_across_partitions(spark, many_partitions):
    numbered_df = ranking.with_row_numbers(
        spark.range(2000).withColumn("group", F.lit(None).cast("int")),
        ["group"],
        ["id"],
    )
    assert (
        numbered_df.where(
            (F.col("position") == F.col("id")) & (F.col("group_size") == 2000)
        ).count()
        == 2000
    )
    assert "_range" in get_physical_plan(numbered_df)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_handles_small_and_large_k(spark, many_partitions, k):
    top_df = ranking.top_k(
        spark.range(3000).withColumn("odd", F.col("id") % 2), [F.desc("id")], k, ["odd"]
    )
    assert collect_sorted_rows(top_df) == [
        (key, key % 2, (2999 - key) // 2 + 1) for key in range(3000 - 2 * k, 3000)
    ]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        ranking.top_k(skewed[1], ["key"], 3, ["group"])
    )


def test_flag_best_row_picks_first_row_on_tie(spark):
    scores = create_literal_df(
        spark, [(0, None), (1, 0.9), (2, 0.9), (3, 0.1)], "step int, score double"
    )
    assert collect_sorted_rows(
        ranking.flag_best_row(scores, "score", "step").where("best")
    ) == [(1, 0.9, True)]


@pytest.mark.parametrize(
    ("hot_rows", "max_listed"), [(10**6, 1000), (100, 1000), (5, 3)]
)
def test_medians_are_exact_regardless_of_skew_thresholds(
    monkeypatch, many_partitions, skewed, hot_rows, max_listed
):
    monkeypatch.setattr(entities, "MAX_LISTED_ENTITIES", max_listed)
    pdf, df = skewed
    result = entities.aggregate_entities(
        df, "group", {"x": ["median"], "y": ["median", "sum"]}, hot_rows=hot_rows
    )
    expected = pdf.groupby("group").agg(
        n=("y", "size"),
        x_median=("x", "median"),
        y_median=("y", "median"),
        y_sum=("y", "sum"),
    )
    pd.testing.assert_frame_equal(
        result.toPandas().set_index("group").sort_index(), expected
    )


def test_weighted_aggregation_matches_repeated_rows(spark, skewed):
    pdf = skewed[0].assign(
        times=lambda rows: np.where(rows.key % 50 == 0, 500, 1 + rows.key % 3)
    )
    agg_functions = ["median", *entities.MERGEABLE]
    df = relational.nans_to_nulls(spark.createDataFrame(pdf))
    result = entities.aggregate_entities(
        df, "group", {"x": agg_functions}, weight="times"
    ).fillna({"x_sum": 0})
    expected = (
        pdf.loc[pdf.index.repeat(pdf.times)]
        .groupby("group")
        .x.agg(["size", *agg_functions])
    )
    np.testing.assert_allclose(
        result.toPandas().set_index("group").sort_index(), expected, atol=1e-9
    )


def test_describe_interpolates_quantiles_and_ignores_missing_values(
    spark, many_partitions
):
    (row,) = collect_sorted_rows(
        summaries.describe(
            summaries.cumulative_distribution(
                numbers(spark, 1, 2, 3, 10, None, NAN), ["x"]
            )
        )
    )
    assert row[1:] == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))


def test_box_summary_clamps_whiskers_to_quartiles(spark):
    box = summaries.box_summary(
        summaries.cumulative_distribution(numbers(spark, 1, 2, 3, 10), ["x"])
    ).first()
    assert (box.whisker_lo, box.whisker_hi, box.n_outliers) == (1, 4.75, 1)


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    bins = summaries.histogram(
        summaries.unpivot_numeric(numbers(spark, 0, 1, 2, 3, 4), ["x"]), bins=2
    )
    assert collect_sorted_rows(bins) == [("x", 0, 0, 2, 2), ("x", 1, 2, 4, 3)]


def test_summaries_are_empty_when_all_values_are_missing(spark):
    distribution_df = summaries.cumulative_distribution(
        numbers(spark, None, NAN), ["x"]
    )
    assert (
        summaries.box_summary(distribution_df).count()
        == summaries.histogram(distribution_df).count()
        == 0
    )
    assert (
        summaries.approximate_percentiles(numbers(spark, None), ["x"], [50]).count()
        == 0
    )


@pytest.mark.parametrize("n_values", [0, 3, 5_000, 20_000, 300_000])
def test_estimate_distinct_ignores_order_and_duplicates(spark, n_values):
    df = spark.range(n_values, numPartitions=1)
    variants = [df, df.sortWithinPartitions(F.desc("id")), df.union(df).repartition(7)]
    (estimate,) = {
        frequencies.estimate_distinct(variant, ["id"]).first().estimate
        for variant in variants
    }
    assert estimate == pytest.approx(n_values, rel=0.02)


def test_apply_in_tiles_spreads_hot_block_across_tiles_and_tasks(spark):
    query_df = spark.range(3000).withColumn(
        "block", F.greatest(F.col("id") - 2990, F.lit(0))
    )
    stored_df = spark.range(20).select((F.col("id") % 10).alias("block"))

    def count_rows(tile, block):
        return pa.table({"rows": [tile.num_rows], "stored": [block.num_rows]})

    tiles = apply_in_tiles(
        query_df,
        stored_df,
        "id",
        count_rows,
        StructType.fromDDL("rows bigint, stored bigint"),
        50,
        100,
    )
    tiles = tiles.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        tiles.rows.sum() == 3000
        and tiles.rows.max() < 150
        and (tiles.stored == 2).all()
    )
    assert tiles.groupby("task").rows.sum().max() < 500


def test_repeat_rows_handles_counts_above_array_size_limit(spark):
    counts_df = create_literal_df(
        spark,
        [("a", 0), ("b", 1), ("c", 20_000), ("d", 20_001)],
        "name string, times bigint",
    )
    assert (
        collect_sorted_rows(
            relational.repeat_rows(counts_df, "times").groupBy("name").count()
        )
        == collect_sorted_rows(counts_df)[1:]
    )


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 rows of numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


def test_sample_fraction_samples_duplicate_rows_proportionally(spark):
    df = spark.range(60_000).select(
        F.greatest(F.col("id") - 20_000, F.lit(0)).alias("x")
    )
    sample = collect_sorted_rows(sampling.sample_fraction(df, 0.01))
    assert sample.count((0,)) in (200, 201) and 320 < len(set(sample)) < 480
    assert sample == collect_sorted_rows(
        sampling.sample_fraction(df.repartition(7), 0.01)
    )
    assert sample != collect_sorted_rows(sampling.sample_fraction(df, 0.01, seed=1))


def test_nested_sampling_is_unbiased(spark):
    sample = sampling.sample_exactly(spark.range(20_000), "id", 2_000)
    assert 150 < sample.where(hash_fraction("id", purpose="second") < 0.1).count() < 250


@pytest.mark.parametrize(("n_rows", "n_test"), [(1, 1), (10, 3), (1001, 301)])
def test_exact_split_sizes(spark, many_partitions, n_rows, n_test):
    split = collect_sorted_rows(sampling.exact_split(spark.range(n_rows), "id", 0.3))
    assert [name for _, name in split].count("test") == n_test
    assert split == collect_sorted_rows(
        sampling.exact_split(spark.range(n_rows).repartition(5), "id", 0.3)
    )


def test_bootstrap_replicate_size_equals_input_row_count(spark, many_partitions):
    def collect_draws(df):
        return np.array(
            [
                row.draws
                for row in sampling.bootstrap_counts(df, "id", 400)
                .orderBy("id")
                .collect()
            ]
        )

    draws = collect_draws(spark.range(3500))
    assert (draws.sum(axis=0) == 3500).all()
    assert (draws == 0).mean() == pytest.approx(np.exp(-1), abs=0.003)
    # The number of draws per block must follow a binomial distribution rather than be fixed at the block size.
    assert draws[:1024].sum(axis=0).var() == pytest.approx(
        1024 * (1 - 1024 / 3500), rel=0.25
    )
    assert draws[3072:].mean() == pytest.approx(1, abs=0.01)
    assert (draws == collect_draws(spark.range(3500).repartition(3))).all()


def test_binary_metrics(spark):
    outcomes = (
        [(1, 1)] * 3
        + [(1, 0)]
        + [(0, 1)] * 2
        + [(0, 0)] * 4
        + [(None, 1), (1, None), (2, 1)]
    )
    result = metrics.binary_metrics(
        create_literal_df(spark, outcomes, "label int, prediction int"), []
    ).first()
    assert tuple(result) == pytest.approx(
        (3, 2, 1, 4, 10, 0.7, 0.6, 0.75, 0.708333), abs=1e-6
    )


def test_roc_auc_gives_half_credit_to_tied_scores(spark, many_partitions):
    scores = create_literal_df(
        spark,
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, NAN)],
        "label int, score double",
    )
    assert collect_sorted_rows(metrics.roc_curve(scores, "score", [])) == [
        (0.1, 1, 1, 0.875),
        (0.5, 0.5, 1, 0.875),
        (0.9, 0, 0.5, 0.875),
    ]


def test_sentiment_negation_window_is_three_tokens(spark):
    texts = ["Good!", "isn't a — a good", "not a a a good", "never not good", " ", None]
    df = create_literal_df(spark, list(enumerate(texts)), "key int, text string")
    lexicon = create_literal_df(spark, [("good", 2.0)], "token string, valence double")
    compound_scores = [
        row[-1]
        for row in collect_sorted_rows(text.score_sentiment(df, "key", "text", lexicon))
    ]
    assert compound_scores == [0.4588, -0.357, 0.4588, 0.2721, 0.0, None]


def test_cleaning_steps_run_in_given_order(spark):
    df = create_literal_df(spark, [(" ab ",)], "text string")
    steps = {"cut": lambda value: F.left(value, F.lit(2)), "trimmed": F.trim}
    assert collect_sorted_rows(text.apply_cleaning_steps(df, "text", steps)) == [
        (" ab ", " a", "a")
    ]
    assert collect_sorted_rows(
        text.apply_cleaning_steps(df, "text", dict(reversed(steps.items())))
    ) == [(" ab ", "ab", "ab")]


def test_sketch_medians_handles_wide_range_of_weights(spark):
    rng = np.random.default_rng(7)
    values = rng.random(3000)
    weights = (1 + 10**6 * values**4 * rng.random(3000)).astype(np.int64)
    df = spark.createDataFrame(pd.DataFrame({"key": 1, "x": values, "weight": weights}))
    result = entities.sketch_medians(
        df, "key", ["x"], "weight", int(weights.max()), 1_000
    ).first()
    assert result.n == weights.sum()
    assert weights[values < result.x_median].sum() / result.n == pytest.approx(
        0.5, abs=0.007
    )


def test_sample_fraction_preserves_rate_for_rows_with_few_duplicates(spark):
    sample = sampling.sample_fraction(
        spark.range(200_000).select((F.col("id") % 20_000).alias("x")), 0.01
    ).toPandas()
    assert (
        len(sample) == pytest.approx(2_000, rel=0.1)
        and sample.x.value_counts().max() <= 2
    )
