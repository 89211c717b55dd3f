"""Check statistical hypothesis tests against worked examples and an in-memory reference implementation."""

import math

import numpy as np
import pytest

from reelwise.jobs import sampling, segments_sql, users_sql
from reelwise.operators import group_tests
from reelwise.plans.plans_sql import CATALOGUE_CTE
from reelwise.runtime import create_literal_df
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql


def create_grouped_df(spark, *samples):
    return create_literal_df(
        spark,
        [(group, x) for group, sample in enumerate(samples) for x in sample],
        "group int, x double",
    )


def load_segmented_users(folder):
    profiles = run_sql(users_sql.USER_PROFILES, folder).to_pandas()
    return profiles.merge(run_sql(segments_sql.USER_SEGMENTS, folder).to_pandas())


@pytest.fixture(scope="module")
def users(awkward_dir):
    return load_segmented_users(awkward_dir)


def test_kruskal_wallis_on_non_overlapping_groups(spark):
    result = group_tests.kruskal_wallis(
        create_grouped_df(spark, [1, 2, 3], [4, 5, 6], [7, 8, 9]), ["x"], "group"
    ).first()
    assert result[1:] == pytest.approx((7.2, 2, 0.027324), abs=1e-6)


def test_compare_tables_with_ties(spark):
    result = group_tests.compare_tables(
        create_grouped_df(spark, [1, 1, 2]), create_grouped_df(spark, [2, 3, 3]), ["x"]
    ).first()
    assert (result.h, result.p_value) == pytest.approx(
        (3.333333, 0.067889), abs=1e-6
    ) and not result.different


def test_statistics_are_null_for_constant_values_or_single_group(spark):
    constant_df = create_grouped_df(spark, [0.1] * 3, [0.1] * 7)
    assert collect_sorted_rows(
        group_tests.kruskal_wallis(constant_df, ["x"], "group")
    ) == [("x", None, 1, None)]
    assert collect_sorted_rows(
        group_tests.kruskal_wallis(create_grouped_df(spark, [1, 2]), ["x"], "group")
    ) == [("x", None, 0, None)]
    assert collect_sorted_rows(
        group_tests.compare_groups_to_population(constant_df, ["x"], "group")
    )[0] == (0, "x", None, None, None)


def test_tukey_hsd_on_non_overlapping_groups(spark):
    pairs = group_tests.pairwise_tukey_hsd(
        create_grouped_df(spark, [1, 2, 3], [4, 5, 6], [7, 8, 9]), ["x"], "group"
    )
    pairs = pairs.toPandas().sort_values(["group_a", "group_b"])
    assert pairs.mean_diff.tolist() == [3, 6, 3] and pairs.different.all()
    assert pairs.p_adj.tolist() == pytest.approx([0.0242, 0.0008, 0.0242], abs=1e-4)
    assert (pairs.ci_upper - pairs.mean_diff).tolist() == pytest.approx(
        [2.505] * 3, abs=1e-3
    )


@pytest.mark.parametrize(
    ("samples", "advice"),
    [
        (([1, 2, 3], [1, 2, 4], [17, 18, 19]), (3, 2, 2 / 3, True)),
        (([1, 2, 3], [3, 4, 5], [5, 6, 7]), (3, 1, 1 / 3, False)),
        (([0.1] * 3, [0.7] * 3), (1, 0, 0.0, False)),
        (([1], [2]), (1, 0, 0.0, False)),
        (([1, 2],), (0, 0, None, False)),
    ],
)
def test_recommend_variables_uses_fraction_of_significant_pairs(spark, samples, advice):
    pairs = group_tests.pairwise_tukey_hsd(
        create_grouped_df(spark, *samples), ["x"], "group"
    )
    assert collect_sorted_rows(group_tests.recommend_variables(pairs, ["x"])) == [
        ("x", *advice)
    ]


def test_split_distribution_check(spark, awkward_dir):
    by_split = (
        run_sql(f"WITH {CATALOGUE_CTE} FROM cohort", awkward_dir)
        .to_pandas()
        .groupby("split")
    )
    rows = sampling.split_distribution_check(spark, awkward_dir).collect()
    expected = [
        brute_force.kruskal_statistic(*(sample for _, sample in by_split[row.variable]))
        for row in rows
    ]
    assert len(rows) == 5 and [row.h for row in rows] == pytest.approx(expected)
