"""Test tiled top-k search against a brute-force reference."""

from operator import mul

import numpy as np
import pytest

from reelwise.llm.top_k import top_k_inner_products
from reelwise.runtime import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (sum(map(mul, query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        ranked = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), candidate_id)
            for score, candidate_id in scores
        )
        hits += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], start=1)
        ]
    return hits


def create_vectors_df(spark, rows, element_type="bigint"):
    return create_literal_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(("tile_rows", "k"), [(10_000, 5), (25, 5), (60, 70)])
def test_tiled_search_is_exact_and_breaks_ties_by_smaller_id(spark, tile_rows, k):
    matrix = np.random.default_rng(1).integers(-3, 4, (300, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), start=-50))
    hits_df = top_k_inner_products(
        create_vectors_df(spark, rows[::4]),
        create_vectors_df(spark, rows),
        k,
        tile_rows=tile_rows,
        fan_in=3,
    )
    assert collect_sorted_rows(hits_df) == brute_force_top_k(rows[::4], rows, k)
    assert "Broadcast" not in get_physical_plan(
        hits_df
    ) and "Cartesian" not in get_physical_plan(hits_df)


def test_large_values_and_mismatched_lengths_are_scored_exactly(spark):
    rows = list(
        enumerate(
            [
                [2**30, 1],
                [2**30, 2],
                [2**30, 3],
                [2**62, 0],
                [-(2**62)],
                [1],
                [],
                [0, 1] + [5] * 5000,
            ]
        )
    )
    assert collect_sorted_rows(
        top_k_inner_products(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 9
        )
    ) == brute_force_top_k(rows, rows, 9)


def test_drops_invalid_rows_and_removes_duplicates(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [2.0, -0.25]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        create_vectors_df(spark, [*valid_rows, *invalid_rows, *valid_rows], "float")
    )
    assert collect_sorted_rows(top_k_inner_products(df, df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_empty_input_or_excluded_self_match_returns_no_hits(spark):
    single_row_df = create_vectors_df(spark, [(1, [2])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        top_k_inner_products(*inputs, 3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )
    assert collect_sorted_rows(
        top_k_inner_products(single_row_df, single_row_df, 3, exclude_own_id=False)
    ) == [(1, 1, 1, 4)]
