"""Test fitting word vectors on datasets whose document vectors are too large to shuffle."""

import numpy as np
import pytest

from reelwise.matrices import to_matrix
from reelwise.ml import embeddings, factorisation
from reelwise.ml.embeddings import DocumentEmbedder
from reelwise.ml.factorisation import Solver, fit_token_vectors
from reelwise.runtime import create_literal_df
from tests.test_embeddings import COLUMN_PARAMS, cosine_margin, documents


def solve_least_squares(
    ratings: np.ndarray, fixed_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each `ratings` row's optimal vector under MLlib's ALS objective, and its normal-equation matrix."""
    weights, observed = 1 + 10 * ratings, ratings > 0
    penalties = (
        0.3 * observed.sum(axis=1)[:, None, None] * np.eye(fixed_factors.shape[1])
    )
    normal_matrices = (
        np.einsum("rc,ci,cj->rij", weights, fixed_factors, fixed_factors) + penalties
    )
    return (
        np.linalg.solve(
            normal_matrices, ((weights * observed) @ fixed_factors)[..., None]
        )[..., 0],
        normal_matrices,
    )


def test_one_iteration_solves_frequent_tokens_exactly_and_rare_tokens_approximately(
    spark, monkeypatch
):
    monkeypatch.setattr(factorisation, "MAX_BLOCK_COUNTS", 2_000)
    ratings = np.log2(
        1 + np.random.default_rng(1).poisson([0.5] * 10 + [0.01] * 20, (1_200, 30))
    )
    rows = [
        (int(document), int(part), ratings[document, part])
        for document, part in np.argwhere(ratings)
    ]
    ratings_df = create_literal_df(spark, rows, "document int, part int, rating double")
    factor_dfs = (
        fit_token_vectors(
            Solver(4, n_iterations, 10.0, 0.3, 1), ratings_df, len(rows), range(10)
        )
        for n_iterations in (0, 1)
    )
    initial, updated = (
        to_matrix(df.toArrow().sort_by("id")["features"]).astype(float)
        for df in factor_dfs
    )

    optimal, normal_matrices = solve_least_squares(
        ratings.T, solve_least_squares(ratings, initial)[0]
    )
    np.testing.assert_allclose(updated[:10], optimal[:10], atol=1e-4)
    error_before, error_after = (
        np.einsum("ti,tij,tj->t", factors - optimal, normal_matrices, factors - optimal)
        for factors in (initial, updated)
    )
    assert (error_after < error_before / 10).all()


def test_large_input_bypasses_mllib_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "MAX_MLLIB_COUNTS", 100)
    monkeypatch.setattr(factorisation, "MAX_BLOCK_COUNTS", 1_000)
    monkeypatch.setattr(
        embeddings.ALS, "fit", lambda *_: pytest.fail("MLlib was given a large table.")
    )
    rng = np.random.default_rng(1)
    texts = [
        "the " + " ".join(f"{'xy'[n % 2]}{word}" for word in rng.integers(20, size=5))
        for n in range(300)
    ]
    docs_df = documents(spark, *texts, None)
    embedder = DocumentEmbedder(**COLUMN_PARAMS, size=4, passes=4, part_documents=50)
    vectors, repartitioned_vectors = (
        embedder.fit(df).table.orderBy("token").toPandas()
        for df in (docs_df, docs_df.repartition(5))
    )
    topic_vectors = vectors[vectors.token != "the"]
    assert (
        len(vectors) == 41
        and vectors.n.max() == 300
        and cosine_margin(topic_vectors.vector, topic_vectors.token.str[0]) > 1
    )
    assert np.array_equal(
        np.stack(vectors.vector), np.stack(repartitioned_vectors.vector)
    )


def test_many_short_documents_bypass_mllib(spark, monkeypatch):
    monkeypatch.setattr(
        embeddings.ALS, "fit", lambda *_: pytest.fail("MLlib was given many documents.")
    )
    token_exprs = ", ".join(
        f"IF(id % 2 = 0, 'x', 'y') || pmod(hash(id, {position}), 100)"
        for position in range(3)
    )
    docs_df = spark.range(130_000).selectExpr(f"array({token_exprs}) AS tokens")
    vectors = (
        DocumentEmbedder(**COLUMN_PARAMS, size=2, passes=4)
        .fit(docs_df)
        .table.toPandas()
    )
    assert (
        len(vectors) == 200
        and vectors.n.sum() == 390_000
        and cosine_margin(vectors.vector, vectors.token.str[0]) > 1
    )


def test_dense_vector_messages_are_compressed_losslessly():
    vectors = np.random.default_rng(1).standard_normal((2_000, 100), np.float32)
    arrays = [
        vectors,
        vectors[:0],
        vectors[:3].T,
        np.array([np.nan, -0.0]),
        np.arange(5),
        np.array([True, False]),
    ]
    messages = factorisation._to_message_table([(0, 1, arrays)])
    for original, decoded in zip(
        arrays, factorisation._unpack_by_sender(messages)[1], strict=True
    ):
        assert (decoded.dtype, decoded.shape, decoded.tobytes()) == (
            original.dtype,
            original.shape,
            original.tobytes(),
        )
    assert messages.nbytes < 0.86 * vectors.nbytes


@pytest.mark.parametrize("n_words", [2, 300])
def test_reduced_linear_systems_match_mllib_vectors(spark, monkeypatch, n_words):
    # Synthetic texts, both shorter and longer than the vector size. A two-word vocabulary leaves some blocks with no tokens.
    rng = np.random.default_rng(1)
    texts = [
        " ".join(f"w{word % n_words}" for word in rng.zipf(1.3, 1 + n % 12))
        for n in range(200)
    ]
    docs_df = documents(spark, *texts, None)
    embedder = DocumentEmbedder(**COLUMN_PARAMS, size=4, passes=3, part_documents=120)
    expected = embedder.fit(docs_df).table.toArrow().sort_by("token")
    monkeypatch.setattr(embeddings, "MAX_FULL_SYSTEMS", 0)
    monkeypatch.setattr(factorisation, "COUNTS_UNIT", 20)
    monkeypatch.setattr(factorisation, "PASSES_PER_PLAN", 2)
    actual = embedder.fit(docs_df.repartition(3)).table.toArrow().sort_by("token")
    assert (
        actual.drop_columns("vector").to_pylist()
        == expected.drop_columns("vector").to_pylist()
    )
    np.testing.assert_allclose(
        to_matrix(actual["vector"]), to_matrix(expected["vector"]), atol=1e-4
    )


def test_mllib_runs_zero_iterations_with_many_rare_tokens(spark, monkeypatch):
    max_iters, original_fit = [], embeddings.ALS.fit
    monkeypatch.setattr(
        embeddings.ALS,
        "fit",
        lambda als, ratings_df: max_iters.append(als.getMaxIter())
        or original_fit(als, ratings_df),
    )
    docs_df = spark.range(12_000).selectExpr(
        "array(IF(id % 2 = 0, 'x', 'y'), IF(id % 2 = 0, 'x', 'y') || id) AS tokens"
    )
    vectors = (
        DocumentEmbedder(**COLUMN_PARAMS, size=2, passes=3)
        .fit(docs_df)
        .table.toPandas()
    )
    assert (
        max_iters == [0]
        and len(vectors) == 12_002
        and cosine_margin(vectors.vector, vectors.token.str[0]) > 1
    )
