"""Test word vectors: vocabulary coverage, embedding quality, and the document embeddings built from them."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelwise.jobs import features, features_sql
from reelwise.ml import embeddings
from reelwise.ml.embeddings import DocumentEmbedder, DocumentEmbedderModel
from reelwise.plans.catalogue import read_cohort
from reelwise.plans.features import embedding_recipes, tokenize, with_text_vectors
from reelwise.runtime import create_literal_df
from reelwise.sources.models import load_model, save_model
from tests.support import (
    append_input_file,
    assert_same_rows,
    get_physical_plan,
    read_input,
    collect_sorted_rows,
    run_sql,
    settings,
)

COLUMN_PARAMS = {"input_col": "tokens", "output_col": "out"}


def documents(spark, *texts: str | None):
    rows = [(n, text and text.split()) for n, text in enumerate(texts)]
    return create_literal_df(spark, rows, "n int, tokens array<string>")


def collect_outputs(model, df) -> list[list[float]]:
    return [
        vector
        for _, vector in collect_sorted_rows(model.transform(df).select("n", "out"))
    ]


def cosine_margin(vectors: pd.Series, groups: pd.Series) -> float:
    """Return the mean within-group minus the mean between-group cosine similarity of the centred vectors."""
    centred = np.stack(vectors) - np.stack(vectors).mean(axis=0)
    normalized = pd.DataFrame(centred / np.linalg.norm(centred, axis=1, keepdims=True))
    within_sum = (normalized.groupby(groups.to_numpy()).sum() ** 2).to_numpy().sum()
    n_within = (groups.value_counts() ** 2).sum()
    between_mean = ((normalized.sum() ** 2).sum() - within_sum) / (
        len(normalized) ** 2 - n_within
    )
    return (within_sum - len(normalized)) / (n_within - len(normalized)) - between_mean


def test_embedding_is_mean_of_known_token_vectors_via_broadcast_or_join(
    spark, monkeypatch, many_partitions, tmp_path
):
    model = DocumentEmbedder(**COLUMN_PARAMS, size=4, passes=2).fit(
        documents(spark, "a b c", "c d e e", "c a")
    )
    vectors = {token: vector for token, _, vector in model.table.collect()}
    docs_df = documents(spark, "a b d d", "d zz d b a zz", "zz", " ", None, "c")
    broadcast_outputs = collect_outputs(model, docs_df)
    assert broadcast_outputs == [
        *[np.mean([vectors[t] for t in "abdd"], axis=0).tolist()] * 2,
        *[[0] * 4] * 3,
        vectors["c"],
    ]
    assert "Exchange" not in get_physical_plan(model.transform(docs_df))

    save_model([model], str(tmp_path), "embedding")
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_TOKENS", 2)
    reloaded = load_model(spark, str(tmp_path), "embedding")
    assert collect_outputs(
        reloaded, docs_df
    ) == broadcast_outputs and "SortMergeJoin" in get_physical_plan(
        reloaded.transform(docs_df)
    )


def test_unseen_tokens_are_ignored_with_large_vocabulary(spark):
    vectors_df = spark.range(1_000_000).selectExpr(
        "'word' || id AS token", "1L AS n", "array(id + 1D, 1D) AS vector"
    )
    docs_df = documents(
        spark,
        *(f"unseen{n}" for n in range(1_000)),
        *(f"word{997 * n} unseen" for n in range(1_000)),
    )
    expected = [[0, 0]] * 1_000 + [[997 * n + 1, 1] for n in range(1_000)]
    assert (
        collect_outputs(
            DocumentEmbedderModel(vectors_df, **COLUMN_PARAMS, size=2), docs_df
        )
        == expected
    )


def test_skewed_token_is_split_into_parts_for_fitting(
    spark, monkeypatch, many_partitions
):
    rng = np.random.default_rng(1)
    max_part_sizes = []
    original_fit = embeddings.ALS.fit

    def spy_fit(als, ratings_df):
        max_part_sizes.append(
            ratings_df.groupBy("part").count().agg(F.max("count")).first()[0]
        )
        return original_fit(als, ratings_df)

    monkeypatch.setattr(embeddings.ALS, "fit", spy_fit)
    texts = [
        "the " + " ".join(f"{'xy'[n % 2]}{word}" for word in rng.integers(20, size=5))
        for n in range(300)
    ]
    vectors = (
        DocumentEmbedder(**COLUMN_PARAMS, size=4, part_documents=50)
        .fit(documents(spark, *texts))
        .table.toPandas()
    )
    topic_vectors = vectors[vectors.token != "the"]
    assert len(vectors) == 41 and vectors.n.max() == 300 and max_part_sizes[0] < 80
    assert cosine_margin(topic_vectors.vector, topic_vectors.token.str[0]) > 1


def test_supports_single_token_vocabulary(spark):
    (vector,) = collect_outputs(
        DocumentEmbedder(**COLUMN_PARAMS, passes=1).fit(documents(spark, "a", "a a")),
        documents(spark, "a"),
    )
    assert len(vector) == 100 and np.isfinite(vector).all() and any(vector)


def test_saved_vectors_cover_all_training_tokens_and_embed_new_requests(
    spark, awkward_dir, tmp_path
):
    vectors_table = features.word_vectors(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        vectors_table.drop_columns("vector"),
        run_sql(features_sql.TRAINING_TOKEN_COUNTS, awkward_dir),
    )
    vectors = (
        read_input(tmp_path, "word_vectors")
        .to_pandas()
        .set_index(["column_name", "token"])
        .vector
    )
    assert (
        np.stack(vectors).shape == (len(vectors_table), 100)
        and np.isfinite(np.stack(vectors)).all()
    )

    requests = [
        {"request_id": 1, "overview": "The unseen CAFE!", "keywords": "A B-unseen"},
        {"request_id": 2},
    ]
    append_input_file(tmp_path, "movie_requests", requests * 2)
    actual = collect_sorted_rows(
        features.request_embeddings(spark, str(tmp_path), str(tmp_path))
    )
    assert actual == [
        (
            1,
            list((vectors["overview", "the"] + vectors["overview", "cafe"]) / 2),
            list(vectors["keywords", "A B"]),
        ),
        (2, [0] * 100, list(vectors["keywords", "None"])),
    ]


def test_held_out_rows_and_labels_do_not_leak_into_vectors(spark, small_dir, tmp_path):
    before = features.document_embeddings(spark, small_dir)
    splits = dict(before.select("row_id", "split").collect())
    movies = read_input(small_dir, "movies").to_pylist()
    overrides = {
        "train": {"vote_average": 1.0},
        "test": {"overview": "unseen words", "keywords": "unseen"},
        None: {},
    }
    append_input_file(
        tmp_path,
        "movies",
        [row | overrides[splits.get(row["row_id"])] for row in reversed(movies)],
    )
    after = features.document_embeddings(spark, str(tmp_path))
    before, after = (
        [row[2:] for row in collect_sorted_rows(df.where("split = 'train'"))]
        for df in (before, after)
    )
    # MLlib sums task results in completion order, which can cause small floating-point differences.
    np.testing.assert_allclose(before, after, atol=1e-5)


def test_tokens_and_movies_in_same_genre_have_similar_vectors(spark, large_dir):
    vectors_df = features.word_vectors(spark, large_dir)
    cohort_df = tokenize(read_cohort(spark, large_dir), embedding_recipes())
    movies = with_text_vectors(cohort_df, vectors_df).toArrow().to_pandas()
    movies["genre"] = movies.genres.str.split("-").str[0]
    train = movies[movies.split == "train"].set_index(["row_id", "genre"])
    for text_col, column_vectors in (
        vectors_df.toArrow().to_pandas().groupby("column_name")
    ):
        occurrences = (
            train[f"{text_col}_tokens"]
            .explode()
            .rename("token")
            .reset_index()
            .drop_duplicates()
        )
        vector_by_token = column_vectors.set_index("token").vector
        frequent_counts = pd.crosstab(occurrences.token, occurrences.genre).loc[
            lambda counts: counts.sum(axis=1) >= 10
        ]
        majority_genres = frequent_counts.idxmax(axis=1)[
            2 * frequent_counts.max(axis=1) > frequent_counts.sum(axis=1)
        ]
        row_ids_by_token = occurrences.groupby("token").row_id.agg(frozenset)[
            frequent_counts.index
        ]
        assert (
            row_ids_by_token.groupby(
                vector_by_token[frequent_counts.index].map(np.ndarray.tobytes)
            )
            .nunique()
            .max()
            == 1
        )
        assert (
            cosine_margin(vector_by_token[majority_genres.index], majority_genres) > 0.1
        )
        assert (
            cosine_margin(movies[f"{text_col}_vector"], movies.genre)
            > {"overview": 0.05, "keywords": 0.01}[text_col]
        )


def test_fit_does_not_broadcast_counts_or_vectors(spark, monkeypatch, tmp_path):
    plans = []
    original_fit = embeddings.ALS.fit
    original_materialize = embeddings.materialize
    monkeypatch.setattr(
        embeddings.ALS,
        "fit",
        lambda als, ratings_df: plans.append(get_physical_plan(ratings_df))
        or original_fit(als, ratings_df),
    )
    monkeypatch.setattr(
        embeddings,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    # Spark derives all downstream size estimates from the size of this file.
    documents(spark, "a b c", "c d e e", "c a").write.parquet(str(tmp_path / "texts"))
    DocumentEmbedder(**COLUMN_PARAMS, size=2, passes=1).fit(
        spark.read.parquet(str(tmp_path / "texts"))
    )
    for plan in plans[-2:]:
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_documents_with_only_broadcast_tokens_are_not_shuffled(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_TOKENS", 1)
    vectors_df = create_literal_df(
        spark,
        [("common", 9, [1.0, 2.0]), ("rare", 1, [3.0, 6.0])],
        embeddings.WORD_VECTORS,
    )
    docs_df = documents(spark, *["common"] * 40, "common rare").repartition(1)
    embedded_df = DocumentEmbedderModel(vectors_df, **COLUMN_PARAMS, size=2).transform(
        docs_df
    )
    *common_rows, mixed_row = sorted(
        embedded_df.select("n", "out", F.spark_partition_id().alias("task")).collect()
    )
    assert [row.out for row in common_rows] == [[1, 2]] * 40 and mixed_row.out == [2, 4]
    assert len({row.task for row in common_rows}) == 1


def total_shuffle_write_bytes(plan_node) -> int:
    """Return the shuffle bytes written by an executed plan node and all its descendants."""
    metric = plan_node.metrics().get("shuffleBytesWritten")
    children = plan_node.children()
    child_bytes = sum(
        total_shuffle_write_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_rare_token_vectors_are_shuffled_compactly_and_losslessly(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_TOKENS", 1)
    vectors = np.random.default_rng(1).standard_normal((1_000, 100))
    vectors[10:] = vectors[10:].astype(np.float32)
    vectors = np.rint(vectors / embeddings.RESOLUTION) * embeddings.RESOLUTION
    vectors_df = create_literal_df(
        spark,
        [(f"w{n}", 1, vector) for n, vector in enumerate(vectors.tolist())],
        embeddings.WORD_VECTORS,
    )
    docs_df = documents(spark, *(f"w{n} unseen w{n + 500}" for n in range(500)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        embedded_df = DocumentEmbedderModel(
            vectors_df, **COLUMN_PARAMS, size=100
        ).transform(docs_df)
        rows = sorted(embedded_df.collect())
    assert np.array_equal(
        [row.out for row in rows], (vectors[:500] + vectors[500:]) / 2
    )
    assert (
        total_shuffle_write_bytes(embedded_df._jdf.queryExecution().executedPlan())
        < 1.3 * vectors.nbytes
    )


def test_selects_most_frequent_tokens_without_shuffling_other_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "MAX_BROADCAST_TOKENS", 100)
    vector_expr = (
        "transform(sequence(1, 100), place -> sin(100 * id + place)) AS vector"
    )
    vectors_df = (
        spark.range(1_000, numPartitions=10)
        .selectExpr("'w' || id AS token", "id AS n", vector_expr)
        .localCheckpoint()
    )
    collected_dfs = []
    original_to_arrow = type(vectors_df).toArrow
    monkeypatch.setattr(
        type(vectors_df),
        "toArrow",
        lambda df: collected_dfs.append(df) or original_to_arrow(df),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        broadcast_vocab, is_complete = DocumentEmbedderModel(
            vectors_df, **COLUMN_PARAMS, size=100
        )._broadcast_commonest()
    assert (
        broadcast_vocab.value[0].to_pylist() == [f"w{n}" for n in range(999, 899, -1)]
        and not is_complete
    )
    assert (
        sum(
            total_shuffle_write_bytes(df._jdf.queryExecution().executedPlan())
            for df in collected_dfs
        )
        < 160_000
    )
