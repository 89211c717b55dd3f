"""Test encoders on worked examples, and how the feature jobs handle new rows."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from reelwise.jobs import features, features_sql, sampling_sql
from reelwise.ml.embeddings import DocumentEmbedder
from reelwise.ml.encoders import CategoryEncoder, RangeScaler
from reelwise.ml.text import TextTokenizer, TfIdf, WordIndexer
from reelwise.runtime import create_literal_df
from reelwise.sources.models import has_model
from tests.support import (
    append_input_file,
    assert_same_rows,
    copy_tables,
    make_movie,
    latest_version_path,
    run_sql,
)

TOKENIZER = TextTokenizer(input_col="text", output_col="tokens")


def texts(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "text string")


def collect_outputs(model, df):
    return [row.out for row in model.transform(df).collect()]


def fit_text_pipeline(spark, stage, *documents, **params):
    return Pipeline(
        stages=[TOKENIZER, stage(input_col="tokens", output_col="out", **params)]
    ).fit(texts(spark, *documents))


def test_category_exactly_at_threshold_is_rare(spark):
    model = CategoryEncoder(input_col="text", output_col="out", min_share=0.1).fit(
        texts(spark, *["en"] * 9, "fr", None)
    )
    assert model.settings.labels == ["OTROS", "en"]
    assert collect_outputs(model, texts(spark, "en", "fr", "unseen", None)) == [
        [0, 1],
        [1, 0],
        [1, 0],
        [1, 0],
    ]


def test_rare_list_elements_are_counted_together(spark):
    model = CategoryEncoder(input_col="text", output_col="out", delimiter="-").fit(
        texts(spark, "A")
    )
    assert collect_outputs(model, texts(spark, "A-x-y", "A-A")) == [[1, 2], [2, 0]]


def test_all_values_map_to_other_without_frequent_categories(spark):
    model = CategoryEncoder(input_col="text", output_col="out").fit(texts(spark, None))
    assert collect_outputs(model, texts(spark, "en", None)) == [[1], [1]]


def test_scaler_does_not_clip_and_maps_constant_feature_to_zero(spark):
    schema = "a int, b array<double>"
    model = RangeScaler(input_cols=["a", "b"], output_col="out").fit(
        create_literal_df(spark, [(1, [5]), (5, [5])], schema)
    )
    assert collect_outputs(
        model, create_literal_df(spark, [(7, [5]), (0, [7])], schema)
    ) == [[1.5, 0], [-0.25, 2]]


def test_scaled_features_are_null_without_training_rows(spark, small_dir, tmp_path):
    test_row_id = run_sql(
        f"{sampling_sql.TRAINING_COHORT} WHERE split = 'test'", small_dir
    )["row_id"][0].as_py()
    append_input_file(tmp_path, "movies", [make_movie(test_row_id)])
    assert tuple(features.scale_numeric_features(spark, str(tmp_path)).first()) == (
        test_row_id,
        "test",
        *[None] * 4,
    )


def test_tfidf_weights(spark):
    model = fit_text_pipeline(spark, TfIdf, "aa aa bb", "aa cc", "bb")
    assert model.stages[1].settings.idf == pytest.approx([1.287682, 1.287682, 1.693147])
    expected = [[0.894427, 0.447214, 0], [0.605349, 0, 0.795961], [0, 0, 0]]
    np.testing.assert_allclose(
        collect_outputs(model, texts(spark, "aa bb aa", "aa cc zz", "zz")),
        expected,
        atol=1e-6,
    )


def test_word_indexer_ranks_by_frequency_and_skips_unknown_words(spark):
    model = fit_text_pipeline(spark, WordIndexer, "a a a b b c", max_words=2, length=3)
    assert collect_outputs(model, texts(spark, "", "c b a z", "z", "a a b b")) == [
        [0, 0, 0],
        [0, 2, 1],
        [0, 0, 0],
        [1, 2, 2],
    ]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [(TfIdf, []), (WordIndexer, [0] * 100), (DocumentEmbedder, [0.0] * 100)],
)
def test_blank_training_text_produces_empty_vocabulary(spark, stage, expected):
    assert collect_outputs(
        fit_text_pipeline(spark, stage, "", None), texts(spark, "word")
    ) == [expected]


def test_request_features_match_cohort_features_for_same_movies(
    spark, awkward_dir, tmp_path
):
    copy_tables(awkward_dir, tmp_path, "movies", "stop_words", "ascii_folds")
    column_mapping = {
        "row_id": "request_id",
        "year": "release_year",
        "month": "release_month",
    }
    cohort = (
        run_sql(sampling_sql.TRAINING_COHORT, awkward_dir)
        .rename_columns(column_mapping)
        .to_pylist()
    )
    requests = [{**row, "submitted_at": datetime(2021, 1, 1)} for row in cohort]
    append_input_file(
        tmp_path,
        "movie_requests",
        [
            *requests,
            *requests,
            {**requests[0], "request_id": -1, "budget": float("nan")},
        ],
    )
    expected = (
        run_sql(features_sql.MOVIE_FEATURES, awkward_dir)
        .drop_columns("split")
        .rename_columns({"row_id": "request_id"})
    )
    assert_same_rows(
        features.request_features(spark, str(tmp_path)).toArrow(), expected
    )


def test_saved_word_index_encodes_new_text(spark, small_dir, tmp_path):
    assert not has_model(spark, str(tmp_path), "overview_word_index")
    sequences = features.overview_sequences(spark, small_dir, str(tmp_path)).toPandas()
    index_model = PipelineModel.load(
        str(latest_version_path(tmp_path / "overview_word_index.model"))
    )
    joined = pd.merge(
        sequences,
        index_model.transform(
            spark.read.parquet(f"{small_dir}/movies.parquet")
        ).toPandas(),
        on="row_id",
    )
    assert (np.stack(joined.token_ids) == np.stack(joined.overview_block)).all()
