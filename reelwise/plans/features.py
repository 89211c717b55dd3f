"""Feature engineering for movie classification. All estimators are fitted on training rows only."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.lists import DELIMITER, array_literal
from reelwise.functions.text import SEQUENCE_WORD_PATTERN
from reelwise.ml.embeddings import DocumentEmbedder, DocumentEmbedderModel
from reelwise.ml.encoders import CategoryEncoder, CategoryEncoderModel, RangeScaler
from reelwise.ml.text import TextTokenizer, TfIdf, TfIdfModel, WordIndexer
from reelwise.operators.relational import is_complete, union_all
from reelwise.plans.catalogue import read_cohort, filter_train_rows
from reelwise.runtime import (
    run_concurrently,
    materialize,
    repartition_if_small,
    materialize_parquet,
)
from reelwise.sources.word_lists import read_ascii_folds, read_stop_words

NUMERIC_FEATURES = ["year", "month", "budget", "runtime"]
# Maps each feature block's array column to the prefix of its feature names.
FEATURE_BLOCKS = {
    "genre_block": "genre",
    "language_block": "original_language",
    "overview_block": "overview",
    "keywords_block": "keywords",
}
REQUEST_FIELDS = [
    "genres",
    "overview",
    "release_year",
    "release_month",
    "budget",
    "runtime",
]
FULL_CLEANING_STEPS = ("normalise", "remove_stop_words", "fold_accents")

GENRE_ENCODER = CategoryEncoder(
    input_col="genres", output_col="genre_block", delimiter=DELIMITER, min_share=0.05
)
LANGUAGE_ENCODER = CategoryEncoder(
    input_col="original_language", output_col="language_block", min_share=0.10
)

# The (tokenizer, encoder) pair that converts a text column to a feature block.
type TextRecipe = tuple[TextTokenizer, Estimator]

_overview_tokenizer = partial(
    TextTokenizer, input_col="overview", output_col="overview_tokens"
)
_keyword_tokenizer = partial(
    TextTokenizer, input_col="keywords", output_col="keywords_tokens", missing="None"
)
_OVERVIEW_BLOCK_COLS = {"input_col": "overview_tokens", "output_col": "overview_block"}
_KEYWORDS_BLOCK_COLS = {"input_col": "keywords_tokens", "output_col": "keywords_block"}


def overview_words(
    spark: SparkSession, folder: str, pattern: str = "[^ ]+"
) -> TextTokenizer:
    """Build a tokenizer that cleans overviews using the stop words and accent map in `folder`, then matches `pattern`."""
    stop_words = read_stop_words(spark, folder)
    ascii_folds = read_ascii_folds(spark, folder)
    return _overview_tokenizer(
        steps=FULL_CLEANING_STEPS,
        stop_words=stop_words,
        folds=ascii_folds,
        pattern=pattern,
    )


def keyword_phrase_tokenizer(lower: bool = False) -> TextTokenizer:
    """Build a tokenizer that splits keyword lists into phrases. A missing list becomes the single phrase 'None'."""
    return _keyword_tokenizer(steps=["lower"] if lower else [], delimiter=DELIMITER)


def overview_tfidf_recipe(spark: SparkSession, folder: str) -> TextRecipe:
    """Return the TF-IDF recipe for the 100 most frequent cleaned overview words of two or more characters."""
    return overview_words(spark, folder, "[^ ]{2,}"), TfIdf(**_OVERVIEW_BLOCK_COLS)


def keyword_tfidf_recipe() -> TextRecipe:
    """Return the TF-IDF recipe for the 100 most frequent keyword phrases."""
    return keyword_phrase_tokenizer(lower=True), TfIdf(**_KEYWORDS_BLOCK_COLS)


def overview_sequence_recipe(spark: SparkSession, folder: str) -> TextRecipe:
    """Return the recipe that encodes a cleaned overview as its last 100 word IDs, each below 10,000."""
    return overview_words(spark, folder, "[^ _]+"), WordIndexer(
        **_OVERVIEW_BLOCK_COLS, max_words=9_999
    )


def keyword_sequence_recipe() -> TextRecipe:
    """Return the recipe that encodes a keyword list as its last 100 word IDs, each below 7,000."""
    return _keyword_tokenizer(
        steps=["lower"], pattern=SEQUENCE_WORD_PATTERN
    ), WordIndexer(**_KEYWORDS_BLOCK_COLS, max_words=6_999)


def tfidf_recipes(spark: SparkSession, folder: str) -> list[TextRecipe]:
    """Return the TF-IDF recipes for overviews and keywords."""
    return [overview_tfidf_recipe(spark, folder), keyword_tfidf_recipe()]


def embedding_recipes() -> list[TextRecipe]:
    """Return the 100-dimensional embedding recipes for overviews and keywords. Stop words are kept for context."""
    return [
        (
            _overview_tokenizer(steps=["normalise"]),
            DocumentEmbedder(**_OVERVIEW_BLOCK_COLS),
        ),
        (keyword_phrase_tokenizer(), DocumentEmbedder(**_KEYWORDS_BLOCK_COLS)),
    ]


def fit_word_vectors(train_df: DataFrame) -> DataFrame:
    """Fit word vectors on rows tokenized by `embedding_recipes`, returning `n` and `vector` per `column_name` and token."""
    recipes = embedding_recipes()
    models = run_concurrently(
        train_df.sparkSession,
        *(partial(embedder.fit, train_df) for _, embedder in recipes),
    )
    names = (
        F.lit(tokenizer.settings.input_col).alias("column_name")
        for tokenizer, _ in recipes
    )
    return union_all(
        [model.table.select(name, "*") for name, model in zip(names, models)]
    )


def with_text_vectors(tokenized: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Add `overview_vector` and `keywords_vector`, using word vectors in the format returned by `fit_word_vectors`."""
    for tokenizer, embedder in embedding_recipes():
        text_col = tokenizer.settings.input_col
        settings = embedder.settings
        column_vectors = word_vectors.filter(F.col("column_name") == text_col)
        model = DocumentEmbedderModel(
            column_vectors,
            input_col=settings.input_col,
            output_col=f"{text_col}_vector",
            size=settings.size,
        )
        tokenized = model.transform(tokenized)
    return tokenized


def build_block_encoders(recipes: Sequence[TextRecipe]) -> list[Estimator]:
    """Return the estimator for each of the `FEATURE_BLOCKS`, in order."""
    return [GENRE_ENCODER, LANGUAGE_ENCODER, *(encoder for _, encoder in recipes)]


def tokenize(cohort: DataFrame, recipes: Sequence[TextRecipe]) -> DataFrame:
    """Replace the cohort's text columns with tokens, materializing the result so later fits do not repeat the cleaning."""
    tokenizers = [tokenizer for tokenizer, _ in recipes]
    text_cols = [tokenizer.settings.input_col for tokenizer in tokenizers]
    projected = cohort.select(
        "row_id",
        "split",
        "label",
        "genres",
        "original_language",
        *NUMERIC_FEATURES,
        *text_cols,
    )
    return materialize(
        PipelineModel(tokenizers)
        .transform(repartition_if_small(projected))
        .drop(*text_cols)
    )


def fit_encoding(
    train_df: DataFrame, recipes: Sequence[TextRecipe], scale_blocks: bool = True
) -> PipelineModel:
    """Fit a pipeline on tokenized rows that adds the `FEATURE_BLOCKS` and the scaled `features` column.

    `features` contains the `NUMERIC_FEATURES`, followed by all feature blocks if `scale_blocks` is true.
    """
    estimators = build_block_encoders(recipes)
    block_models = run_concurrently(
        train_df.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators),
    )
    if scale_blocks:
        scaler = RangeScaler(input_cols=[*NUMERIC_FEATURES, *FEATURE_BLOCKS]).fit(
            PipelineModel(block_models).transform(train_df)
        )
    else:
        scaler = RangeScaler(input_cols=NUMERIC_FEATURES).fit(train_df)
    return PipelineModel([*block_models, scaler])


def encode_cohort(
    spark: SparkSession,
    folder: str,
    recipes: Sequence[TextRecipe] | None = None,
    scale_blocks: bool = True,
) -> tuple[DataFrame, PipelineModel]:
    """Return the encoded cohort and a pipeline that applies the same encoding to raw movies. Defaults to TF-IDF recipes."""
    recipes = recipes or tfidf_recipes(spark, folder)
    tokenized = tokenize(read_cohort(spark, folder), recipes)
    feature_pipeline = fit_encoding(filter_train_rows(tokenized), recipes, scale_blocks)
    feature_cols = ["features"] if scale_blocks else ["features", *FEATURE_BLOCKS]
    encoded = feature_pipeline.transform(tokenized).select(
        "row_id", "split", "label", *feature_cols
    )
    return encoded, PipelineModel(
        [*(tokenizer for tokenizer, _ in recipes), *feature_pipeline.stages]
    )


def read_feature_table(
    spark: SparkSession, folder: str, feature_set: str = "tfidf"
) -> DataFrame:
    """Materialize the cohort's `row_id`, `split`, `label` and `features` for the 'tfidf' or 'embedding' feature set."""
    if feature_set not in ("tfidf", "embedding"):
        raise ValueError(
            f"The feature set is 'tfidf' or 'embedding', not {feature_set!r}."
        )
    encoded, _ = encode_cohort(
        spark, folder, embedding_recipes() if feature_set == "embedding" else None
    )
    # TF-IDF features are mostly zeros, which compress well with Parquet's run-length encoding.
    return materialize_parquet(encoded)


def get_feature_names(model: PipelineModel) -> dict[str, list[str]]:
    """Return the feature names in each block of a fitted TF-IDF pipeline."""
    encoder_settings = (
        stage.settings
        for stage in model.stages
        if isinstance(stage, CategoryEncoderModel | TfIdfModel)
    )
    return {
        settings.output_col: [
            f"{FEATURE_BLOCKS[settings.output_col]}_{label}"
            for label in settings.labels
        ]
        for settings in encoder_settings
    }


def explode_nonzero_features(
    encoded: DataFrame, model: PipelineModel, *passthrough_cols: str
) -> DataFrame:
    """Explode `features` to one row per `feature` with a non-zero `scaled` value, keeping `passthrough_cols`."""
    names = [
        *NUMERIC_FEATURES,
        *(name for block in get_feature_names(model).values() for name in block),
    ]
    exploded = encoded.select(
        *passthrough_cols, F.posexplode_outer("features").alias("position", "scaled")
    )
    feature = F.get(array_literal(names, "string"), "position").alias("feature")
    return exploded.filter(F.col("scaled") != 0).select(
        *passthrough_cols, feature, "scaled"
    )


def filter_encodable_requests(requests: DataFrame) -> DataFrame:
    """Keep the movie requests that have all `REQUEST_FIELDS` and rename their columns to match the cohort."""
    complete_requests = requests.filter(is_complete(requests, REQUEST_FIELDS))
    return complete_requests.withColumnsRenamed(
        {"request_id": "row_id", "release_year": "year", "release_month": "month"}
    )
