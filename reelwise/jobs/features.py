"""Jobs that build individual and assembled classification features. All are fitted on the training split."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.lists import array_literal, replace_unknown_categories
from reelwise.ml.encoders import RangeScaler
from reelwise.operators.relational import stack
from reelwise.plans import features
from reelwise.plans.catalogue import read_cohort, filter_train_rows
from reelwise.plans.features import (
    NUMERIC_FEATURES,
    TextRecipe,
    explode_nonzero_features,
)
from reelwise.runtime import resolve_output_folder
from reelwise.sources.models import load_model, save_model
from reelwise.sources.tables import read_table, write_table


def encode_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each cohort movie's genres, collapsing rare genres (at most 5% of training occurrences) into one."""
    cohort = read_cohort(spark, input_dir)
    model = features.GENRE_ENCODER.fit(filter_train_rows(cohort))
    collapsed = cohort.withColumn(
        "collapsed", replace_unknown_categories(F.col("genres"), model.settings.labels)
    )
    return collapsed.select("row_id", stack(model.counts(), "genre", "n"), "collapsed")


def encode_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the cohort's languages, collapsing rare languages (at most 10% of training rows) into one."""
    cohort = read_cohort(spark, input_dir)
    flags = features.LANGUAGE_ENCODER.fit(filter_train_rows(cohort)).counts()
    exploded = cohort.select(
        "row_id", F.posexplode(F.array(*flags.values())).alias("language_no", "flag")
    )
    language = F.get(array_literal(flags, "string"), "language_no").alias("language")
    return exploded.select("row_id", language, "language_no", "flag")


def scale_numeric_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale year, month, budget and runtime using the training range, without clipping."""
    cohort = read_cohort(spark, input_dir)
    scaler = RangeScaler(input_cols=NUMERIC_FEATURES).fit(filter_train_rows(cohort))
    scaled_cols = (
        F.col("features")[index].alias(f"{name}_scaled")
        for index, name in enumerate(NUMERIC_FEATURES)
    )
    return scaler.transform(cohort).select("row_id", "split", *scaled_cols)


def overview_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each cohort movie's TF-IDF weights for the 100 most frequent overview words."""
    return _compute_tfidf(
        read_cohort(spark, input_dir), features.overview_tfidf_recipe(spark, input_dir)
    )


def keyword_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each cohort movie's TF-IDF weights for the 100 most frequent keyword phrases."""
    return _compute_tfidf(
        read_cohort(spark, input_dir), features.keyword_tfidf_recipe()
    )


def overview_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode cleaned overviews as sequences of 100 token ids and save the `overview_word_index` model for new text."""
    recipe = features.overview_sequence_recipe(spark, input_dir)
    return _encode_sequences(
        read_cohort(spark, input_dir),
        recipe,
        resolve_output_folder(spark, output_dir),
        "overview_word_index",
    )


def keyword_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode keyword lists as sequences of 100 token ids and save the `keyword_word_index` model for new text."""
    recipe = features.keyword_sequence_recipe()
    return _encode_sequences(
        read_cohort(spark, input_dir),
        recipe,
        resolve_output_folder(spark, output_dir),
        "keyword_word_index",
    )


def word_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 100-dimensional embedding for every overview word and keyword phrase in the training split.

    Writes `word_vectors`, including each token's frequency. `request_embeddings` applies it to new text.
    """
    train = features.tokenize(
        filter_train_rows(read_cohort(spark, input_dir)), features.embedding_recipes()
    )
    return write_table(
        features.fit_word_vectors(train),
        resolve_output_folder(spark, output_dir),
        "word_vectors",
    )


def document_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embed each cohort movie's overview and keywords separately by averaging their tokens' `word_vectors`."""
    tokenized = features.tokenize(
        read_cohort(spark, input_dir), features.embedding_recipes()
    )
    embedded = features.with_text_vectors(
        tokenized, features.fit_word_vectors(filter_train_rows(tokenized))
    )
    return embedded.select("row_id", "split", "overview_vector", "keywords_vector")


def request_embeddings(
    spark: SparkSession, input_dir: str, vectors_dir: str | None = None
) -> DataFrame:
    """Embed the text columns of each movie request with saved `word_vectors`, ignoring out-of-vocabulary tokens.

    If `vectors_dir` is omitted, the vectors are trained and saved first.
    """
    vectors = (
        read_table(spark, vectors_dir, "word_vectors")
        if vectors_dir
        else word_vectors(spark, input_dir)
    )
    requests = read_table(spark, input_dir, "movie_requests").dropDuplicates(
        ["request_id"]
    )
    tokenized = PipelineModel(
        [tokenizer for tokenizer, _ in features.embedding_recipes()]
    ).transform(requests)
    return features.with_text_vectors(tokenized, vectors).select(
        "request_id", "overview_vector", "keywords_vector"
    )


def movie_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cohort's scaled classification features in long format, one row per non-zero value.

    The fitted categories, vocabularies and scaler are saved as the `movie_encoding` model.
    """
    encoded, encoding_model = features.encode_cohort(spark, input_dir)
    save_model(
        encoding_model.stages,
        resolve_output_folder(spark, output_dir),
        "movie_encoding",
    )
    return explode_nonzero_features(encoded, encoding_model, "row_id", "split").select(
        "row_id", "feature", "split", "scaled"
    )


def request_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode raw movie requests the same way as test rows, using the saved and reloaded `movie_encoding` model."""
    folder = resolve_output_folder(spark, output_dir)
    save_model(
        features.encode_cohort(spark, input_dir)[1].stages, folder, "movie_encoding"
    )
    encoding_model = load_model(spark, folder, "movie_encoding")
    requests = features.filter_encodable_requests(
        read_table(spark, input_dir, "movie_requests")
    ).dropDuplicates(["row_id"])
    return explode_nonzero_features(
        encoding_model.transform(requests), encoding_model, "row_id"
    ).withColumnRenamed("row_id", "request_id")


def _compute_tfidf(cohort: DataFrame, recipe: TextRecipe) -> DataFrame:
    tokenized = features.tokenize(cohort, [recipe])
    model = recipe[1].fit(filter_train_rows(tokenized))
    settings = model.settings
    weights = F.posexplode_outer(settings.output_col).alias("position", "weight")
    exploded = model.transform(tokenized).select("row_id", weights)
    return exploded.filter(F.col("weight") > 0).select(
        "row_id",
        F.get(array_literal(settings.labels, "string"), "position").alias("term"),
        F.get(array_literal(settings.idf, "double"), "position").alias("idf"),
        "weight",
    )


def _encode_sequences(
    cohort: DataFrame, recipe: TextRecipe, folder: str, model_name: str
) -> DataFrame:
    tokenizer, indexer = recipe
    tokenized = features.tokenize(cohort, [recipe])
    indexer_model = indexer.fit(filter_train_rows(tokenized))
    save_model([tokenizer, indexer_model], folder, model_name)
    ids_col = indexer_model.settings.output_col
    return indexer_model.transform(tokenized).select(
        "row_id",
        "split",
        F.col(f"{ids_col}_n_known").alias("n_known"),
        F.col(ids_col).alias("token_ids"),
    )
