"""Jobs that clean the catalogue's text columns and compute text statistics and token counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.hashing import in_md5_sample
from reelwise.functions.text import fold_characters, word_count
from reelwise.ml.text import cleaning_steps
from reelwise.operators import text
from reelwise.plans.catalogue import TEXT_COLUMNS, read_catalogue
from reelwise.plans.features import (
    FULL_CLEANING_STEPS,
    keyword_phrase_tokenizer,
    overview_words,
)
from reelwise.runtime import repartition_if_small
from reelwise.sources.tables import read_table
from reelwise.sources.word_lists import read_ascii_folds, read_stop_words

STEP_COLUMNS = {
    "lower": "lower_cased",
    "normalise": "normalised",
    "remove_stop_words": "without_stop_words",
    "fold_accents": "folded",
}


def clean_overviews(
    spark: SparkSession, input_dir: str, steps: Sequence[str] = FULL_CLEANING_STEPS
) -> DataFrame:
    """Clean every overview, returning one column per step. The final step's column is named `cleaned`.

    `steps` is an ordered subset of 'lower', 'normalise', 'remove_stop_words' and 'fold_accents'.
    """
    if not steps or len(set(steps) & STEP_COLUMNS.keys()) != len(steps):
        raise ValueError(
            f"Choose different steps from {list(STEP_COLUMNS)}, not {list(steps)}."
        )
    available_steps = cleaning_steps(
        read_stop_words(spark, input_dir), read_ascii_folds(spark, input_dir)
    )
    steps_by_column = {
        STEP_COLUMNS[name]: available_steps[name] for name in steps[:-1]
    } | {"cleaned": available_steps[steps[-1]]}
    cleaned = text.apply_cleaning_steps(
        _read_text_columns(spark, input_dir, "overview"), "overview", steps_by_column
    )
    return cleaned.select(
        "row_id", *steps_by_column, word_count(F.col("cleaned")).alias("n_words")
    )


def fold_accents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transliterate accented characters in titles, taglines and keywords to ASCII."""
    ascii_folds = read_ascii_folds(spark, input_dir)
    columns = ["title", "tagline", "keywords"]
    movies = repartition_if_small(
        read_table(spark, input_dir, "movies").select("row_id", *columns)
    )
    return movies.select(
        "row_id",
        *(
            fold_characters(F.col(name), ascii_folds).alias(f"{name}_folded")
            for name in columns
        ),
    )


def text_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the word count and average characters per word of each overview and tagline."""
    columns = ["overview", "tagline"]
    return text.with_text_statistics(
        _read_text_columns(spark, input_dir, *columns), columns
    ).drop(*columns)


def overview_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the sentiment of every overview using the `sentiment_lexicon` table, accounting for negation."""
    lexicon = read_table(spark, input_dir, "sentiment_lexicon")
    return text.score_sentiment(
        _read_text_columns(spark, input_dir, "overview"), "row_id", "overview", lexicon
    )


def vocabulary_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each cleaned overview word and each keyword phrase."""
    return _count_tokens(spark, input_dir).drop("longest_document")


def vocabulary_summary(spark: SparkSession, input_dir: str, top: int = 5) -> DataFrame:
    """Report vocabulary size, maximum document length and most frequent tokens, used to size the sequence models."""
    return text.summarise_vocabulary(_count_tokens(spark, input_dir), top)


def term_cloud_weights(
    spark: SparkSession,
    input_dir: str,
    share: float = 0.1,
    top: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute word cloud term weights from a reproducible sample of overviews, taglines and keywords."""
    sample = _read_text_columns(spark, input_dir, *TEXT_COLUMNS).filter(
        in_md5_sample(F.col("row_id"), share, seed)
    )
    return text.word_cloud_weights(
        sample, TEXT_COLUMNS, read_stop_words(spark, input_dir), top
    )


def _read_text_columns(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(
        read_catalogue(spark, input_dir).select("row_id", *columns)
    )


def _count_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    token_exprs = {
        "overview": overview_words(spark, input_dir).expression(),
        "keywords": keyword_phrase_tokenizer().expression(),
    }
    return text.token_counts(
        _read_text_columns(spark, input_dir, *token_exprs), token_exprs
    )
