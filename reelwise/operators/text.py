"""DataFrame-level text operators: cleaning pipelines, vocabulary statistics and sentiment scoring."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.text import (
    ALPHA_WORD_PATTERN,
    TRIMMED_WORD_PATTERN,
    tokens,
    word_count,
)
from reelwise.operators.frequencies import count_rows
from reelwise.operators.hot_keys import skew_join
from reelwise.operators.ranking import top_k
from reelwise.operators.relational import (
    join_group_values,
    explode_elements,
    stack,
    with_group_aggregates,
)
from reelwise.runtime import materialize

# Negation and normalisation follow VADER (Hutto and Gilbert, 2014).
NEGATORS = ["not", "never", "nor", "none", "without"]
NEGATING_SUFFIX = "n't"
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
COMPOUND_NORMALISATION_ALPHA = 15


def apply_cleaning_steps(
    df: DataFrame, input_col: str, steps: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply `steps` to a text column in order, adding each result as a column named after its step.

    A step can be any Column-to-Column function, including a pandas UDF.
    """
    for name, step in steps.items():
        df = df.withColumn(name, step(F.col(input_col)))
        input_col = name
    return df


def with_text_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_n_words` and `<column>_avg_len_words` (total text length divided by word count)."""
    for name in columns:
        df = df.withColumn(f"{name}_n_words", word_count(F.col(name)))
        df = df.withColumn(
            f"{name}_avg_len_words", F.try_divide(F.length(name), f"{name}_n_words")
        )
    return df


def token_counts(df: DataFrame, token_arrays: Mapping[str, Column]) -> DataFrame:
    """Count occurrences `n` per `column_name` and `token`, with the size of the `longest_document` containing it."""
    documents = df.select(stack(token_arrays, "column_name", "tokens")).withColumn(
        "size", F.array_size("tokens")
    )
    return (
        explode_elements(documents, "tokens", "token", "column_name", "size")
        .groupBy("column_name", "token")
        .agg(F.count("*").alias("n"), F.max("size").alias("longest_document"))
    )


def summarise_vocabulary(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each column's most frequent tokens, vocabulary size and maximum document length from `token_counts`."""
    counts = materialize(counts)
    vocabulary_stats = counts.groupBy("column_name").agg(
        F.count("*").alias("vocabulary_size"),
        F.max("longest_document").alias("longest_document"),
    )
    top_tokens = top_k(counts, [F.desc("n"), "token"], top_n, ["column_name"])
    return join_group_values(
        top_tokens.select("column_name", "rank", "token", "n"),
        vocabulary_stats,
        ["column_name"],
    )


def word_cloud_weights(
    df: DataFrame, columns: Sequence[str], stop_words: Collection[str], top_n: int
) -> DataFrame:
    """Return each column's most frequent terms, with `weight` as the count divided by the column's highest count."""
    texts = df.select(
        stack({name: F.col(name) for name in columns}, "column_name", "text")
    )
    terms = explode_elements(
        texts, tokens(F.lower("text"), ALPHA_WORD_PATTERN), "term", "column_name"
    )
    counts = count_rows(
        terms.where(~F.col("term").isin(list(stop_words))), "column_name", "term"
    )
    top_terms = materialize(
        top_k(counts, [F.desc("n"), "term"], top_n, ["column_name"])
    )
    with_max_count = with_group_aggregates(top_terms, ["column_name"], most=F.max("n"))
    return with_max_count.select(
        "column_name", "term", "n", (F.col("n") / F.col("most")).alias("weight")
    )


def score_sentiment(
    df: DataFrame, key: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return the `neg`, `neu` and `pos` sentiment proportions and the overall `compound` score per key.

    `lexicon` maps each `token` to a `valence`, which every negator in the preceding `NEGATION_WINDOW` tokens
    inverts and dampens. A small lexicon is broadcast, in which case only one row per document is shuffled.
    """
    documents = df.select(
        key, tokens(F.lower(text_col), TRIMMED_WORD_PATTERN).alias("words")
    )
    preceding_words = [
        F.get("words", F.col("position") - offset)
        for offset in range(1, NEGATION_WINDOW + 1)
    ]
    negation_count = sum(
        F.when(word.isin(NEGATORS) | word.endswith(NEGATING_SUFFIX), 1).otherwise(0)
        for word in preceding_words
    )
    words = documents.select(
        "*", F.posexplode_outer("words").alias("position", "token")
    ).select(
        key,
        "token",
        F.isnotnull("words").alias("has_text"),
        negation_count.alias("negations"),
    )

    valence = F.zeroifnull(
        F.col("valence") * F.pow(F.lit(NEGATION_FACTOR), "negations")
    )
    value = F.col("value")
    sentiment_sums = (
        skew_join(words, lexicon, "token", [key], "left")
        .withColumn("value", valence)
        .groupBy(key, "has_text")
        .agg(
            F.sum(F.when(value < 0, 1 - value).otherwise(0.0)).alias("neg"),
            F.count_if((value == 0) & F.isnotnull("token")).alias("neu"),
            F.sum(F.when(value > 0, value + 1).otherwise(0.0)).alias("pos"),
            F.sum(value).alias("value"),
        )
    )
    total = F.col("neg") + F.col("neu") + F.col("pos")
    scores = {
        name: F.zeroifnull(F.try_divide(name, total)) for name in ("neg", "neu", "pos")
    }
    scores["compound"] = F.round(
        value / F.sqrt(value * value + COMPOUND_NORMALISATION_ALPHA), 4
    )
    return sentiment_sums.select(
        key,
        *(
            F.when(F.col("has_text"), score).alias(name)
            for name, score in scores.items()
        ),
    )
