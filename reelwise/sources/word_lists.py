"""Readers for the small lookup tables used in text cleaning. Their values become literals in the query plan."""

import sys

from pyspark.sql import SparkSession

from reelwise.runtime import collect_at_most
from reelwise.sources.tables import read_table

MAX_STOP_WORDS = 100_000


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, distinct words across all lists in the `stop_words` table."""
    words_df = read_table(spark, folder, "stop_words").select("word")
    return sorted(
        {row.word for row in collect_at_most(words_df, MAX_STOP_WORDS, "stop words")}
    )


def read_ascii_folds(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the `ascii_folds` table as a mapping from each character to its ASCII replacement."""
    folds_df = read_table(spark, folder, "ascii_folds")
    return dict(sorted(collect_at_most(folds_df, sys.maxunicode, "character folds")))
