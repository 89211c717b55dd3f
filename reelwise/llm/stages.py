"""Pipeline stages that transform raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where sf_dir is the input directory, and processes the full output of the
previous stage. All but the last preserve the input columns and keep n_chars in sync with the text. Extra columns
pass through regardless of their names, very long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.frames import unique_column_name
from reelwise.llm.inputs import PACKING_TOKENIZER, resolve_tokenizer_path
from reelwise.llm.jaccard_join import deduplicate_by_component
from reelwise.llm.line_dedup import MIN_LINE_LENGTH, drop_repeated_lines
from reelwise.llm.packing import pack_sequences
from reelwise.llm.pii import PiiTagger
from reelwise.llm.pii_examples import generate_examples
from reelwise.llm.quality_rules import QualityPolicy, filter_documents
from reelwise.llm.tokenizer_files import load_tokenizer

# Matches a line long enough to be checked by line deduplication, or a text with the quality rules' minimum word count.
SUBSTANTIVE_CONTENT_PATTERN = (
    rf"\S[^\n]{{{MIN_LINE_LENGTH - 2},}}?\S|^(?:\s*+\S++){{{QualityPolicy.min_words}}}"
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules, including those with a null or empty text.

    Each row is evaluated independently, so duplicate rows get the same result. Nulls in other columns are allowed.
    """
    return filter_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the document with the largest id.

    A document reduced to nothing, or to a few short lines, is dropped as a duplicate. Duplicate rows count as one
    document and lose the same lines. Rows with a null text or a null id are left unchanged.
    """
    result_col = unique_column_name(docs, "lines")
    result = F.col(result_col)
    deduplicated_df = drop_repeated_lines(docs, result_col, keeper="largest")
    filtered_df = deduplicated_df.filter(
        (result["n_dropped"] == 0) | result["text"].rlike(SUBSTANTIVE_CONTENT_PATTERN)
    )
    return _replace_text(filtered_df, result["text"]).drop(result_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of the document with the smallest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return deduplicate_by_component(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. All rows are kept, and a null text stays null."""
    return _replace_text(docs, PiiTagger.fit(generate_examples(spark)).redact("text"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences with boundary records. A null or empty text emits only its EOS token."""
    return pack_sequences(
        docs, load_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))
    )


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated_df
    )
