"""Input helpers for the corpus jobs: reading documents and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from reelwise.runtime import repartition_if_small
from reelwise.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is small."""
    return repartition_if_small(read_table(spark, input_dir, "documents"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(directory, name)
