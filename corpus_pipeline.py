"""Process raw documents into packed training sequences: `spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import stages
from reelwise.llm.inputs import read_documents
from reelwise.runtime import resolve_output_folder
from reelwise.session import build_session
from reelwise.sources.tables import write_table

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_shared_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack_for_training),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on `documents`, write each result to a table named after its stage, and return the final one."""
    output_folder = resolve_output_folder(spark, output_dir)
    docs_df = read_documents(spark, input_dir)
    for stage_name, stage_fn in STAGES:
        docs_df = write_table(
            stage_fn(spark, docs_df, input_dir), output_folder, stage_name
        )
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
