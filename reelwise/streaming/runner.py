"""Read input tables as file streams and process the available data in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.folders import exists, write_success_marker
from reelwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from reelwise.sources.tables import resolve_table_path

FILES_PER_BATCH = 1_000


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream with its declared schema. Files added to the table arrive as new rows.

    Versioned tables are read at their current version. A new version overwrites the table rather than
    appending to it, so resuming a stream against a different version raises a `ValueError`.
    """
    path = resolve_table_path(spark, input_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table {path}.")
    marker_dir = f"{output_dir}/{name}.streamed"
    version = path.rpartition("/")[2]
    if not exists(spark, f"{marker_dir}/*"):
        write_success_marker(spark, f"{marker_dir}/{version}")
    elif not exists(spark, f"{marker_dir}/{version}"):
        raise ValueError(
            f"Table {name} was replaced after the stream into {output_dir} began. Use a new folder."
        )
    # The file source requires a directory or a glob. Use a glob so that single-file tables also work.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def process_available(
    stream_df: DataFrame,
    folder: str,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run `on_batch` on all unprocessed data, then stop the query.

    Offsets and state are checkpointed under `name` in `folder`. On restart, Spark replays an unfinished batch
    with the same rows and batch ID, so `on_batch` must be idempotent and overwrite its output for that ID.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/{name}.progress"
    )
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
