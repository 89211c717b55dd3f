"""Cogroup rows with blocks of reference data, such as training points, in tasks of bounded size."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.functions.hashing import hash_bucket
from reelwise.functions.lists import explode_range
from reelwise.runtime import materialize_and_check_size, get_shuffle_parallelism

PARALLEL_SLICES = 8


def apply_in_tiles(
    query_df: DataFrame,
    reference_df: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    min_tile_rows: int,
    max_tile_rows: int,
) -> DataFrame:
    """Cogroup both DataFrames on `block` and call `kernel(query_tile, reference_tile)` on each tile.

    The caller must bound the size of each reference block. A block may have any number of query rows:
    they are hashed by `key` into slices, and the reference block is replicated to each slice. Slices hold about
    `min_tile_rows` rows until a block has `PARALLEL_SLICES` slices, then grow up to `max_tile_rows` to
    limit replication. Row pairs exist only inside the kernel and are never shuffled.
    """
    n_slices, n_tasks = F.col("_slices"), get_shuffle_parallelism(query_df.sparkSession)
    min_slices = F.least(F.count("*") / min_tile_rows, F.lit(PARALLEL_SLICES))
    required_slices = (
        F.ceil(F.greatest(min_slices, F.count("*") / max_tile_rows))
        .cast("int")
        .alias("_slices")
    )
    slice_counts, is_small = materialize_and_check_size(
        query_df.groupBy("block").agg(required_slices)
    )

    # Start blocks at evenly spaced partitions and assign each block's slices to consecutive partitions.
    slices_per_block = [slices for _, slices in slice_counts.take(n_tasks)] or [1]
    n_tasks = min(n_tasks, sum(slices_per_block))
    partition_index = F.pmod("block", F.lit(n_tasks)) * math.ceil(
        n_tasks / len(slices_per_block)
    ) + F.col("_slice")

    slice_counts = F.broadcast(slice_counts) if is_small else slice_counts
    sliced = query_df.join(slice_counts, "block").withColumn(
        "_slice", hash_bucket(key, n_slices, purpose="slice")
    )
    replicated = reference_df.join(slice_counts, "block").withColumn(
        "_slice", explode_range(n_slices)
    )
    left, right = (
        group_balanced(side, ["block", "_slice"], partition_index, n_tasks)
        for side in (sliced, replicated)
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_tile(query_tile: pa.Table, reference_tile: pa.Table) -> pa.Table:
        if not query_tile.num_rows:
            return arrow_schema.empty_table()
        return (
            kernel(query_tile, reference_tile)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return left.cogroup(right).applyInArrow(process_tile, schema.toNullable())


def group_balanced(
    df: DataFrame, by: list[str], partition_index: Column, n_tasks: int
) -> GroupedData:
    """Group rows by `by`, assigning each group to partition `partition_index` modulo `n_tasks`.

    `partition_index` must be an integer determined by the `by` columns. The groups are small but
    compute-intensive. By default, Spark would coalesce their partitions, and hash partitioning
    a handful of groups would put several on one core.
    """
    partition_id = F.pmod(partition_index, F.lit(n_tasks)).cast("int").alias("_task")
    # Re-alias columns to get new expression IDs, so both sides of a cogroup can derive from the same DataFrame.
    aliased = df.select(*(F.col(name).alias(name) for name in df.columns), partition_id)
    return aliased.repartitionById(n_tasks, "_task").groupBy("_task", *by)
