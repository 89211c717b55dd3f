"""Single-pass aggregation of NumPy arrays over a DataFrame, the building block of iterative fits."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.matrices import pack_arrays, row_slices, to_matrix, unpack_arrays
from reelwise.runtime import materialize

# Approximate limit on the number of partial sums merged by any one task or by the driver.
FAN_IN = 32
BLOCK_ROWS = 2_048


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to every record batch and sum the resulting arrays.

    With many partitions, the partial sums are first merged by tree aggregation, using one shuffle per level.
    """
    sums_df = _sum_per_partition(df, lambda batches: map(batch_fn, batches))
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums_df = _sum_per_partition(sums_df.repartition(n_partitions), _unpack_totals)
    return sum(
        _unpack_totals(sums_df.toArrow().to_batches()), np.zeros(math.prod(shape))
    ).reshape(shape)


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack a DataFrame into binary blocks and materialize it for repeated `sum_over_blocks` passes.

    Columns must hold numbers or fixed-length arrays, without nulls. Blocks are columnar, so sparse features
    compress well and later passes avoid per-value conversion.
    """

    def to_numpy(column: pa.Array) -> np.ndarray:
        return (
            to_matrix(column)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch.num_rows, BLOCK_ROWS):
                yield pa.record_batch(
                    {"block": [pack_arrays(*map(to_numpy, batch[row_slice].columns))]}
                )

    return materialize(df.mapInArrow(pack_partition, "block binary"))


def sum_over_blocks(
    blocks_df: DataFrame, block_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `block_fn` over the output of `pack_blocks`, passing it each block's columns as arrays, in order."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(block_fn(*unpack_arrays(block.as_py())) for block in batch["block"])

    return sum_over_batches(blocks_df, sum_batch, shape)


def _sum_per_partition(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for partial_sum in partition_fn(batches):
            total = (
                partial_sum.astype(np.float64) if total is None else total + partial_sum
            )
        if total is not None:
            yield pa.record_batch({"total": [total.tobytes()]})

    return df.mapInArrow(sum_partition, "total binary")


def _unpack_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(total.as_buffer())
        for batch in batches
        for total in batch["total"]
    )
