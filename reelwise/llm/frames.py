"""Shared DataFrame helpers for the corpus operators: materialization, skew-safe lookup joins and batched text UDFs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise import runtime

MAX_BROADCAST_KEYS = 200_000
BATCH_BYTES = 2**21
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` as Parquet in the shared directory, so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return runtime.materialize_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame, spread_by: Column
) -> DataFrame:
    """Left join `lookup_df` on `key`, adding its `value` as the column `name` (null for unmatched rows).

    `lookup_df` has one narrow row (key, weight, value) per key, where weight is the number of rows with
    that key. Up to `MAX_BROADCAST_KEYS` keys are broadcast in full. Above that, only hot keys with more than
    1 / `MAX_BROADCAST_KEYS` of the total weight are broadcast, which keeps the broadcast within the same limit.
    The other keys use a shuffle join, in which rows with hot or null keys are salted by `spread_by` to avoid skew.
    """
    lookup_df = store(lookup_df.select("key", "weight", "value"))
    n_keys, total_weight = lookup_df.agg(F.count("*"), F.sum("weight")).first()
    join_key_col = unique_column_name(rows, f"{name}_key")
    cold_value_col = unique_column_name(rows, f"{name}_cold")
    fits_broadcast = n_keys <= MAX_BROADCAST_KEYS

    hot_df = (
        lookup_df
        if fits_broadcast
        else lookup_df.filter(F.col("weight") > total_weight / MAX_BROADCAST_KEYS)
    )
    hot_df = hot_df.select(F.col("key").alias(join_key_col), F.col("value").alias(name))
    rows = rows.join(F.broadcast(hot_df), key == F.col(join_key_col), "left").drop(
        join_key_col
    )
    if fits_broadcast:
        return rows

    salt = F.when(
        key.isNull() | F.col(name).isNotNull(), F.xxhash64(spread_by)
    ).otherwise(0)
    unsalted_key = F.struct("key", F.lit(0).cast("long").alias("salt"))
    cold_df = lookup_df.select(
        unsalted_key.alias(join_key_col), F.col("value").alias(cold_value_col)
    )
    rows = rows.join(
        cold_df,
        F.struct(key.alias("key"), salt.alias("salt")) == F.col(join_key_col),
        "left",
    )
    return rows.withColumn(name, F.coalesce(name, cold_value_col)).drop(
        join_key_col, cold_value_col
    )


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def slice_by_bytes(values: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices that divide a text array into chunks of about `batch_bytes`. A single text is never split."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // batch_bytes, return_index=True)
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def apply_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to a non-null text or binary column, in chunks of about `batch_bytes`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch_bytes):
                yield batch_fn(batch[chunk])

    # Mark the UDF nondeterministic, or a filter on its result would evaluate it a second time.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
