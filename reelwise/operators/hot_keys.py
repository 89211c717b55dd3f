"""Salted joins between a large DataFrame with skewed keys and a table that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import explode_range
from reelwise.operators.frequencies import count_rows
from reelwise.operators.relational import column
from reelwise.runtime import MAX_BROADCAST_ROWS, materialize, get_shuffle_parallelism

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# A key is hot if its row count exceeds 1 / PARTS_PER_TASK of the average rows per shuffle task.
PARTS_PER_TASK = 4


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    is_wide: bool = False,
) -> DataFrame:
    """Return the equivalent of `rows.join(lookup_df, key, how)`, spreading each hot key across multiple tasks.

    A narrow `lookup_df` of at most `MAX_BROADCAST_ROWS` rows is broadcast. Otherwise an extra pass finds the hot keys,
    including null. Their rows are salted by a hash of the `spread_by` columns, and only the matching `lookup_df` rows
    are replicated, once per salt. Both inputs may be read twice. If `is_wide` is set, neither input is broadcast.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"The join type must be one of {JOIN_TYPES}, not {how!r}.")
    if (
        not is_wide
        and lookup_df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(lookup_df), key, how)

    hot_keys = F.broadcast(find_hot_keys(rows, key))
    n_salts = F.coalesce("_parts", F.lit(1))
    rows, lookup_df = (
        side.join(hot_keys, column(key).eqNullSafe(F.col("_hot_key")), "left")
        for side in (rows, lookup_df)
    )
    salted = rows.withColumn(
        "_part", F.pmod(F.xxhash64(*map(column, spread_by)), n_salts).cast("int")
    )
    replicated = lookup_df.withColumn("_part", explode_range(n_salts)).drop(
        *hot_keys.columns
    )
    return (
        salted.drop(*hot_keys.columns)
        .join(replicated.hint("merge") if is_wide else replicated, [key, "_part"], how)
        .drop("_part")
    )


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each `_hot_key` and its salt count `_parts`. There are fewer than `PARTS_PER_TASK` hot keys per shuffle task."""
    counts = materialize(
        count_rows(rows.select(column(key).alias("_hot_key")), "_hot_key")
    )
    rows_per_salt = max(
        1,
        (counts.agg(F.sum("n")).first()[0] or 0)
        / (PARTS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)),
    )
    n_salts = F.ceil(F.col("n") / rows_per_salt).cast("int").alias("_parts")
    return counts.filter(F.col("n") > rows_per_salt).select("_hot_key", n_salts)
