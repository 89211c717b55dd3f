"""Ranking and running totals that stay distributed when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelwise.operators.relational import join_group_values
from reelwise.runtime import prepare_lookup_table, materialize

type Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_before`, the sum over a group's preceding rows, and `<column>_total`, the group total.

    A window partitioned by group would sort each group in one task. Instead, rows are range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions. Spark samples the
    range boundaries, so a checkpoint fixes them before anything depends on them.
    `order_by` must be unique within each group.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]
    n_ranges = partitioned.rdd.getNumPartitions()
    colocated = (
        partitioned.repartitionById(n_ranges, "_range")
        if n_ranges > 1
        else partitioned.coalesce(1)
    )
    local_sums = _with_window_totals(
        colocated,
        Window.partitionBy(*range_keys).orderBy(*order_by),
        value_cols,
        "{}_before",
    )
    if n_ranges <= 1:
        return local_sums.drop("_range")

    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = _with_window_totals(
        range_totals,
        Window.partitionBy(*by).orderBy("_range"),
        value_cols,
        "_{}_offset",
    )
    joined = join_group_values(
        local_sums.drop(*(f"{name}_total" for name in value_cols)),
        prepare_lookup_table(offsets.drop(*value_cols)),
        range_keys,
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + F.col(f"_{name}_offset")
        for name in value_cols
    }
    return joined.withColumns(running_totals).drop(
        "_range", *(f"_{name}_offset" for name in value_cols)
    )


def with_row_numbers(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    numbered = with_running_totals(
        df.withColumn("_row", F.lit(1)), by, order_by, ["_row"]
    )
    return numbered.withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_size"}
    ).drop("_row")


def top_k(df: DataFrame, order_by: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank`.

    When `k` is below Spark's `windowGroupLimitThreshold`, each task keeps only its local top `k` before the shuffle.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_numbers(df, by, order_by).filter(F.col("position") < k)
        return ranked.select(
            *df.columns, (F.col("position") + 1).cast("int").alias("rank")
        )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def head_and_tail(df: DataFrame, key: str, n_head: int, n_tail: int) -> DataFrame:
    """Return the first `n_head` and last `n_tail` rows ordered by `key`, labelled by a `side` column."""
    head_df = (
        df.orderBy(F.asc(key)).limit(n_head).select(F.lit("head").alias("side"), "*")
    )
    return head_df.unionByName(
        df.orderBy(F.desc(key)).limit(n_tail).select(F.lit("tail").alias("side"), "*")
    )


def flag_best_row(df: DataFrame, score_col: str, ordinal_col: str) -> DataFrame:
    """Add a `best` flag that is true for the highest-scoring row. Ties are broken by the lowest ordinal."""
    best_ordinal = df.select(
        F.max_by(ordinal_col, F.struct(score_col, -F.col(ordinal_col)))
    ).scalar()
    return df.withColumn("best", F.col(ordinal_col) == best_ordinal)


def _with_window_totals(
    df: DataFrame, window: WindowSpec, value_cols: Sequence[str], name_template: str
) -> DataFrame:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name_template.format(name): F.coalesce(
                F.sum(name).over(preceding_frame), F.lit(0)
            )
            for name in value_cols
        }
        | {f"{name}_total": F.sum(name).over(full_frame) for name in value_cols}
    )
