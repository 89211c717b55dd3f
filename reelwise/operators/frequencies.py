"""Frequency counts, proportions and missing-value statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.relational import (
    column,
    nans_to_nulls,
    stack,
    with_group_aggregates,
)


def count_rows(df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the row count `n` for each group."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `column_name` and non-null `category`, for all columns in one pass."""
    long_df = df.select(
        stack({name: column(name) for name in columns}, "column_name", "category")
    )
    return count_rows(
        long_df.filter(F.isnotnull("category")), "column_name", "category"
    )


def with_share(
    counts: DataFrame, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add a column with each row's `n` as a fraction of its group total."""
    with_totals = with_group_aggregates(counts, by, _all=F.sum("n"))
    return with_totals.withColumn(name, F.col("n") / F.col("_all")).drop("_all")


def describe_categories(counts: DataFrame) -> DataFrame:
    """Return each column's distinct count and most frequent value, given the output of `category_counts`."""
    return counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"),
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("top_value"),
        F.max("n").alias("top_count"),
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 16
) -> DataFrame:
    """Return the exact `n_rows` and a HyperLogLog `estimate` of the distinct count per `column_name`.

    The relative standard error is about 1 / sqrt(2 ** precision). Only sketches are shuffled.
    """
    sketches = {name: F.hll_sketch_agg(column(name), precision) for name in columns}
    # Union each sketch with itself: a merged sketch estimates from its registers only, so row order has no effect.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        for name, sketch in sketches.items()
    }
    totals = df.agg(
        F.count("*").alias("n_rows"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    return totals.unpivot("n_rows", None, "column_name", "estimate").select(
        "column_name", "n_rows", "estimate"
    )


def count_missing(
    df: DataFrame, columns: Sequence[str], subsets: Mapping[str, Column]
) -> DataFrame:
    """Return `data_type`, `n_rows` and the null or NaN count `n_missing` per `subset` and `column_name`.

    `subsets` maps names to filter conditions. Subsets may overlap or be empty, and are all computed in one pass.
    """
    dtypes = dict(df.dtypes)
    subset_flags = {
        f"_in_{position}": condition
        for position, condition in enumerate(subsets.values())
    }
    null_checks = [column(name).isNull() for name in columns]
    subset_aggs = [
        F.struct(
            F.lit(subset).alias("subset"),
            F.count_if(flag).alias("n_rows"),
            F.array(
                *(F.count_if(F.col(flag) & is_null) for is_null in null_checks)
            ).alias("gaps"),
        )
        for subset, flag in zip(subsets, subset_flags)
    ]
    totals = (
        nans_to_nulls(df)
        .withColumns(subset_flags)
        .agg(F.array(*subset_aggs).alias("subsets"))
    )
    column_stats = F.arrays_zip(
        F.lit(list(columns)), F.lit([dtypes[name] for name in columns]), "gaps"
    )
    return totals.select(F.inline("subsets")).select(
        "subset",
        "n_rows",
        F.inline(column_stats).alias("column_name", "data_type", "n_missing"),
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing and non-missing counts, and percentage missing."""
    return count_missing(df, df.columns, {"all": F.lit(True)}).select(
        "column_name",
        "data_type",
        "n_missing",
        (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
        F.try_divide(100.0 * F.col("n_missing"), "n_rows").alias("pct_missing"),
    )


def class_crosstab(
    df: DataFrame,
    category_col: str,
    label_col: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_<class>` and `share_<class>` per non-null category, plus a total row per group flagged `is_total`."""
    counts = (
        df.filter(F.isnotnull(category_col))
        .groupingSets([[*by, category_col], [*by]], *by, category_col)
        .agg(
            (F.grouping(category_col) == 1).alias("is_total"),
            *(
                F.count_if(F.col(label_col) == name).alias(f"n_{name.lower()}")
                for name in classes
            ),
        )
    )
    class_counts = {name.lower(): column(f"n_{name.lower()}") for name in classes}
    total = sum(class_counts.values())
    return counts.filter(total > 0).withColumns(
        {f"share_{name}": count / total for name, count in class_counts.items()}
    )
