"""Exact summary statistics for numeric columns.

Columns are first aggregated map-side into counts per distinct value. Quantiles are then computed from
distributed running totals over those counts, so no task ever holds a whole column or group.
Results have one row per `variable` (the name of a summarised column) within each `by` group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.scalars import left_closed_bin, nan_to_null, right_closed_bin
from reelwise.operators.frequencies import class_crosstab, count_rows
from reelwise.operators.ranking import with_running_totals
from reelwise.operators.relational import (
    join_group_values,
    column,
    stack,
    with_group_aggregates,
)
from reelwise.runtime import prepare_lookup_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQR_FACTOR = 1.5
NOTCH_IQR_FACTOR = 1.57


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (`variable`, `value`) rows, dropping nulls and NaNs."""
    unpivoted = df.select(
        *by,
        stack(
            {name: column(name).cast("double") for name in columns}, "variable", "value"
        ),
    )
    return unpivoted.filter(F.isnotnull("value") & ~F.isnan("value"))


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count `n` of each `value` per `variable`, optionally weighting rows by the `weight` column."""
    values = unpivot_numeric(df, columns, [*by, weight] if weight else by)
    return values.groupBy(*by, "variable", "value").agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def cumulative_distribution(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return `value_counts` with running totals. The result is computed once and reused by the summaries below."""
    counts = value_counts(df, columns, by, weight).withColumn(
        "mass", F.col("n") * F.col("value")
    )
    return with_running_totals(counts, [*by, "variable"], ["value"], ["n", "mass"])


def describe(
    distribution: DataFrame,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, `min`, interpolated quantiles and `max` from a `cumulative_distribution`."""
    mean = F.col("mass_total") / F.col("n_total")
    raw_sum_of_squares = F.sum(F.col("n") * (F.col("value") - mean) ** 2)
    sum_of_squares = F.when(F.count("*") > 1, raw_sum_of_squares).otherwise(0.0)
    return distribution.groupBy(*by, "variable").agg(
        F.sum("n").alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
        F.min("value").alias("min"),
        *(_quantile(fraction).alias(name) for name, fraction in quantiles.items()),
        F.max("value").alias("max"),
    )


def box_summary(
    distribution: DataFrame,
    by: Sequence[str] = (),
    fences: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute box plot quartiles, whiskers, outlier count, notch and extremes from a `cumulative_distribution`.

    Whiskers extend to the most extreme values within the fences, but never end inside the box. The fences
    lie `FENCE_IQR_FACTOR` times the IQR beyond the quartiles, or at the two quantiles in `fences` if given.
    """
    keys = [*by, "variable"]
    quantiles = QUARTILES | dict(zip(["fence_lo", "fence_hi"], fences or ()))
    q1 = F.col("q1")
    median = F.col("median")
    q3 = F.col("q3")
    value = F.col("value")
    if fences:
        is_inlier = value.between(F.col("fence_lo") - 1e-9, F.col("fence_hi") + 1e-9)
    else:
        is_inlier = value.between(
            F.round(q1 - FENCE_IQR_FACTOR * (q3 - q1), 9),
            F.round(q3 + FENCE_IQR_FACTOR * (q3 - q1), 9),
        )
    notch = NOTCH_IQR_FACTOR * (q3 - q1) / F.sqrt(F.sum("n"))
    statistics = describe(distribution, by, quantiles).select(*keys, *quantiles)
    joined = _join_variable_stats(
        distribution.select(*keys, "value", "n"), statistics, by
    )
    summary = (
        joined.withColumn("inside", is_inlier)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.least(F.min(F.when(F.col("inside"), value)), q1).alias("whisker_lo"),
            F.greatest(F.max(F.when(F.col("inside"), value)), q3).alias("whisker_hi"),
            F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("n_outliers"),
            (median - notch).alias("notch_lo"),
            (median + notch).alias("notch_hi"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    return summary.select(*keys, "n", *summary.drop(*keys, "n").columns)


def histogram(values: DataFrame, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Count values in equal-width, left-closed bins, including empty ones. A constant gets a range of width 1.

    `values` is the output of `unpivot_numeric`, `value_counts` or `cumulative_distribution`.
    """
    keys = [*by, "variable"]
    weight = F.col("n") if "n" in values.columns else F.lit(1)
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*keys).agg(
        (F.min("value") - margin).alias("lo"), (F.max("value") + margin).alias("hi")
    )
    lo = F.col("lo")
    hi = F.col("hi")
    bin_index = F.col("bin")
    bin_counts = F.array(
        *(F.sum(F.when(bin_index == i, weight).otherwise(0)) for i in range(bins))
    )
    return (
        _join_variable_stats(values, ranges, by)
        .withColumn("bin", left_closed_bin(F.col("value"), lo, hi, bins))
        .groupBy(*keys, "lo", "hi")
        .agg(bin_counts.alias("sizes"))
        .select("*", F.posexplode("sizes").alias("bin", "n"))
        .select(
            *keys,
            "bin",
            F.round(lo + bin_index * (hi - lo) / bins, 9).alias("bin_lo"),
            F.round(lo + (bin_index + 1) * (hi - lo) / bins, 9).alias("bin_hi"),
            "n",
        )
    )


def binned_crosstab(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[str],
    bins: int = 30,
) -> DataFrame:
    """Return the count `n` and `share` of each class per non-empty, right-closed bin. Bin -1 holds the totals."""
    values = unpivot_numeric(df, columns, [label])
    lo = F.col("lo")
    hi = F.col("hi")
    bin_index = F.col("bin")
    ranges = values.groupBy("variable").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    binned = _join_variable_stats(values, ranges).withColumn(
        "bin", right_closed_bin(F.col("value"), lo, hi, bins)
    )
    # Shift the first edge slightly below the minimum, since a right-closed bin excludes its left edge.
    left_edge = F.when(bin_index == 0, lo - (hi - lo) / 1000).otherwise(
        lo + bin_index * (hi - lo) / bins
    )
    class_stats = {
        name: F.struct(
            column(f"n_{name.lower()}").alias("n"),
            column(f"share_{name.lower()}").alias("share"),
        )
        for name in classes
    }
    return (
        class_crosstab(binned, "bin", label, classes, ["variable", "lo", "hi"])
        .select("*", stack(class_stats, label, "cell"))
        .select(
            "variable",
            F.coalesce(bin_index, F.lit(-1)).alias("bin"),
            label,
            left_edge.alias("left_edge"),
            "cell.*",
        )
    )


def grid_density(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int = 30
) -> DataFrame:
    """Compute a 2D histogram, a scalable alternative to a scatter plot.

    Returns the row count `n` per group and non-empty cell (`x_bin`, `y_bin`). All groups share one grid.
    """
    with_ranges = with_group_aggregates(
        df, [], x_lo=F.min(x), x_hi=F.max(x), y_lo=F.min(y), y_hi=F.max(y)
    )
    return count_rows(
        with_ranges,
        *by,
        left_closed_bin(F.col(x), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        left_closed_bin(F.col(y), F.col("y_lo"), F.col("y_hi"), bins).alias("y_bin"),
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an `estimate` per `variable` and `pct`, with rank error at most n/accuracy. Only sketches are shuffled."""
    fractions = [percentile / 100 for percentile in percentiles]
    values = {name: nan_to_null(column(name).cast("double")) for name in columns}
    sketches = df.agg(
        *(
            F.struct(
                F.count(value).alias("n"),
                F.percentile_approx(value, fractions, accuracy).alias("at"),
            ).alias(name)
            for name, value in values.items()
        )
    )
    return (
        sketches.select(
            stack({name: column(name) for name in columns}, "variable", "sketch")
        )
        .select(
            "variable",
            "sketch.n",
            F.posexplode("sketch.at").alias("position", "estimate"),
        )
        .select(
            "variable",
            F.get(F.lit(list(percentiles)), "position").alias("pct"),
            "n",
            "estimate",
        )
    )


def _join_variable_stats(
    values: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join per-variable statistics onto `values`. Ungrouped statistics have one row per column and are broadcast."""
    return join_group_values(
        values,
        prepare_lookup_table(statistics) if by else F.broadcast(statistics),
        [*by, "variable"],
    )


def _quantile(fraction: float) -> Column:
    """Build an aggregate over a `cumulative_distribution` for the linearly interpolated quantile at `fraction`."""
    position = (F.col("n_total") - 1) * fraction
    lower = F.max(F.when(F.col("n_before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("n_before") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
