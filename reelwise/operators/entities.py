"""Per-entity aggregation, with exact medians even for heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import array_literal
from reelwise.operators.hot_keys import skew_join
from reelwise.operators.relational import column
from reelwise.operators.summaries import describe, cumulative_distribution
from reelwise.runtime import materialize

HOT_ENTITY_ROWS = 100_000
# An entity whose mean weight exceeds this is also treated as hot, as exploding its rows by weight is too costly.
HOT_MEAN_WEIGHT = 10
MAX_LISTED_ENTITIES = 1_000
WEIGHT_DIGIT_BITS = 4
MERGED_QUANTILES = 125

# Aggregates that support partial aggregation, each as a function of the value and the row's weight.
MERGEABLE: dict[str, Callable[[Column, Column], Column]] = {
    "count": lambda value, weight: F.sum(F.nvl2(value, weight, F.lit(0))),
    "sum": lambda value, weight: F.sum(value * weight),
    "mean": lambda value, weight: F.sum(value * weight)
    / F.sum(F.when(value.isNotNull(), weight)),
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
}


def aggregate_entities(
    df: DataFrame,
    key: str,
    spec: Mapping[str, Sequence[str]],
    weight: str | None = None,
    hot_rows: int = HOT_ENTITY_ROWS,
) -> DataFrame:
    """Return one row per non-null key, with its row count `n` and `<column>_<function>` for each entry of `spec`.

    Each function is 'median' or a key of `MERGEABLE`. Missing values must be null. The optional `weight`
    column holds frequency weights; by default each row counts once.

    An exact median needs all of an entity's values. For regular keys they are sorted in memory after a
    single shuffle. A first pass detects hot keys, whose values are counted and ranked across tasks instead.
    """
    rows = df.filter(F.isnotnull(key)).withColumn(
        "_weight", (F.col(weight) if weight else F.lit(1)).cast("long")
    )
    row_weight = F.col("_weight")
    outputs = [
        (name, function, f"{name}_{function}")
        for name, functions in spec.items()
        for function in functions
    ]
    median_outputs = {
        name: output for name, function, output in outputs if function == "median"
    }
    aggs = [F.sum(row_weight).alias("n")] + [
        MERGEABLE[function](column(name), row_weight).alias(output)
        for name, function, output in outputs
        if function != "median"
    ]
    if not median_outputs:
        return rows.groupBy(key).agg(*aggs)

    is_hot = (F.sum(row_weight) > hot_rows) | (F.avg(row_weight) > HOT_MEAN_WEIGHT)
    hot_aggs_df = materialize(
        rows.groupBy(key).agg(*aggs, is_hot.alias("_hot")).filter("_hot").drop("_hot")
    )
    regular_df, hot_df = _split_by_keys(rows, hot_aggs_df.select(key), list(spec))

    # Map-side aggregation does not reduce the shuffle size for collect_list, so shuffle the raw rows instead.
    unit_weights = F.array_repeat(F.lit(1).cast("long"), row_weight.cast("int"))
    exploded_df = regular_df.repartition(key).withColumn(
        "_weight", F.explode(unit_weights)
    )
    sorted_lists = (
        F.sort_array(F.collect_list(column(name))).alias(output)
        for name, output in median_outputs.items()
    )
    result = exploded_df.groupBy(key).agg(*aggs, *sorted_lists)
    result = result.withColumns(
        {output: _array_median(column(output)) for output in median_outputs.values()}
    )
    if hot_df is not None:
        result = result.unionByName(
            hot_aggs_df.join(
                _compute_medians_by_rank(hot_df, key, median_outputs), key, "left"
            )
        )
    return result.select(key, "n", *(column(output) for _, _, output in outputs))


def sketch_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    weight: str,
    max_weight: int,
    accuracy: int,
) -> DataFrame:
    """Return each key's total weight `n` and an approximate `<column>_median` per column. Only sketches are shuffled.

    Spark's quantile sketches do not support weights, so each weight (at most `max_weight`) is split into hexadecimal
    digits. There is one sketch per digit position, and a digit d inserts the row into that sketch d times. The
    sketches' quantiles are then weighted by place value. The relative rank error is at most 1/accuracy + 0.4%.
    """
    units = [2**bits for bits in range(0, max_weight.bit_length(), WEIGHT_DIGIT_BITS)]
    digits = (
        F.expr(
            f"array_repeat({unit}L, int({weight} DIV {unit} % {2**WEIGHT_DIGIT_BITS}))"
        )
        for unit in units
    )
    # With a single sketch there is nothing to merge, so only its median is needed.
    n_quantiles = MERGED_QUANTILES if len(units) > 1 else 1
    probabilities = array_literal(
        ((i + 0.5) / n_quantiles for i in range(n_quantiles)), "double"
    )

    def weighted_quantiles(name: str, unit: int) -> Column:
        value = F.when(F.col("_unit") == unit, column(name).cast("double"))
        masses = F.array_repeat(unit * F.count(value) / n_quantiles, n_quantiles)
        return F.arrays_zip(
            F.percentile_approx(value, probabilities, accuracy).alias("x"),
            masses.alias("mass"),
        )

    def accumulate_to_median(acc: Column, quantile: Column) -> Column:
        next_acc = F.struct(
            quantile["x"].alias("x"), (acc["mass"] + quantile["mass"]).alias("mass")
        )
        return F.when(acc["mass"] < F.col("n") / 2, next_acc).otherwise(acc)

    def merge_quantiles(name: str) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(*(weighted_quantiles(name, unit) for unit in units))
            )
        ).alias(name)

    grouped = df.withColumn("_unit", F.explode(F.concat(*digits))).groupBy(key)
    quantiles_df = grouped.agg(
        F.sum("_unit").alias("n"), *map(merge_quantiles, columns)
    )
    initial = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0.0).alias("mass"))
    medians = (
        F.aggregate(F.sort_array(column(name)), initial, accumulate_to_median).x.alias(
            f"{name}_median"
        )
        for name in columns
    )
    return quantiles_df.select(key, "n", *medians)


def _split_by_keys(
    rows: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into (unmatched, matched) against `keys_df`; matched is None if there are no keys.

    A small key set is applied as `isin` filters, which can be pushed down to the scan, instead of joins.
    """
    (key,) = keys_df.columns
    key_values = [value for (value,) in keys_df.take(MAX_LISTED_ENTITIES + 1)]
    if not key_values:
        return rows, None
    if len(key_values) <= MAX_LISTED_ENTITIES:
        return rows.filter(~F.col(key).isin(key_values)), rows.filter(
            F.col(key).isin(key_values)
        )
    return tuple(
        skew_join(rows, keys_df, key, spread_by, how)
        for how in ("left_anti", "left_semi")
    )


def _array_median(values: Column) -> Column:
    size = F.array_size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def _compute_medians_by_rank(
    rows: DataFrame, key: str, outputs: Mapping[str, str]
) -> DataFrame:
    medians_df = describe(
        cumulative_distribution(rows, list(outputs), [key], "_weight"),
        [key],
        {"median": 0.5},
    )
    return medians_df.groupBy(key).agg(
        *(
            F.max(F.when(F.col("variable") == name, F.col("median"))).alias(output)
            for name, output in outputs.items()
        )
    )
