"""DataFrame helpers for selecting, cleaning, reshaping and joining."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.hashing import hash_bucket
from reelwise.functions.scalars import nan_to_null, strict_date
from reelwise.runtime import prepare_lookup_table, get_shuffle_parallelism

MAX_REPEATS_PER_ARRAY = 10_000


def column(name: str) -> Column:
    """Return a quoted column reference, which is safe for data-derived names containing dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring`, in schema order."""
    return [name for name in df.columns if substring in name]


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append '_' to duplicate names until they are unique. The comparison is case-insensitive, as in Spark."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: nan_to_null(column(name)) for name in _floating_columns(df)}
    )


def is_complete(
    df: DataFrame, required: Sequence[str], positive: Sequence[str] = ()
) -> Column:
    """Return a predicate that is true when no listed column is null or NaN and all `positive` columns exceed 0.

    The conditions reference the raw columns so that the filter can be pushed down to the Parquet scan.
    """
    checked_cols = [*required, *positive]
    float_cols = _floating_columns(df)
    conditions = [column(name).isNotNull() for name in checked_cols]
    conditions += [
        ~F.isnan(column(name)) for name in checked_cols if name in float_cols
    ]
    conditions += [column(name) > 0 for name in positive]
    return reduce(operator.and_, conditions, F.lit(True))


def find_missing_fields(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Return the keys of rows missing a required value, with the affected column names in `missing`."""
    missing_names = F.concat_ws(
        " ", *(F.when(~is_complete(df, [name]), name) for name in required)
    )
    return df.filter(~is_complete(df, required)).select(
        key, missing_names.alias("missing")
    )


def split_date(df: DataFrame, name: str) -> DataFrame:
    """Replace a yyyy-MM-dd string column with `year`, `month` and `day`, which are null for invalid dates."""
    date_parts = {
        "year": F.year(name),
        "month": F.month(name),
        "day": F.dayofmonth(name),
    }
    return (
        df.withColumn(name, strict_date(F.col(name))).withColumns(date_parts).drop(name)
    )


def weight_columns(df: DataFrame, columns: Sequence[str], weight_col: str) -> DataFrame:
    """Multiply each of `columns` by `weight_col`."""
    return df.withColumns({name: column(name) * F.col(weight_col) for name in columns})


def stack(values: Mapping[str, Column], name: str, value_col: str) -> Column:
    """Return a generator expression for `select` that unpivots `values` into one (`name`, `value_col`) row per entry."""
    structs = (
        F.struct(F.lit(label).alias(name), expr.alias(value_col))
        for label, expr in values.items()
    )
    return F.inline(F.array(*structs))


def explode_elements(
    df: DataFrame, array_col: Column | str, name: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode `array_col` into one row per non-null element, retaining `keep_cols`.

    A plain explode makes Spark add a filter on the array size, which evaluates an expensive array expression twice.
    """
    return df.select(*keep_cols, F.explode_outer(array_col).alias(name)).filter(
        F.isnotnull(name)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in chunks to bound the array size."""
    count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(MAX_REPEATS_PER_ARRAY))
    chunks = df.filter(count > 0).withColumn("_done", F.explode(chunk_starts))
    copy_indices = F.sequence(
        F.lit(1), F.least(count - F.col("_done"), F.lit(MAX_REPEATS_PER_ARRAY))
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        "_done", "_copy", count_col
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_column_blocks(df: DataFrame, *blocks: DataFrame, key: str) -> DataFrame:
    """Left join each block of columns to `df` on `key`. Unmatched rows get nulls.

    The left join also prevents Spark from broadcasting `df`, whose size it underestimates if it contains arrays.
    """
    return reduce(lambda left, right: left.join(right, key, "left"), blocks, df)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join `df` to `lookup_df`, which has one row per key, using salting to spread each key across tasks.

    Rows are salted by `spread_by`, and each lookup row is replicated only for the salts its key uses. `df` is read twice.
    Neither side is broadcast, since Spark underestimates the size of exploded rows and arrays.
    """
    salted = df.withColumn(
        "_salt",
        hash_bucket(
            spread_by, get_shuffle_parallelism(df.sparkSession), purpose="join salt"
        ),
    )
    replicated = (
        salted.select(key, "_salt").distinct().join(lookup_df.hint("merge"), key)
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def join_group_values(
    df: DataFrame, group_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the columns of `group_df`, which has one row per group, to each row of `df`.

    The join is null-safe. If `by` is empty, the single row is read with a scalar subquery.
    """
    value_cols = [name for name in group_df.columns if name not in by]
    if not by:
        return df.withColumn(
            "_added", group_df.select(F.struct(*value_cols)).scalar()
        ).select(*df.columns, "_added.*")
    aliased = group_df.select(
        *(F.col(name).alias(f"_of_{name}") for name in by), *value_cols
    )
    return df.join(
        aliased, [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in by]
    ).select(*df.columns, *value_cols)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window over `by`, this does not shuffle a whole group to one task."""
    group_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_group_values(df, prepare_lookup_table(group_df) if by else group_df, by)


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]
