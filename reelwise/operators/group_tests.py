"""Hypothesis tests for differences between groups, run on many variables at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.distributions import (
    chi_square_sf,
    studentized_range_isf,
    studentized_range_sf,
)
from reelwise.operators.ranking import with_running_totals
from reelwise.operators.relational import column, with_group_aggregates
from reelwise.operators.summaries import unpivot_numeric, value_counts
from reelwise.runtime import materialize

ALPHA = 0.05
# Values are rounded to this many decimals before ranking, so floating-point noise does not break ties.
RANK_DECIMALS = 6
P_VALUE_DECIMALS = 10
MAX_COMPARED_GROUPS = 1_000


def kruskal_wallis(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Run a Kruskal-Wallis test across all groups, returning the tie-corrected `h`, `dof` and `p_value` per variable."""
    totals = (
        _compute_rank_sums(df, columns, group_col)
        .groupBy("variable")
        .agg(
            (F.count("*") - 1).cast("int").alias("dof"),
            F.sum("size").alias("size"),
            F.sum(F.col("rank_sum") ** 2 / F.col("size")).alias("between"),
            F.sum("cubes").alias("cubes"),
            F.bool_or("varies").alias("varies"),
        )
    )
    h = F.when(
        F.col("varies") & (F.col("dof") > 0),
        _h_statistic(F.col("between"), F.col("size"), F.col("cubes")),
    )
    results = totals.select("variable", h.alias("h"), "dof")
    return results.withColumn(
        "p_value", F.round(chi_square_sf(F.col("h"), F.col("dof")), P_VALUE_DECIMALS)
    )


def compare_groups_to_population(
    df: DataFrame, columns: Sequence[str], group_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-sample Kruskal-Wallis test of each group against all rows, for each variable.

    The group's rows appear in both samples. Within-group comparisons cancel out, so the group's centred rank sum
    is the same in the pooled samples as in the original table, and one ranking can be reused for every group.
    """
    rank_sums = materialize(_compute_rank_sums(df, columns, group_col))
    rank_sums = with_group_aggregates(
        rank_sums, ["variable"], everyone=F.sum("size"), all_cubes=F.sum("cubes")
    )
    n_group = F.col("size")
    n_total = F.col("everyone")
    ss_between = F.col("rank_sum") ** 2 * (1 / n_group + 1 / n_total)
    h = F.when(
        F.col("varies"),
        _h_statistic(
            ss_between, n_group + n_total, F.col("all_cubes") + F.col("added_cubes")
        ),
    )
    return (
        rank_sums.select(group_col, "variable", h.alias("h"))
        .withColumn(
            "p_value", F.round(chi_square_sf(F.col("h"), F.lit(1)), P_VALUE_DECIMALS)
        )
        .withColumn("different", F.col("p_value") <= alpha)
    )


def compare_tables(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a Kruskal-Wallis test between two tables per variable, flagging significant results as `different`."""
    pooled = left_df.select(*columns, F.lit(0).alias("_table")).union(
        right_df.select(*columns, F.lit(1))
    )
    return (
        kruskal_wallis(pooled, columns, "_table")
        .withColumn("different", F.col("p_value") <= alpha)
        .drop("dof")
    )


def pairwise_tukey_hsd(
    df: DataFrame, columns: Sequence[str], group_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run the Tukey-Kramer test on the means of each pair (`group_a`, `group_b`), for every variable.

    Rows are first aggregated to a count, mean and variance per group, so only these aggregates are paired.
    The confidence interval, `p_adj` and `different` are null where the pooled variance is 0 or undefined.
    """
    ss_within = F.when(
        F.min("value") < F.max("value"), F.var_pop("value") * F.count("*")
    ).otherwise(0.0)
    group_stats = (
        unpivot_numeric(df.filter(F.isnotnull(group_col)), columns, [group_col])
        .groupBy("variable", F.col(group_col).alias("id"))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            ss_within.alias("squares"),
        )
    )
    limit_error = F.raise_error(
        f"Pairwise tests take at most {MAX_COMPARED_GROUPS} groups."
    )
    pooled = group_stats.groupBy("variable").agg(
        F.sort_array(F.collect_list(F.struct("id", "n", "mean"))).alias("groups"),
        F.when(F.count("*") > MAX_COMPARED_GROUPS, limit_error)
        .otherwise(F.count("*"))
        .cast("int")
        .alias("k"),
        F.sum(F.col("n") - 1).alias("dof"),
        F.nullifzero(F.try_divide(F.sum("squares"), F.sum(F.col("n") - 1))).alias(
            "variance"
        ),
    )
    pairs = (
        pooled.select("*", F.posexplode("groups").alias("position", "a"))
        .withColumn(
            "b", F.explode(F.slice("groups", F.col("position") + 2, F.col("k")))
        )
        .withColumn("mean_diff", F.col("b.mean") - F.col("a.mean"))
        .withColumn(
            "error",
            F.sqrt(F.col("variance") / 2 * (1 / F.col("a.n") + 1 / F.col("b.n"))),
        )
    )
    mean_diff = F.col("mean_diff")
    std_error = F.col("error")
    k = F.col("k")
    dof = F.nullifzero("dof")
    return pairs.withColumn(
        "margin", studentized_range_isf(alpha, k, dof) * std_error
    ).select(
        "variable",
        F.col("a.id").alias("group_a"),
        F.col("b.id").alias("group_b"),
        "mean_diff",
        (mean_diff - F.col("margin")).alias("ci_lower"),
        (mean_diff + F.col("margin")).alias("ci_upper"),
        studentized_range_sf(F.abs(mean_diff) / std_error, k, dof).alias("p_adj"),
        (F.abs(mean_diff) > F.col("margin")).alias("different"),
    )


def recommend_variables(
    pairs: DataFrame, columns: Sequence[str], min_share: float = 0.6
) -> DataFrame:
    """Flag a variable as `keep` if more than `min_share` of its `pairwise_tukey_hsd` pairs differ significantly."""
    variables = pairs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("variable")
    )
    counts = (
        variables.unionByName(pairs, allowMissingColumns=True)
        .groupBy("variable")
        .agg(
            F.count("group_a").cast("int").alias("n_pairs"),
            F.count_if("different").cast("int").alias("n_different"),
        )
    )
    shares = counts.withColumn("share", F.try_divide("n_different", "n_pairs"))
    return shares.withColumn(
        "keep", F.coalesce(F.col("share") > min_share, F.lit(False))
    )


def _compute_rank_sums(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return the `size` and `rank_sum` per variable and group, using mid-ranks centred on the mean rank.

    For the tie correction, `cubes` is the group's contribution to the sum of cubed tie sizes, and `added_cubes`
    is the increase in that sum if the group's rows were duplicated.
    """
    rounded = df.filter(F.isnotnull(group_col)).withColumns(
        {name: F.round(column(name), RANK_DECIMALS) for name in columns}
    )
    ties = (
        value_counts(rounded, columns, [group_col])
        .groupBy("variable", "value")
        .agg(
            F.sum("n").alias("tie"),
            F.collect_list(F.struct(group_col, "n")).alias("members"),
        )
    )
    ranked = with_running_totals(ties, ["variable"], ["value"], ["tie"]).select(
        "*", F.inline("members")
    )
    n = F.col("n").cast("double")
    tie_size = F.col("tie").cast("double")
    centred_rank = F.col("tie_before") + (tie_size - F.col("tie_total")) / 2
    return ranked.groupBy("variable", group_col).agg(
        F.sum(n).alias("size"),
        F.sum(n * centred_rank).alias("rank_sum"),
        F.sum(n * tie_size**2).alias("cubes"),
        F.sum((tie_size + n) ** 3 - tie_size**3).alias("added_cubes"),
        F.bool_or(tie_size < F.col("tie_total")).alias("varies"),
    )


def _h_statistic(ss_between: Column, n: Column, sum_cubed_ties: Column) -> Column:
    """Return the H statistic: the between-group sum of squares of the ranks divided by the variance of all ranks."""
    return F.try_divide(12 * (n - 1) * ss_between, n**3 - sum_cubed_ties)
