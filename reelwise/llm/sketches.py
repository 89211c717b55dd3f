"""Mergeable quantile sketches as tables of counts per logarithmic bucket (DDSketch, Masson et al. 2019).

Merging sums the counts, so a sketch does not depend on how its rows were partitioned, every task reduces a
hot group to a few hundred rows before the shuffle, and sketches of separate crawls can be combined later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
MIN_INDEXABLE_VALUE = 1e-6


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return (*keys, bucket, n) rows for a non-negative column. Nulls are skipped; 0 counts as `MIN_INDEXABLE_VALUE`."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col), F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that share the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count `n` and the named quantiles, each accurate to within `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    midpoint = (
        F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + BUCKET_GROWTH_FACTOR)
    )
    quantile_aggs = [
        F.min(F.when(F.col("reached") >= probability, midpoint)).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_aggs)
    )
