"""Survival functions missing from Spark SQL. Intended for aggregated test statistics, not raw rows."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-square variable with `dof` degrees of freedom exceeds `statistic`."""
    return _apply_memoized(_chi_square_sf, statistic, dof)


def studentized_range_sf(statistic: Column, groups: Column, dof: Column) -> Column:
    """Return the probability that the studentized range of `groups` means exceeds `statistic`."""
    return _apply_memoized(
        lambda q, k, df: _build_studentized_range_sf(k, df)(q), statistic, groups, dof
    )


def studentized_range_isf(alpha: float, groups: Column, dof: Column) -> Column:
    """Return the critical value of the studentized range at significance level `alpha`."""
    return _apply_memoized(_studentized_range_isf, F.lit(alpha), groups, dof)


def _apply_memoized(func: Callable[..., float], *args: Column) -> Column:
    """Apply `func` as an Arrow UDF, once per distinct argument tuple in a batch. Any null argument yields null."""

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in columns)))
        results = {row: func(*row) for row in set(rows) if None not in row}
        return pa.array([results.get(row) for row in rows], pa.float64())

    return F.arrow_udf(evaluate_batch, "double")(*args)


def _chi_square_sf(statistic: float, dof: int) -> float:
    """Evaluate the finite series of the incomplete gamma function for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0.0))


def _build_studentized_range_sf(groups: int, dof: int) -> Callable[[float], float]:
    """Build the survival function by trapezoidal integration over the maximum mean and log sample standard deviation."""
    erfc = np.vectorize(math.erfc)
    z_max = np.linspace(-8.5, 8.5, 121)
    z_max_cdf = erfc(-z_max / math.sqrt(2)) / 2
    z_max_weights = np.exp(-(z_max**2) / 2)
    z_max_weights /= z_max_weights.sum()

    width = 6 / math.sqrt(dof)
    log_std = np.linspace(-width - 25 / dof, min(width, 2.5), 81 + 320 // dof)
    std_weights = np.exp(dof * (log_std - np.expm1(2 * log_std) / 2))
    std_weights /= std_weights.sum()

    def sf(statistic: float) -> float:
        z_min = z_max - statistic * np.exp(log_std)[:, None]
        integrand = groups * (z_max_cdf - erfc(-z_min / math.sqrt(2)) / 2) ** (
            groups - 1
        )
        return float(np.clip(1 - std_weights @ integrand @ z_max_weights, 0, 1))

    return sf


def _studentized_range_isf(alpha: float, groups: int, dof: int) -> float:
    sf = _build_studentized_range_sf(groups, dof)
    low, high = 0.0, 4.0
    while sf(high) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-11 * high:
        mid = (low + high) / 2
        low, high = (mid, high) if sf(mid) > alpha else (low, mid)
    return high
