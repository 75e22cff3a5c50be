"""Ratios and statistics used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_two_decimals(number: Column) -> Column:
    """Round to two decimals by multiplying by 100, rounding half to even and dividing by 100.

    `F.round` and `F.bround` use the decimal representation instead and return 0.58 for 23/40, whereas the
    published reports show 0.57.
    """
    return F.rint(number * 100) / 100


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to two decimals, or null if `denominator` is 0."""
    return round_two_decimals(F.try_divide(numerator, denominator) * 100)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant.

    Constant columns are detected by comparing min and max, since merging partial variances can leave a small
    floating-point error when the true variance is 0.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr))
