"""Outlier fences and correlation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.missing import null_if_nan

# Tukey's rule: outliers lie more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """Lower and upper outlier bounds. A null fence leaves that side unbounded."""

    lower: Column
    upper: Column

    @classmethod
    def around(cls, q1: Column | float | None, q3: Column | float | None) -> "Fences":
        q1_col = F.lit(q1).cast("double")
        q3_col = F.lit(q3).cast("double")
        margin = IQR_MULTIPLIER * (q3_col - q1_col)
        return cls(null_if_nan(q1_col - margin), null_if_nan(q3_col + margin))

    def excludes(self, value: Column) -> Column:
        """Check whether the value is strictly outside the fences. Return false for null."""
        return F.coalesce((value < self.lower) | (value > self.upper), F.lit(False))

    def clamp(self, value: Column) -> Column:
        """Clamp the value to the fences. Unlike `least`, this preserves nulls."""
        return (
            F.when(value < self.lower, self.lower)
            .when(value > self.upper, self.upper)
            .otherwise(value)
        )


def is_non_constant(value: Column) -> Column:
    """Check whether a group's values differ. Variance is unreliable here due to rounding error."""
    return F.min(value) < F.max(value)


def pearson_from_moments(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Compute Pearson's r from second moments, clamped to [-1, 1] in case of rounding error."""
    correlation = F.try_divide(covariance, F.sqrt(x_variance * y_variance))
    return Fences(F.lit(-1.0), F.lit(1.0)).clamp(correlation)


def pearson(x_col: Column, y_col: Column) -> Column:
    """Compute Pearson's r over a group's non-null pairs, or null if either column is constant.

    The built-in `corr` raises on a constant column in ANSI mode.
    """
    x = F.when(y_col.isNotNull(), x_col)
    y = F.when(x_col.isNotNull(), y_col)
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        pearson_from_moments(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)),
    )
