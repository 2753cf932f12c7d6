"""Encode dirty numeric and categorical columns as features of bounded dimension and range."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.statistics import Fences
from wardledger.operators.joins import lookup_join
from wardledger.operators.quantiles import SortedColumns
from wardledger.sources.scratch import materialize

# Category means are shrunk towards zero by this many pseudo-observations, which keeps rare
# diagnoses near the average.
_PRIOR_ROWS = 3.0
# Fraction of values clipped at each tail of a column, to limit the effect of data entry errors.
_TAIL_FRACTION = 0.01


class Scale(NamedTuple):
    """Robust scaling parameters for a numeric column: its median and clipping bounds."""

    low: float
    median: float
    high: float
    value_count: int

    @property
    def unit(self) -> float:
        """Approximately one standard deviation for a normally distributed column."""
        return (self.high - self.low) / 5 or 1.0

    def clip(self, value: Column) -> Column:
        return Fences(F.lit(self.low), F.lit(self.high)).clamp(value)

    def encode(self, value: Column) -> Column:
        """Clip the value, subtract the median and divide by `unit`."""
        return (self.clip(value) - self.median) / self.unit

    def decode(self, encoded: Column) -> Column:
        return self.clip(encoded * self.unit + self.median)


def fit_scales(rows: DataFrame, numeric_cols: Sequence[str]) -> dict[str, Scale]:
    columns = SortedColumns(rows, numeric_cols)
    quantiles = columns.quantiles([_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION])
    return {
        x: Scale(*[value or 0.0 for value in quantiles[x]], columns.counts[x])
        for x in numeric_cols
    }


class TargetEncoder:
    """Encode categorical columns as smoothed per-category means of zero-centred targets.

    The statistics are stored in a lookup table and joined to the rows, so cardinality is unlimited.
    Null and unseen categories are encoded as zero.
    """

    def __init__(
        self,
        rows: DataFrame,
        categorical_cols: Sequence[str],
        targets: Sequence[Column],
    ):
        self._labels = categorical_cols
        self._values = targets
        self.columns = [
            f"_{name}_mean{i}" for name in categorical_cols for i in range(len(targets))
        ]
        exploded_df = rows.select(
            F.array(*targets).alias("values"),
            F.posexplode(F.array(*categorical_cols)).alias("place", "label"),
        )
        target_cols = [F.col("values")[i] for i in range(len(targets))]
        stats = F.array(
            *[
                F.struct(F.sum(x).alias("sum"), F.count(x).alias("count"))
                for x in target_cols
            ]
        )
        self._sums = materialize(
            exploded_df.groupBy("place", "label").agg(stats.alias("_sums"))
        )

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the target-encoded `columns` to rows outside the training set."""
        return self._add(rows, [F.lit(None)] * len(self._values))

    def add_to_own(self, rows: DataFrame) -> DataFrame:
        """Add the target-encoded `columns` to the training rows, using leave-one-out means."""
        return self._add(rows, self._values)

    def _add(self, rows: DataFrame, excluded_targets: Sequence[Column]) -> DataFrame:
        means = []
        for i, excluded in enumerate(excluded_targets):
            total, count = (F.col("_sums")[i][field] for field in ("sum", "count"))
            smoothed_count = count - excluded.isNotNull().cast("int") + _PRIOR_ROWS
            means.append(
                F.zeroifnull((total - F.zeroifnull(excluded)) / smoothed_count)
            )
        joined_df, names = rows, iter(self.columns)
        for position, column in enumerate(self._labels):
            stats_df = (
                self._sums.where(F.col("place") == position)
                .drop("place")
                .toDF(column, "_sums")
            )
            joined_df = lookup_join(
                joined_df, stats_df, column, "left", sample_from=rows
            )
            joined_df = joined_df.withColumns(
                {next(names): mean for mean in means}
            ).drop("_sums")
        return joined_df


def signed_log1p(value: Column) -> Column:
    """Apply a sign-preserving log, defined at zero. Costs and stays scale multiplicatively."""
    return F.signum(value) * F.log1p(F.abs(value))


def signed_expm1(log_value: Column) -> Column:
    return F.signum(log_value) * F.expm1(F.abs(log_value))
