"""Detect, cap and trim outliers using the interquartile range (IQR) with exact quartiles."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from wardledger.functions.columns import (
    column,
    get_columns_of_type,
    widen_to_fractional_type,
)
from wardledger.functions.missing import null_if_nan
from wardledger.functions.statistics import IQR_MULTIPLIER, Fences
from wardledger.operators.audit import Audited, Repair, apply_repairs, summarize_columns
from wardledger.operators.joins import lookup_join
from wardledger.operators.quantiles import SortedColumns, group_quantiles
from wardledger.sources.scratch import temporary
from wardledger.sources.tables import create_local_dataframe

OUTLIERS_CAPPED = "outliers_capped"

_TRIM_SCHEMA = "round_no int, value_count long, lower_fence double, upper_fence double, removed_count long"


class Quartiles(NamedTuple):
    """The quartiles of one column; all None if it has no values."""

    q1: float | None
    median: float | None
    q3: float | None

    @property
    def fences(self) -> Fences:
        return Fences.around(self.q1, self.q3)


def column_quartiles(
    df: DataFrame, columns: Sequence[str], gaps_as_median: bool = False
) -> dict[str, Quartiles]:
    """Compute exact quartiles, ignoring missing values or optionally imputing the median."""
    return compute_quartiles(SortedColumns(df, columns), gaps_as_median)


def compute_quartiles(
    sorted_columns: SortedColumns, gaps_as_median: bool = False
) -> dict[str, Quartiles]:
    quantiles = sorted_columns.quantiles([0.25, 0.5, 0.75], gaps_as_median)
    return {name: Quartiles(*values) for name, values in quantiles.items()}


def _as_double(name: str) -> Column:
    return null_if_nan(column(name).cast("double"))


def is_outlier(name: str, fences: Fences) -> Column:
    return fences.excludes(_as_double(name))


def outlier_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its quartiles, fences and outlier counts on each side."""
    metrics = {}
    for name, quartiles in column_quartiles(df, columns).items():
        value, fences = _as_double(name), quartiles.fences
        metrics[name] = {
            "value_count": F.count(value),
            "q1": F.lit(quartiles.q1).cast("double"),
            "q3": F.lit(quartiles.q3).cast("double"),
            "lower_fence": fences.lower,
            "upper_fence": fences.upper,
            "below_count": F.count_if(value < fences.lower),
            "above_count": F.count_if(value > fences.upper),
        }
    return summarize_columns(df, metrics)


def clamp_columns(
    df: DataFrame, fences: Mapping[str, Fences], tally: str | None = None
) -> Audited:
    """Clamp columns to precomputed fences, widening to a fractional type. NaN becomes null."""

    def build_repair(name: str, bounds: Fences) -> Repair:
        target_type = widen_to_fractional_type(df.schema[name].dataType)
        clamped = bounds.clamp(_as_double(name))
        is_out_of_bounds = is_outlier(name, bounds)
        if target_type != DoubleType():
            exact_value = column(name).cast(target_type)
            clamped = F.when(is_out_of_bounds, clamped.cast(target_type)).otherwise(
                exact_value
            )
        return Repair(clamped, is_out_of_bounds)

    repairs = {name: build_repair(name, bounds) for name, bounds in fences.items()}
    return apply_repairs(df, repairs, OUTLIERS_CAPPED, tally)


def cap_outliers(
    df: DataFrame, columns: Sequence[str], tally: str | None = None
) -> Audited:
    """Clamp each column to its own IQR fences without dropping any rows.

    Missing or non-numeric columns are skipped and reported with a count of 0. `tally` names an
    optional output column that counts the clamped values in each row.
    """
    numeric_cols = get_columns_of_type(df, NumericType, among=columns)
    fences = {
        name: stats.fences for name, stats in column_quartiles(df, numeric_cols).items()
    }
    capped_df, report = clamp_columns(df, fences, tally)
    skipped_metrics = [
        (OUTLIERS_CAPPED, name, 0) for name in columns if name not in numeric_cols
    ]
    return Audited(
        capped_df,
        report.union(
            create_local_dataframe(df.sparkSession, skipped_metrics, report.schema)
        ),
    )


def with_group_fences(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Add per-group `lower_fence` and `upper_fence` columns. Null keys form their own group."""
    fences = Fences.around(F.col("q1"), F.col("q3"))
    group_fences = group_quantiles(
        df, group_col, value, {"q1": 0.25, "q3": 0.75}
    ).select(
        column(group_col),
        fences.lower.alias("lower_fence"),
        fences.upper.alias("upper_fence"),
    )
    return lookup_join(df, group_fences, group_col, "left", match_nulls=True)


def trim_until_stable(df: DataFrame, value: Column) -> DataFrame:
    """Iteratively trim outliers until none remain, returning one summary row per iteration.

    The input is scanned once. Later iterations read only the distinct values and their counts.
    """
    value_counts = df.groupBy(null_if_nan(value.cast("double")).alias("value")).count()
    iterations = []
    with temporary(df.sparkSession, value_counts) as counts_df:
        remaining = SortedColumns(counts_df, ["value"], weight="count")
        while count := remaining.counts["value"]:
            q1, q3 = remaining.quantiles([0.25, 0.75])["value"]
            lower, upper = q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (
                q3 - q1
            )
            min_value, max_value = remaining.extremes("value")
            if min_value < lower or max_value > upper:
                is_in_bounds = F.col("value").between(
                    max(min_value, lower), min(max_value, upper)
                )
                remaining = SortedColumns(
                    counts_df.where(is_in_bounds), ["value"], weight="count"
                )
            removed_count = count - remaining.counts["value"]
            iterations.append((len(iterations) + 1, count, lower, upper, removed_count))
            if not removed_count:
                break
    return create_local_dataframe(df.sparkSession, iterations, _TRIM_SCHEMA)
