"""Estimate the cost of an extra hospital day with outlier-robust least absolute deviations (LAD).

Each pass aggregates bills into a bounded grid, binned by length of stay and by residual from the
current line. Replacing each bill with its cell mean never increases a line's error, and preserves
the error of the line used to build the grid. The grids therefore give a lower bound on the optimal
error and the next candidate line, as in a cutting-plane method. The search stops once the best
error is within tolerance of that bound, which usually takes three passes.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import join_patient_attributes
from wardledger.functions.dates import stay_days
from wardledger.sources.scratch import temporary
from wardledger.sources.tables import create_local_dataframe

# The fit's mean absolute error exceeds the optimum by at most these two tolerances combined.
RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 5e-3

_SCHEMA = (
    "bill_count long, intercept double, cost_per_day double, mean_abs_error double"
)
_SEARCH_PRECISION = 1e-5
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class _Line(NamedTuple):
    intercept: float
    slope: float


class _Grid(NamedTuple):
    """Per-cell fraction of bills, mean length of stay and mean amount."""

    share: np.ndarray
    stay: np.ndarray
    amount: np.ndarray

    def error(self, line: _Line) -> float:
        residual = self.amount - line.slope * self.stay - line.intercept
        return float(np.sum(self.share * np.abs(residual)))


def robust_cost_line(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Return a one-row LAD fit of total amount on stay, null with fewer than two distinct stays."""
    spark = patients.sparkSession
    bills = join_patient_attributes(billing, patients, stay_days().alias("stay"))
    observations = bills.select(
        "stay", F.col("total_amount").cast("double").alias("amount")
    ).dropna()
    with temporary(spark, observations) as points:
        bill_count, stay_range, amount_range, mean_stay, mean_amount = points.agg(
            F.count("*"),
            *[F.max(name) - F.min(name) for name in points.columns],
            *[F.rint(F.avg(name)) for name in points.columns],
        ).first()
        if not stay_range:
            return create_local_dataframe(
                spark, [(bill_count, None, None, None)], _SCHEMA
            )

        line, grids, errors = _Line(mean_amount, 0.0), [], {}
        while True:
            grids.append(_build_residual_grid(points, line, mean_stay))
            errors[line] = grids[-1].error(line)
            # The amount range bounds the slope: an optimal line joins two points at least a day apart.
            line, lower_bound = _fit_minimax_line(
                grids, steepest=amount_range, stay_range=stay_range
            )
            best_line = min(errors, key=errors.get)
            if (
                errors[best_line]
                <= lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
            ):
                return create_local_dataframe(
                    spark, [(bill_count, *best_line, errors[best_line])], _SCHEMA
                )


def _log_bin(value: Column, bins_per_log_unit: int) -> Column:
    """Return a signed logarithmic bin index. Bins widen away from zero and never span it."""
    return F.signum(value) * F.ceil(F.log1p(F.abs(value)) * bins_per_log_unit)


def _build_residual_grid(points: DataFrame, line: _Line, mean_stay: float) -> _Grid:
    residual = F.col("amount") - line.slope * F.col("stay") - line.intercept
    cells = (
        points.groupBy(
            _log_bin(F.col("stay") - mean_stay, 16).alias("across"),
            _log_bin(residual, 8).alias("up"),
        )
        .agg(
            F.count("*").alias("bills"),
            *[F.avg(name).alias(name) for name in points.columns],
        )
        .toArrow()
        .sort_by([("across", "ascending"), ("up", "ascending")])
    )
    bill_counts, stay, amount = (
        cells[name].to_numpy() for name in ("bills", "stay", "amount")
    )
    return _Grid(bill_counts / bill_counts.sum(), stay, amount)


def _fit_minimax_line(
    grids: Sequence[_Grid], steepest: float, stay_range: int
) -> tuple[_Line, float]:
    """Return the line that minimizes the maximum error across grids, along with that error."""

    def max_error(line: _Line) -> float:
        return max(grid.error(line) for grid in grids)

    def fit_intercept(slope: float) -> _Line:
        offsets = np.concatenate([grid.amount - slope * grid.stay for grid in grids])
        intercept = _minimize(
            lambda x: max_error(_Line(x, slope)),
            offsets.min(),
            offsets.max(),
            _SEARCH_PRECISION,
        )
        return _Line(intercept, slope)

    slope = _minimize(
        lambda x: max_error(fit_intercept(x)),
        -steepest,
        steepest,
        _SEARCH_PRECISION / stay_range,
    )
    line = fit_intercept(slope)
    return line, max_error(line)


def _minimize(
    objective: Callable[[float], float], low: float, high: float, tolerance: float
) -> float:
    """Minimize a convex function by golden-section search. The bounds swap when it reverses."""
    steps = math.ceil(math.log(tolerance / max(high - low, tolerance), _GOLDEN_SECTION))
    best_x = low + _GOLDEN_SECTION * (high - low)
    min_value = objective(best_x)
    for _ in range(steps):
        probe = low + _GOLDEN_SECTION * (best_x - low)
        if (value := objective(probe)) < min_value:
            high, best_x, min_value = best_x, probe, value
        else:
            low, high = high, probe
    return float(best_x)
