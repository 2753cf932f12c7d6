"""Forecast monthly admissions per ward.

Ward-level counts are noisy, so trend and seasonality are fitted to hospital-wide monthly totals,
and the forecast is allocated to wards by their recent share of admissions.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.money import sum_or_zero

# Log-scale prior standard deviations: intercept, annual trend, annual and semiannual Fourier terms.
_PRIOR_STDDEVS = np.array([100.0, 0.2, 0.3, 0.3, 0.03, 0.03])
# Monthly standard deviation around trend and seasonality, excluding sampling noise.
_MONTHLY_STDDEV = 0.03
# A residual of this many standard deviations gets half weight, so bad dates can't skew the trend.
_OUTLIER_STDDEVS = 2.5
_IRLS_ITERATIONS = 20
_SHARE_HALF_LIFE_MONTHS = 24


def forecast_admissions(
    patients: DataFrame, first_month: str, months: int = 6
) -> DataFrame:
    """Return monthly `forecast_count` and `actual_count` for each ward with admission history.

    The forecast covers `months` months from the ISO date `first_month` and is fitted only on
    admissions from earlier months.
    """
    start = date.fromisoformat(first_month).replace(day=1)
    admission_date = F.col("admission_date")
    offset = (
        (F.year(admission_date) - start.year) * 12
        + F.month(admission_date)
        - start.month
    )
    admissions_df = patients.where(admission_date.isNotNull()).select(
        "ward", offset.alias("offset")
    )

    history = (
        admissions_df.where(F.col("offset") < 0).groupBy("offset").count().collect()
    )
    past_months, counts = np.array(sorted(history) or [(-1, 1)], dtype=float).T
    totals = _extrapolate(past_months, counts, np.arange(months))

    def recency_weight(month):
        return 0.5 ** ((float(past_months[-1]) - month) / _SHARE_HALF_LIFE_MONTHS)

    weighted_count = F.sum(
        F.when(F.col("offset") < 0, recency_weight(F.col("offset")) * F.col("count"))
    )
    ward_share = weighted_count / float(recency_weight(past_months) @ counts)
    forecasts = [
        F.struct(
            F.add_months(F.lit(start.isoformat()).cast("date"), horizon).alias(
                "admission_month"
            ),
            sum_or_zero(F.when(F.col("offset") == horizon, F.col("count"))).alias(
                "actual_count"
            ),
            (ward_share * float(total)).alias("forecast_count"),
        )
        for horizon, total in enumerate(totals)
    ]
    return (
        admissions_df.groupBy("ward", "offset")
        .count()
        .groupBy("ward")
        .agg(
            F.min("offset").alias("first_offset"), F.array(*forecasts).alias("outlook")
        )
        .where(F.col("first_offset") < 0)
        .select("ward", F.inline("outlook"))
    )


def _design_matrix(months: np.ndarray, centre: float) -> np.ndarray:
    fourier_terms = [
        fn(2 * np.pi * months / period) for period in (12, 6) for fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [np.ones(len(months)), (months - centre) / 12, *fourier_terms]
    )


def _extrapolate(
    past_months: np.ndarray, counts: np.ndarray, future_months: np.ndarray
) -> np.ndarray:
    """Fit trend and seasonality to log counts by robust regression and forecast `future_months`."""
    centre = np.average(past_months, weights=counts)
    design = _design_matrix(past_months, centre)
    log_counts = np.log(counts)
    weights = precision = 1 / (1 / counts + _MONTHLY_STDDEV**2)
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * weights
        coefs = np.linalg.solve(
            weighted @ design + np.diag(_PRIOR_STDDEVS**-2), weighted @ log_counts
        )
        weights = precision / (
            1 + precision * (log_counts - design @ coefs) ** 2 / _OUTLIER_STDDEVS**2
        )
    return np.exp(
        np.minimum(_design_matrix(future_months, centre) @ coefs, log_counts.max() + 1)
    )
