"""Trends, shares and correlations for the executive report's charts.

The unpartitioned windows in this module process only one row per calendar month or chart bar.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.analytics import reports
from wardledger.analytics.cases import aggregate_by_patient, join_patient_attributes
from wardledger.functions.dates import admission_month, stay_days
from wardledger.functions.money import mean_amount
from wardledger.functions.statistics import pearson
from wardledger.operators.correlation import pairwise_correlations
from wardledger.schemas import AMOUNT_COLUMNS, PATIENTS

CORRELATION_COLUMNS = ("age", *AMOUNT_COLUMNS, "stay_duration")


def stay_enrichment(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Enrich bills with patient columns and `stay_duration` as the base table for cost analysis."""
    stay_duration = stay_days().alias("stay_duration")
    return join_patient_attributes(
        billing, patients, *PATIENTS.value_columns, stay_duration
    )


def compute_correlation_matrix(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Correlate age, amounts and length of stay across bills, with one row per ordered pair.

    Each pair uses the bills where both values are non-null, counted in `pair_count`.
    """
    bills = join_patient_attributes(
        billing, patients, "age", stay_days().alias("stay_duration")
    )
    return pairwise_correlations(bills, CORRELATION_COLUMNS)


def compute_correlation_by_ward(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Correlate age, length of stay and mean bill per ward, weighting patients equally."""
    costs = aggregate_by_patient(
        billing, cost=mean_amount(F.sum("total_amount"), F.count("total_amount"))
    )
    metrics = {"age": F.col("age"), "stay": stay_days(), "cost": F.col("cost")}
    coefficients = [
        pearson(metrics[a], metrics[b]).alias(f"{a}_{b}_corr")
        for a, b in combinations(metrics, 2)
    ]
    return (
        patients.join(costs, "patient_id", "left")
        .groupBy("ward")
        .agg(F.count("*").alias("patient_count"), *coefficients)
    )


def _month_index() -> Column:
    """Return a zero-based month index that skips months without admissions."""
    return (F.row_number().over(Window.orderBy("admission_month")) - 1).alias(
        "month_index"
    )


def admission_trend(patients: DataFrame) -> DataFrame:
    """Return monthly admissions with a least-squares fit, which is null for a single month."""
    dated_patients = patients.where(F.col("admission_date").isNotNull())
    monthly_counts = reports.monthly_admissions(dated_patients).select(
        "admission_month",
        F.date_format("admission_month", "MMM yyyy").alias("month_label"),
        _month_index(),
        "admissions_count",
    )
    global_window = Window.partitionBy()
    return monthly_counts.select(
        "*",
        F.regr_slope("admissions_count", "month_index")
        .over(global_window)
        .alias("slope"),
        F.regr_intercept("admissions_count", "month_index")
        .over(global_window)
        .alias("intercept"),
    ).withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("month_index"))


def fit_admission_trend_by_diagnosis(patients: DataFrame) -> DataFrame:
    """Fit a least-squares line per diagnosis over all months with any admissions.

    A month without the diagnosis counts as zero. Zeros add nothing to the sums, and the sums over
    the month indices have closed forms, so there is no need to generate zero-count rows.
    """
    monthly_counts = patients.groupBy("diagnosis", admission_month()).count()
    counts = monthly_counts.where(F.col("admission_month").isNotNull())
    # Referencing the count keeps the shuffle identical in both branches, so Spark reuses it.
    months = (
        counts.where(F.col("count") > 0)
        .select("admission_month")
        .distinct()
        .select(
            "*", _month_index(), F.count("*").over(Window.partitionBy()).alias("months")
        )
    )
    n, admissions = F.max("months"), F.sum("count")
    moment = F.sum(F.col("count") * (2 * F.col("month_index") - F.col("months") + 1))
    slope = F.try_divide(6.0 * moment, n * (n * n - 1.0))
    return (
        counts.join(months, "admission_month")
        .groupBy("diagnosis")
        .agg(
            admissions.alias("admissions_count"),
            F.count("*").cast("int").alias("active_months"),
            slope.alias("slope"),
            (admissions / n - slope * (n - 1) / 2).alias("intercept"),
        )
    )


def compute_payment_status_shares(billing: DataFrame) -> DataFrame:
    """Return each status's share to one decimal place, flagging exactly one as the largest."""
    counts = reports.count_bills_by_status(billing)
    status = F.col("payment_status")
    sort_key = F.struct(-F.col("status_count"), status.isNull(), status)
    dominant_status = counts.agg(F.min_by(status, sort_key)).scalar()
    return (
        reports.with_percentage(counts, "status_count", places=1)
        .withColumnRenamed("percentage", "share_percent")
        .withColumn("is_dominant", status.eqNullSafe(dominant_status))
    )


def rank_diagnoses_for_chart(patients: DataFrame) -> DataFrame:
    """Return the top diagnoses with labels and bar positions assigned by ascending count."""
    window = Window.orderBy("diagnosis_count", F.asc_nulls_last("diagnosis"))
    return reports.top_diagnoses(patients).select(
        "diagnosis",
        "diagnosis_count",
        F.row_number().over(window).alias("bar_position"),
        F.col("diagnosis_count").cast("string").alias("count_label"),
    )


def build_chart_series(
    patients: DataFrame, billing: DataFrame, trend: DataFrame
) -> dict[str, DataFrame]:
    """Return each chart series by name as `label` and `value`. `trend` is from `admission_trend`."""

    def to_series(df: DataFrame, label_col: Column | str, value_col: str) -> DataFrame:
        return df.select(label_col, F.col(value_col).cast("double")).toDF(
            "label", "value"
        )

    cell_label = F.concat_ws(":", "col_a", "col_b")
    return {
        "top_diagnoses": to_series(
            rank_diagnoses_for_chart(patients), "diagnosis", "diagnosis_count"
        ),
        "monthly_admissions": to_series(trend, "month_label", "admissions_count"),
        "admission_trend": to_series(trend, "month_label", "fitted").dropna(
            subset="value"
        ),
        "payment_status": to_series(
            compute_payment_status_shares(billing), "payment_status", "share_percent"
        ),
        "correlation": to_series(
            compute_correlation_matrix(patients, billing), cell_label, "corr"
        ),
    }
