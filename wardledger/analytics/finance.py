"""Accounts, revenue and receivables. Sums are exact decimals, and 0 where there are no values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import (
    is_high_risk_age,
    is_pending,
    aggregate_by_patient,
    total_if_status,
    join_patient_attributes,
)
from wardledger.functions.dates import admission_month
from wardledger.functions.money import cents, sum_or_zero
from wardledger.functions.statistics import Fences
from wardledger.operators.outliers import with_group_fences
from wardledger.schemas import CLAIMED, PAID, PENDING
from wardledger.sources.scratch import materialize

# Aging report buckets, mapped to their maximum days outstanding (inclusive).
AGING_BUCKETS = {"up_to_30": 30, "31_to_90": 90, "91_to_365": 365}
OLDEST_AGING_BUCKET = "over_365"

ROLLUP_LEVELS = ("ward", "diagnosis", "admission_month")


def summarize_patient_accounts(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Return amounts by status, the largest bill and a risk flag per patient, billed or not."""
    aggregates = {
        "bill_count": F.count("*"),
        "billed_amount": F.sum("total_amount"),
        "paid_amount": F.sum(total_if_status(PAID)),
        "pending_amount": F.sum(total_if_status(PENDING)),
        "claimed_amount": F.sum(total_if_status(CLAIMED)),
    }
    total = F.col("total_amount")
    sort_key = F.when(total.isNotNull(), F.struct(-total, "bill_id"))
    accounts = aggregate_by_patient(
        billing,
        **aggregates,
        largest_bill_id=F.min(sort_key)["bill_id"],
        any_pending=F.bool_or(is_pending()),
    )
    return patients.join(accounts, "patient_id", "left").select(
        "patient_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in aggregates],
        "largest_bill_id",
        F.coalesce(is_high_risk_age() & F.col("any_pending"), F.lit(False)).alias(
            "high_risk"
        ),
    )


def compute_revenue_rollup(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Roll up billed and pending revenue by ward, diagnosis and month, up to a grand total.

    `depth` is the number of levels that a row is grouped by. Each patient belongs to exactly one
    group at the finest grain, so patient counts are additive and need no distinct count.
    """
    accounts = aggregate_by_patient(
        billing,
        bill_count=F.count("*"),
        patient_count=F.lit(1),
        billed_amount=F.sum("total_amount"),
        pending_amount=F.sum(total_if_status(PENDING)),
    )
    sums = [
        sum_or_zero(name).alias(name)
        for name in accounts.columns
        if name != "patient_id"
    ]
    depth = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    return (
        patients.select("patient_id", "ward", "diagnosis", admission_month())
        .join(accounts, "patient_id")
        .groupBy(*ROLLUP_LEVELS)
        .agg(*sums)
        .rollup(*ROLLUP_LEVELS)
        .agg(depth.alias("depth"), *sums)
        .select("depth", *ROLLUP_LEVELS, *accounts.columns[1:])
    )


def compute_pending_aging(
    patients: DataFrame, billing: DataFrame, reporting_date: str
) -> DataFrame:
    """Bucket each provider's pending bills by days from discharge to the ISO reporting date.

    Bills without a matching patient or a discharge date go in the 'undated' bucket.
    """
    # Pre-aggregate hot keys (null patient IDs, house accounts) to one row per provider.
    pending = (
        billing.where(is_pending())
        .groupBy("patient_id", "insurance_provider")
        .agg(F.count("*").alias("bills"), F.sum("total_amount").alias("amount"))
    )
    days_outstanding = F.datediff(F.lit(reporting_date).cast("date"), "discharge_date")
    bucket = F.when(days_outstanding.isNull(), "undated")
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(days_outstanding <= max_days, name)
    return (
        pending.join(patients, "patient_id", "left")
        .groupBy(
            "insurance_provider",
            bucket.otherwise(OLDEST_AGING_BUCKET).alias("wait_band"),
        )
        .agg(
            F.sum("bills").alias("bill_count"),
            sum_or_zero("amount").alias("pending_amount"),
        )
    )


def cap_costs_by_diagnosis(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Cap totals at per-diagnosis IQR fences, so costly conditions aren't treated as outliers."""
    bills = join_patient_attributes(billing, patients, "diagnosis")
    totals = materialize(bills.select("bill_id", "diagnosis", "total_amount"))
    total_cents = cents(F.col("total_amount"))
    fences = Fences(F.col("lower_fence"), F.col("upper_fence"))
    return with_group_fences(totals, "diagnosis", total_cents).select(
        *totals.columns,
        (fences.clamp(total_cents) / 100).alias("capped_amount"),
        fences.excludes(total_cents).alias("is_outlier"),
    )
