"""Incrementally maintained streaming reports. Each micro-batch applies only its delta."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.reports import with_percentage
from wardledger.functions.dates import stay_days
from wardledger.functions.money import rounded_ratio, sum_or_zero
from wardledger.plans.running_reports import IncrementalReport
from wardledger.schemas import (
    BILLING,
    CLAIMED,
    DATE_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    MONEY_SUM_TYPE,
    PATIENTS,
)
from wardledger.sources.store import Append, TableUpdates, TableStore, Upsert
from wardledger.streaming.job import StreamJob
from wardledger.streaming.state import track_latest_changes, deduplicate_stream

DAILY_CLAIMS = "daily_claims"
LATE_CLAIMS = "late_claims"

LATE_AFTER_HOURS = 48


def _ward_metrics(patients: DataFrame) -> DataFrame:
    return patients.select(
        "ward",
        F.lit(1).alias("patients"),
        F.col("discharge_date").isNull().cast("int").alias("inpatients"),
        stay_days().isNotNull().cast("int").alias("completed_stays"),
        stay_days().alias("stay_days"),
    )


def _with_average_stay(sums: DataFrame) -> DataFrame:
    average = rounded_ratio(F.col("stay_days"), F.col("completed_stays"))
    return sums.withColumn("avg_stay_days", average)


def _status_metrics(bills: DataFrame) -> DataFrame:
    return bills.select(
        "payment_status",
        F.lit(1).alias("status_count"),
        F.col("total_amount").isNotNull().cast("int").alias("amount_count"),
        F.col("total_amount").alias("amount_sum"),
    )


def _with_percentage_and_total(sums: DataFrame) -> DataFrame:
    total = F.when(F.col("amount_count") > 0, F.col("amount_sum"))
    return with_percentage(sums, "status_count").withColumn("total_amount", total)


# Inpatient count and average completed stay per ward. Patients count only in their latest ward.
STAY_BY_WARD = IncrementalReport(
    "stay_by_ward", PATIENTS, ("ward", *DATE_COLUMNS), _ward_metrics, _with_average_stay
)

# Bill count, percentage of bills and total amount per payment status.
PAYMENT_STATUS = IncrementalReport(
    "payment_status",
    BILLING,
    ("payment_status", "total_amount"),
    _status_metrics,
    _with_percentage_and_total,
)


def running_report_job(
    report: IncrementalReport, messages: DataFrame, updates_table: bool = False
) -> StreamJob:
    """Build a job that updates the report, and optionally its base table, from a change stream."""
    table = report.table

    def process_batch(store: TableStore, changes: DataFrame) -> TableUpdates:
        updates = {report.name: report.after(store, changes)}
        if updates_table:
            latest_records = changes.select(table.key, "new.*").select(table.columns)
            updates[table.name] = Upsert(latest_records, (table.key,))
        return updates

    value_columns = table.value_columns if updates_table else report.tracked
    source = track_latest_changes(
        messages.select(table.key, *MESSAGE_ORDER_COLUMNS, *value_columns), table.key
    )
    return StreamJob(report.name, source, process_batch, rereads_batch=True)


def _is_late() -> Column:
    allowed_lateness = F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    return F.col("posted_at") > F.col("changed_at") + allowed_lateness


def daily_claims_job(messages: DataFrame) -> StreamJob:
    """Aggregate claims by day and insurer into `daily_claims`, routing late ones to `late_claims`.

    Lateness is determined by each message's `posted_at` and `changed_at`. A watermark would make it
    depend on arrival order, and would drop late messages instead of retaining them.
    """

    def process_batch(store: TableStore, claims: DataFrame) -> TableUpdates:
        deltas = claims.select(
            F.col("changed_at").cast("date").alias("claim_date"),
            "insurance_provider",
            (~_is_late()).cast("long").alias("claim_count"),
            F.when(~_is_late(), F.col("total_amount")).alias("claimed_amount"),
            _is_late().cast("long").alias("late_count"),
        )
        totals = (
            deltas.unionByName(store.read_or_empty(DAILY_CLAIMS, deltas.schema))
            .groupBy("claim_date", "insurance_provider")
            .agg(
                F.sum("claim_count").alias("claim_count"),
                sum_or_zero("claimed_amount")
                .cast(MONEY_SUM_TYPE)
                .alias("claimed_amount"),
                F.sum("late_count").alias("late_count"),
            )
        )
        return {DAILY_CLAIMS: totals, LATE_CLAIMS: Append(claims.where(_is_late()))}

    claims = messages.where(F.col("payment_status") == CLAIMED)
    return StreamJob(
        DAILY_CLAIMS, deduplicate_stream(claims), process_batch, rereads_batch=True
    )
