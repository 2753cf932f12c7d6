"""Streaming alerts on the billing feed for high-risk patients and bills stuck in 'Pending'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import (
    is_high_risk_age,
    is_pending,
    join_patient_attributes,
)
from wardledger.functions.dates import full_days_between
from wardledger.operators.changes import earliest_per_key
from wardledger.schemas import MESSAGE_ORDER_COLUMNS
from wardledger.sources.store import Append, TableUpdates, TableStore, Upsert
from wardledger.streaming.job import StreamJob
from wardledger.streaming.state import closing_runs, running_min_by_key

HIGH_RISK_ALERTS = "high_risk_alerts"
PENDING_BILLS = "pending_bills"
STUCK_AFTER_DAYS = 30

_FEED_HIGH_WATER_MARK = "billing_feed_clock"


def high_risk_alerts_job(messages: DataFrame, patients: DataFrame) -> StreamJob:
    """Append an alert when a message first shows a bill pending for a patient over 60.

    A bill gets another alert only if it is reassigned to another high-risk patient, or a late
    message shows it was pending earlier. `get_current_alerts` deduplicates to one alert per bill.
    """
    high_risk_patients = patients.where(is_high_risk_age())

    def process_batch(store: TableStore, batch: DataFrame) -> TableUpdates:
        return {
            HIGH_RISK_ALERTS: Append(
                join_patient_attributes(
                    batch, high_risk_patients, "name", "age", "diagnosis"
                )
            )
        }

    keys = ["bill_id", "patient_id"]
    pending = messages.where(is_pending() & F.col("patient_id").isNotNull())
    source = running_min_by_key(
        pending.select(*keys, *MESSAGE_ORDER_COLUMNS, "total_amount"), keys
    )
    return StreamJob(HIGH_RISK_ALERTS, source, process_batch, rereads_batch=True)


def get_current_alerts(store: TableStore) -> DataFrame:
    """Return one alert per bill, from its earliest qualifying message."""
    return earliest_per_key(store.read(HIGH_RISK_ALERTS), "bill_id").select(
        "bill_id",
        F.col("changed_at").alias("alerted_at"),
        *["patient_id", "name", "age", "diagnosis", "total_amount"],
    )


def stuck_pending_job(messages: DataFrame) -> StreamJob:
    """Maintain `pending_bills`, with the start of each bill's current continuous pending period."""

    def process_batch(store: TableStore, batch: DataFrame) -> TableUpdates:
        pending_since = F.col("first.changed_at").alias("pending_since")
        is_not_pending = F.col("first").isNull().alias("moved_on")
        bills = batch.select(
            "bill_id",
            "last.patient_id",
            "last.total_amount",
            pending_since,
            is_not_pending,
        )
        batch_event_times = batch.select("last.changed_at")
        event_times = store.read_or_empty(
            _FEED_HIGH_WATER_MARK, batch_event_times.schema
        ).union(batch_event_times)
        return {
            PENDING_BILLS: Upsert(bills, ("bill_id",), removed_if="moved_on"),
            _FEED_HIGH_WATER_MARK: event_times.agg(
                F.max("changed_at").alias("changed_at")
            ),
        }

    required_columns = (
        "bill_id",
        *MESSAGE_ORDER_COLUMNS,
        "payment_status",
        "patient_id",
        "total_amount",
    )
    source = closing_runs(
        messages.select(*required_columns), "bill_id", is_pending().eqNullSafe(True)
    )
    return StreamJob("stuck_pending", source, process_batch, rereads_batch=True)


def get_stuck_bills(store: TableStore, days: int = STUCK_AFTER_DAYS) -> DataFrame:
    """Return bills pending for at least `days` days as of the feed's latest event time."""
    days_pending = full_days_between(
        F.col("pending_since"), store.read(_FEED_HIGH_WATER_MARK).scalar()
    )
    return (
        store.read(PENDING_BILLS)
        .withColumn("days_pending", days_pending)
        .where(days_pending >= days)
    )
