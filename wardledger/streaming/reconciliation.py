"""Reconciliation of the patient and billing feeds, either of which may lag behind the other.

A stream-stream join would require a watermark, and would produce a Cartesian product for hot keys
such as house accounts. Instead, one feed is aggregated per patient in Spark's state store, and
messages from the other are checked against those aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import flag_matches, lookup_join
from wardledger.sources.scratch import temporary
from wardledger.sources.store import Append, TableUpdates, TableStore, Upsert
from wardledger.streaming.job import StreamJob
from wardledger.streaming.state import (
    SEEN_AT,
    correlate_streams,
    filter_saved_events,
    split_batch,
)

PASSED_MESSAGES = "passed_billing_messages"
HELD_MESSAGES = "held_billing_messages"
UNBILLED_DISCHARGES = "unbilled_discharges"

BILLING_WINDOW_DAYS = 14

_FIRST_POSTINGS = "patient_first_postings"
# The timestamp is part of the key only to enable file skipping when filtering on it.
_EVENT_KEY = (SEEN_AT, "change_id")


def _build_unresolved_upsert(events: DataFrame) -> Upsert:
    """Build an upsert that inserts new unresolved events and deletes stored ones now resolved."""
    changes = events.where(F.col("is_listed") == F.col("is_closed")).drop("is_listed")
    return Upsert(changes, _EVENT_KEY, removed_if="is_closed")


def _union_new_and_stored(
    store: TableStore, table: str, new_events: DataFrame, keys_df: DataFrame
) -> DataFrame:
    stored_events = filter_saved_events(
        store.read_or_empty(table, new_events.schema), keys_df
    )
    return new_events.withColumn("is_listed", F.lit(False)).union(
        stored_events.select("*", F.lit(True))
    )


def hold_orphans_job(
    billing_messages: DataFrame, patient_messages: DataFrame, patients: DataFrame
) -> StreamJob:
    """Buffer each billing message in `held_billing_messages` until its patient is known.

    It is then appended exactly once to `passed_billing_messages`, where `needs_feed` indicates that
    the patient appears only in the feed. Messages with a null patient ID pass through immediately.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> TableUpdates:
        new_bills, billed_patients = split_batch(batch_df)
        feed_patients = billed_patients.where(F.col("known_at").isNotNull())
        new_patients = feed_patients.where(F.col("announced_at") == F.col(SEEN_AT))
        unmatched_patients = lookup_join(
            new_patients, patients.select("patient_id"), "patient_id", "left_anti"
        )
        bills = _union_new_and_stored(
            store, HELD_MESSAGES, new_bills, unmatched_patients
        )
        needs_feed = F.col("patient_id").isNotNull() & ~F.col("is_stored")
        flagged_bills = (
            bills.transform(flag_matches, patients, "patient_id", "is_stored")
            .transform(flag_matches, feed_patients, "patient_id", "is_announced")
            .withColumn("needs_feed", needs_feed)
            .withColumn("is_closed", ~needs_feed | F.col("is_announced"))
        )
        first_postings = feed_patients.select("patient_id", "known_at")
        with temporary(store.spark, flagged_bills) as materialized_df:
            passed_df = materialized_df.where("is_closed").select(
                *new_bills.columns, "needs_feed"
            )
            return store.write(
                {
                    PASSED_MESSAGES: Append(passed_df),
                    HELD_MESSAGES: _build_unresolved_upsert(
                        materialized_df.select(*bills.columns, "is_closed")
                    ),
                    _FIRST_POSTINGS: Upsert(first_postings, ("patient_id",)),
                }
            )

    aggregates = {
        "known_at": F.min("posted_at"),
        "announced_at": F.min(F.when(F.col("posted_at").isNotNull(), F.col(SEEN_AT))),
    }
    reference_df = patient_messages.select("patient_id", "posted_at")
    source = correlate_streams(
        billing_messages, reference_df, ["patient_id"], aggregates
    )
    return StreamJob("hold_orphans", source, process_batch, rereads_batch=True)


def message_states(store: TableStore) -> DataFrame:
    """Return every billing message with its `state`: 'accepted', 'released' or 'held'.

    A message is 'released', at `released_at`, if its patient was first posted after it. This is
    computed at read time because a patient's earliest message may arrive last.
    """
    is_released = F.col("needs_feed") & (F.col("known_at") > F.col("posted_at"))
    id_columns = ["change_id", "bill_id", "patient_id"]
    first_postings = store.read(_FIRST_POSTINGS)
    passed_df = lookup_join(
        store.read(PASSED_MESSAGES), first_postings, "patient_id", "left"
    ).select(
        *id_columns,
        F.when(is_released, "released").otherwise("accepted").alias("state"),
        F.when(is_released, F.col("known_at")).alias("released_at"),
    )
    held_df = store.read(HELD_MESSAGES).select(
        *id_columns, F.lit("held").alias("state")
    )
    return passed_df.unionByName(held_df, allowMissingColumns=True)


def _billing_window_index() -> Column:
    """Return the index of the `BILLING_WINDOW_DAYS`-day tumbling window containing `changed_at`."""
    return F.floor(F.unix_date(F.col("changed_at").cast("date")) / BILLING_WINDOW_DAYS)


def unbilled_discharges_job(
    patient_messages: DataFrame, billing_messages: DataFrame
) -> StreamJob:
    """Maintain `unbilled_discharges`: discharges with no billing message within two weeks.

    A discharge is inserted on arrival and deleted when a matching billing message arrives.
    Any message in the discharge's own two-week window matches. Only the last message of the
    previous window and the first of the next need checking, so two timestamps per window suffice.
    """
    join_keys = ["patient_id", "fortnight"]
    event_time = F.col("changed_at")

    def process_batch(store: TableStore, batch_df: DataFrame) -> TableUpdates:
        new_discharges, windows_df = split_batch(batch_df)
        newly_billed = windows_df.where(F.col("billed_at") == F.col(SEEN_AT))
        candidates = _union_new_and_stored(
            store, UNBILLED_DISCHARGES, new_discharges, newly_billed
        )
        coverage_df = windows_df.select(*join_keys, "covered_until", "covered_from")
        is_billed = (event_time <= F.col("covered_until")) | (
            event_time >= F.col("covered_from")
        )
        flagged_discharges = lookup_join(
            candidates, coverage_df, join_keys, "left"
        ).select(*candidates.columns, is_billed.eqNullSafe(True).alias("is_closed"))
        return {UNBILLED_DISCHARGES: _build_unresolved_upsert(flagged_discharges)}

    discharges = patient_messages.where(F.col("discharge_date").isNotNull()).select(
        *["change_id", "changed_at", "patient_id", "ward", "discharge_date"],
        _billing_window_index().alias("fortnight"),
    )
    window_offset = F.col("step")
    window_duration = F.make_dt_interval(F.lit(BILLING_WINDOW_DAYS))
    reference_df = (
        billing_messages.select("patient_id", "changed_at")
        .dropna()
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("fortnight", _billing_window_index() + window_offset)
    )
    aggregates = {
        "covered_until": F.max(
            F.when(window_offset >= 0, event_time + window_duration)
        ),
        "covered_from": F.min(F.when(window_offset < 0, event_time - window_duration)),
        "billed_at": F.max(F.when(window_offset.isNotNull(), F.col(SEEN_AT))),
    }
    source = correlate_streams(discharges, reference_df, join_keys, aggregates)
    return StreamJob(UNBILLED_DISCHARGES, source, process_batch, rereads_batch=True)
