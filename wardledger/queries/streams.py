"""Streaming queries, each run until all available input has been processed.

When rerun with the same `output_dir`, a query resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wardledger.queries import shared_sql as sql
from wardledger.queries.shared_sql import expand_template, latest, rounded_division_sql
from wardledger.queries.support import open_store, open_seeded_store, with_doubles
from wardledger.schemas import AMOUNT_COLUMNS, BILLING
from wardledger.sources.tables import read_table, stream_table
from wardledger.streaming import alerts, dashboards, ingest, reconciliation


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the billing CSV lines, and return the stored and malformed row counts per file."""
    store = open_store(spark, output_dir)
    ingest.csv_ingest_job(stream_table(spark, data_dir, "csv_lines")).catch_up(store)
    return ingest.ingest_summary(store)


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (sound) AS stored_rows,
    count(*) FILTER (NOT sound) AS malformed_rows,
    sum(TRY_CAST(total_amount AS DOUBLE)) FILTER (sound) AS total_amount
FROM (
    SELECT *, readable AND {expand_template(f"coalesce({sql.IS_NUMERIC_TEMPLATE}, true)", AMOUNT_COLUMNS, " AND ")} AS sound
    FROM {sql.split_lines_sql(BILLING.name, BILLING.columns)}
) GROUP BY file_name
"""


def stream_clean_billing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw billing stream using the stored bills' quartiles, and return the result."""
    store = open_store(spark, output_dir)
    raw_billing = stream_table(spark, data_dir, "raw_billing")
    ingest.clean_billing_job(
        raw_billing, read_table(spark, data_dir, "billing")
    ).catch_up(store)
    return store.read(ingest.CLEANED_BILLS)


STREAM_CLEAN_BILLING_SQL = f"""
WITH {sql.NULL_HANDLING_CTES}, rules AS (
    SELECT {expand_template("median(@) AS @_median", AMOUNT_COLUMNS)}, {sql.AMOUNT_FENCES_SQL}
    FROM (SELECT {sql.AMOUNTS_AS_DOUBLE_SQL} FROM billing)
), filled AS (
    SELECT * REPLACE (
        {expand_template("coalesce(@, @_median) AS @", AMOUNT_COLUMNS)},
        {expand_template("coalesce(@, 'Unknown') AS @", sql.BILL_STRING_COLUMNS)}
    ) FROM (SELECT DISTINCT * FROM raw_bills), rules
)
SELECT {sql.BILL_COLUMNS_SQL}
FROM (SELECT * REPLACE ({expand_template(sql.CLAMP_TEMPLATE + " AS @", AMOUNT_COLUMNS)}) FROM filled)
"""


def stream_stay_by_ward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream patient changes, and return each ward's inpatient count and average completed stay."""
    store = open_store(spark, output_dir)
    report = dashboards.STAY_BY_WARD
    changes = stream_table(spark, data_dir, "patient_changes")
    dashboards.running_report_job(report, changes).catch_up(store)
    report_df = store.read(report.name)
    return with_doubles(
        report_df.select("ward", "inpatients", "completed_stays", "avg_stay_days")
    )


STREAM_STAY_BY_WARD_SQL = f"""
SELECT ward, count(*) - count(discharge_date) AS inpatients, count(stay) AS completed_stays,
    {rounded_division_sql("sum(stay)", "count(stay)")} AS avg_stay_days
FROM (
    SELECT *, discharge_date - admission_date AS stay FROM {latest("patient_changes", "patient_id")}
) GROUP BY ward
"""


def stream_payment_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream billing changes into the stored bills, and return the breakdown by payment status."""
    store = open_seeded_store(spark, data_dir, output_dir)
    report = dashboards.PAYMENT_STATUS
    changes = stream_table(spark, data_dir, "billing_changes")
    dashboards.running_report_job(report, changes, updates_table=True).catch_up(store)
    report_df = store.read(report.name)
    breakdown = report_df.select(
        "payment_status", "status_count", "percentage", "total_amount"
    )
    return with_doubles(breakdown)


STREAM_PAYMENT_STATUS_SQL = f"""
SELECT payment_status, count(*) AS status_count,
    {rounded_division_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage,
    sum(total_amount)::DOUBLE AS total_amount
FROM (
    SELECT {sql.BILL_COLUMNS_SQL} FROM {latest("billing_changes", "bill_id")}
    UNION ALL SELECT * FROM billing ANTI JOIN billing_changes USING (bill_id)
) GROUP BY payment_status
"""


def stream_daily_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream billing changes, and return the on-time and late claims per day and provider."""
    store = open_store(spark, output_dir)
    dashboards.daily_claims_job(
        stream_table(spark, data_dir, "billing_changes")
    ).catch_up(store)
    return with_doubles(store.read(dashboards.DAILY_CLAIMS))


STREAM_DAILY_CLAIMS_SQL = """
SELECT changed_at::DATE AS claim_date, insurance_provider,
    count(*) FILTER (NOT late) AS claim_count,
    coalesce(sum(total_amount) FILTER (NOT late), 0)::DOUBLE AS claimed_amount,
    count(*) FILTER (late) AS late_count
FROM (SELECT DISTINCT *, posted_at > changed_at + INTERVAL 48 HOURS AS late FROM billing_changes)
WHERE payment_status = 'Insurance Claimed' GROUP BY ALL
"""


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream billing changes, and return an alert for each pending bill of a patient over 60."""
    store = open_store(spark, output_dir)
    changes = stream_table(spark, data_dir, "billing_changes")
    alerts.high_risk_alerts_job(
        changes, read_table(spark, data_dir, "patients")
    ).catch_up(store)
    return with_doubles(alerts.get_current_alerts(store))


STREAM_HIGH_RISK_ALERTS_SQL = """
SELECT bill_id, changed_at AS alerted_at, patient_id, name, age, diagnosis,
    total_amount::DOUBLE AS total_amount
FROM billing_changes JOIN patients USING (patient_id) WHERE payment_status = 'Pending' AND age > 60
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY changed_at, change_id) = 1
"""


def stream_stuck_pending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream billing changes, and return the bills that have been pending for 30 days or more."""
    store = open_store(spark, output_dir)
    alerts.stuck_pending_job(stream_table(spark, data_dir, "billing_changes")).catch_up(
        store
    )
    return with_doubles(alerts.get_stuck_bills(store))


STREAM_STUCK_PENDING_SQL = """
WITH closing_runs AS (
    SELECT *, max(changed_at) OVER () AS now FROM billing_changes
    QUALIFY bool_and(payment_status IS NOT DISTINCT FROM 'Pending')
        OVER (PARTITION BY bill_id ORDER BY changed_at DESC, change_id DESC)
), pending AS (
    SELECT *, min(changed_at) OVER (PARTITION BY bill_id) AS pending_since FROM closing_runs
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT bill_id, patient_id, total_amount::DOUBLE AS total_amount, pending_since,
    ((epoch_us(now) - epoch_us(pending_since)) // 86400000000)::INTEGER AS days_pending
FROM pending WHERE days_pending >= 30
"""


def stream_hold_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both feeds, and return whether each billing message was held for a missing patient."""
    store = open_store(spark, output_dir)
    reconciliation.hold_orphans_job(
        stream_table(spark, data_dir, "billing_changes"),
        stream_table(spark, data_dir, "patient_changes"),
        read_table(spark, data_dir, "patients"),
    ).catch_up(store)
    return reconciliation.message_states(store)


STREAM_HOLD_ORPHANS_SQL = """
SELECT DISTINCT change_id, bill_id, patient_id,
    CASE WHEN patient_id IS NULL OR patient_id IN (SELECT patient_id FROM patients)
            OR known_at <= posted_at THEN 'accepted'
        WHEN known_at IS NOT NULL THEN 'released' ELSE 'held' END AS state,
    CASE WHEN known_at > posted_at AND patient_id NOT IN (SELECT patient_id FROM patients)
        THEN known_at END AS released_at
FROM billing_changes
LEFT JOIN (SELECT patient_id, min(posted_at) AS known_at FROM patient_changes GROUP BY ALL)
    USING (patient_id)
"""


def stream_unbilled_discharges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both feeds, and return the discharges with no billing message within two weeks."""
    store = open_store(spark, output_dir)
    reconciliation.unbilled_discharges_job(
        stream_table(spark, data_dir, "patient_changes"),
        stream_table(spark, data_dir, "billing_changes"),
    ).catch_up(store)
    unbilled_df = store.read(reconciliation.UNBILLED_DISCHARGES)
    return unbilled_df.select(
        "change_id", "changed_at", "patient_id", "ward", "discharge_date"
    )


STREAM_UNBILLED_DISCHARGES_SQL = """
SELECT DISTINCT change_id, changed_at, patient_id, ward, discharge_date
FROM patient_changes AS discharge
WHERE discharge_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM billing_changes AS bill
    WHERE bill.patient_id = discharge.patient_id AND bill.changed_at
        BETWEEN discharge.changed_at - INTERVAL 14 DAYS AND discharge.changed_at + INTERVAL 14 DAYS
)
"""
