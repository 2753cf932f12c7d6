"""Patient accounts, revenue, receivables and payment status history."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import finance
from wardledger.operators.changes import value_periods
from wardledger.queries.shared_sql import (
    CLAMP_TEMPLATE,
    LOWER_FENCE,
    ADMISSION_MONTH_SQL,
    IS_OUTLIER_TEMPLATE,
    UPPER_FENCE,
    expand_template,
)
from wardledger.queries.support import (
    resolve_output_dir,
    read_stored_tables,
    with_doubles,
)
from wardledger.sources.scratch import save_parquet
from wardledger.sources.tables import read_table

_TOTAL_IF_STATUS = (
    "coalesce(sum(total_amount) FILTER (payment_status = '{}'), 0)::DOUBLE"
)


def patient_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed, paid, pending and claimed amounts per patient."""
    return with_doubles(
        finance.summarize_patient_accounts(*read_stored_tables(spark, data_dir))
    )


PATIENT_ACCOUNTS_SQL = f"""
SELECT patient_id, count(bill_id) AS bill_count,
    coalesce(sum(total_amount), 0)::DOUBLE AS billed_amount,
    {_TOTAL_IF_STATUS.format("Paid")} AS paid_amount,
    {_TOTAL_IF_STATUS.format("Pending")} AS pending_amount,
    {_TOTAL_IF_STATUS.format("Insurance Claimed")} AS claimed_amount,
    first(bill_id ORDER BY total_amount DESC, bill_id) FILTER (total_amount IS NOT NULL)
        AS largest_bill_id,
    coalesce(bool_or(age > 60 AND payment_status = 'Pending'), false) AS high_risk
FROM patients LEFT JOIN billing USING (patient_id) GROUP BY patient_id
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by ward, diagnosis and admission month, with subtotals at every level."""
    return with_doubles(
        finance.compute_revenue_rollup(*read_stored_tables(spark, data_dir))
    )


REVENUE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(ward, diagnosis, admission_month)))::INTEGER AS depth,
    ward, diagnosis, admission_month,
    count(*) AS bill_count, count(DISTINCT patient_id) AS patient_count,
    coalesce(sum(total_amount), 0)::DOUBLE AS billed_amount,
    {_TOTAL_IF_STATUS.format("Pending")} AS pending_amount
FROM (SELECT *, {ADMISSION_MONTH_SQL} AS admission_month FROM patients) JOIN billing USING (patient_id)
GROUP BY ROLLUP (ward, diagnosis, admission_month) HAVING count(*) > 0
"""


def pending_aging(
    spark: SparkSession, data_dir: str, reporting_date: str = "2026-01-01"
) -> DataFrame:
    """Group each provider's pending bills into aging buckets by days since discharge."""
    return with_doubles(
        finance.compute_pending_aging(
            *read_stored_tables(spark, data_dir), reporting_date
        )
    )


PENDING_AGING_SQL = """
SELECT insurance_provider,
    CASE WHEN wait IS NULL THEN 'undated' WHEN wait <= 30 THEN 'up_to_30'
        WHEN wait <= 90 THEN '31_to_90' WHEN wait <= 365 THEN '91_to_365'
        ELSE 'over_365' END AS wait_band,
    count(*) AS bill_count, coalesce(sum(total_amount), 0)::DOUBLE AS pending_amount
FROM billing
LEFT JOIN (SELECT patient_id, DATE '2026-01-01' - discharge_date AS wait FROM patients)
    USING (patient_id)
WHERE payment_status = 'Pending' GROUP BY ALL
"""


def cap_costs_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's total before and after capping at the IQR fences for its diagnosis."""
    return with_doubles(
        finance.cap_costs_by_diagnosis(*read_stored_tables(spark, data_dir))
    )


CAP_COSTS_BY_DIAGNOSIS_SQL = expand_template(
    f"""
WITH bills AS (
    SELECT bill_id, diagnosis, (total_amount::DECIMAL(18, 2) * 100)::DOUBLE AS cents
    FROM billing JOIN patients USING (patient_id)
), fences AS (
    SELECT diagnosis, {LOWER_FENCE} AS cents_low, {UPPER_FENCE} AS cents_high
    FROM bills GROUP BY diagnosis
)
SELECT bill_id, bills.diagnosis, cents / 100 AS total_amount, {CLAMP_TEMPLATE} / 100 AS capped_amount,
    {IS_OUTLIER_TEMPLATE} AS is_outlier
FROM bills JOIN fences ON bills.diagnosis IS NOT DISTINCT FROM fences.diagnosis
""",
    ["cents"],
)


def payment_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return each bill's payment status history as validity periods (SCD Type 2)."""
    messages = read_table(spark, data_dir, "billing_changes")
    history = value_periods(messages, "bill_id", "payment_status")
    return save_parquet(
        history, f"{resolve_output_dir(spark, output_dir)}/payment_status_history"
    )


PAYMENT_STATUS_HISTORY_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER in_order = 1
        OR payment_status IS DISTINCT FROM lag(payment_status) OVER in_order AS starts
    FROM (SELECT DISTINCT * FROM billing_changes)
    WINDOW in_order AS (PARTITION BY bill_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY bill_id ORDER BY changed_at, change_id) AS period
    FROM marked
)
SELECT bill_id, period::INTEGER AS period_no, payment_status, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY bill_id ORDER BY period) AS valid_to,
    count(*) AS message_count
FROM numbered GROUP BY bill_id, period, payment_status
"""
