"""The eight standard reports, and the job that saves them all."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import reports
from wardledger.plans.reporting import run_reports
from wardledger.queries.shared_sql import ADMISSION_MONTH_SQL, rounded_division_sql
from wardledger.queries.support import (
    resolve_output_dir,
    read_stored_tables,
    with_doubles,
)
from wardledger.sources.tables import read_table


def avg_cost_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average treatment cost and bill total per diagnosis, highest total first."""
    return with_doubles(
        reports.avg_cost_by_diagnosis(*read_stored_tables(spark, data_dir))
    )


AVG_COST_BY_DIAGNOSIS_SQL = f"""
SELECT diagnosis,
    {rounded_division_sql("sum(treatment_cost)", "count(treatment_cost)")} AS avg_treatment_cost,
    {rounded_division_sql("sum(total_amount)", "count(total_amount)")} AS avg_total_amount
FROM patients JOIN billing USING (patient_id)
GROUP BY diagnosis ORDER BY avg_total_amount DESC NULLS FIRST, diagnosis NULLS LAST
"""


def monthly_admission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per calendar month, in chronological order."""
    return reports.monthly_admission_trends(read_table(spark, data_dir, "patients"))


MONTHLY_ADMISSION_TRENDS_SQL = f"""
SELECT {ADMISSION_MONTH_SQL} AS admission_month, count(*) AS admissions_count
FROM patients GROUP BY ALL ORDER BY admission_month NULLS LAST
"""


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent diagnoses and their percentage of all patients."""
    return with_doubles(reports.top_diagnoses(read_table(spark, data_dir, "patients")))


TOP_DIAGNOSES_SQL = f"""
SELECT diagnosis, count(*) AS diagnosis_count,
    {rounded_division_sql("100 * count(*)", "(SELECT count(*) FROM patients)")} AS percentage
FROM patients GROUP BY diagnosis ORDER BY diagnosis_count DESC, diagnosis NULLS LAST LIMIT 5
"""


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of bills per payment status."""
    return with_doubles(
        reports.payment_status_breakdown(read_table(spark, data_dir, "billing"))
    )


PAYMENT_STATUS_BREAKDOWN_SQL = f"""
SELECT payment_status, count(*) AS status_count,
    {rounded_division_sql("100 * count(*)", "(SELECT count(*) FROM billing)")} AS percentage
FROM billing GROUP BY payment_status ORDER BY status_count DESC, payment_status NULLS LAST
"""


def avg_stay_duration_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average length of stay per ward, longest first."""
    return with_doubles(
        reports.avg_stay_duration_by_ward(read_table(spark, data_dir, "patients"))
    )


AVG_STAY_DURATION_BY_WARD_SQL = f"""
SELECT ward, {rounded_division_sql("sum(discharge_date - admission_date)", "count(*)")} AS avg_stay_days
FROM patients WHERE discharge_date - admission_date IS NOT NULL
GROUP BY ward ORDER BY avg_stay_days DESC, ward NULLS LAST
"""


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending bills of patients over 60, oldest patient first."""
    return with_doubles(
        reports.high_risk_patients(*read_stored_tables(spark, data_dir))
    )


HIGH_RISK_PATIENTS_SQL = """
SELECT patient_id, name, age, diagnosis, total_amount::DOUBLE AS total_amount
FROM patients JOIN billing USING (patient_id)
WHERE age > 60 AND payment_status = 'Pending' ORDER BY age DESC, patient_id, bill_id
"""


def revenue_by_insurance_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount claimed per insurance provider, highest first."""
    billing = read_table(spark, data_dir, "billing")
    return with_doubles(reports.revenue_by_insurance_provider(billing))


REVENUE_BY_INSURANCE_PROVIDER_SQL = """
SELECT insurance_provider, sum(total_amount)::DOUBLE AS total_revenue
FROM billing WHERE payment_status = 'Insurance Claimed'
GROUP BY ALL ORDER BY total_revenue DESC NULLS FIRST, insurance_provider NULLS LAST
"""


def patients_without_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with no matching billing record."""
    return reports.patients_without_billing(*read_stored_tables(spark, data_dir))


PATIENTS_WITHOUT_BILLING_SQL = """
SELECT patient_id, name, admission_date, ward FROM patients ANTI JOIN billing USING (patient_id)
"""


def run_all_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the eight reports as CSV, and return the number of rows in each."""
    return run_reports(
        *read_stored_tables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


RUN_ALL_QUERIES_SQL = "UNION ALL".join(
    f"\nSELECT '{name}' AS query, count(*) AS row_count FROM ({statement})\n"
    for name, statement in {
        "avg_cost_by_diagnosis": AVG_COST_BY_DIAGNOSIS_SQL,
        "monthly_admission_trends": MONTHLY_ADMISSION_TRENDS_SQL,
        "top_diagnoses": TOP_DIAGNOSES_SQL,
        "payment_status_breakdown": PAYMENT_STATUS_BREAKDOWN_SQL,
        "avg_stay_duration_by_ward": AVG_STAY_DURATION_BY_WARD_SQL,
        "high_risk_patients": HIGH_RISK_PATIENTS_SQL,
        "revenue_by_insurance_provider": REVENUE_BY_INSURANCE_PROVIDER_SQL,
        "patients_without_billing": PATIENTS_WITHOUT_BILLING_SQL,
    }.items()
)
