"""The eight standard reports on the stored tables.

Amounts stay exact decimals. Text compares exactly, and null is a group of its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import (
    is_high_risk_age,
    is_pending,
    aggregate_by_patient,
    join_patient_attributes,
)
from wardledger.functions.dates import admission_month, stay_days
from wardledger.functions.money import percentage, rounded_ratio
from wardledger.operators.joins import distinct_keys
from wardledger.schemas import CLAIMED

TOP_DIAGNOSES_LIMIT = 5


def with_percentage(counts: DataFrame, count: str, places: int = 2) -> DataFrame:
    """Add each row's `percentage` of the sum of a count column."""
    whole = counts.agg(F.sum(count)).scalar()
    return counts.withColumn("percentage", percentage(F.col(count), whole, places))


def avg_cost_by_diagnosis(
    patients: DataFrame, billing: DataFrame, with_bill_count: bool = False
) -> DataFrame:
    """The mean treatment cost and total per bill of each diagnosis, for budgeting."""
    sums = aggregate_by_patient(
        billing,
        bills=F.count("*"),
        treatment=F.sum("treatment_cost"),
        treatments=F.count("treatment_cost"),
        total=F.sum("total_amount"),
        totals=F.count("total_amount"),
    )
    report = (
        patients.join(sums, "patient_id")
        .groupBy("diagnosis")
        .agg(
            F.sum("bills").alias("bill_count"),
            rounded_ratio(F.sum("treatment"), F.sum("treatments")).alias(
                "avg_treatment_cost"
            ),
            rounded_ratio(F.sum("total"), F.sum("totals")).alias("avg_total_amount"),
        )
        .orderBy(F.desc_nulls_first("avg_total_amount"), F.asc_nulls_last("diagnosis"))
    )
    return report if with_bill_count else report.drop("bill_count")


def monthly_admissions(patients: DataFrame) -> DataFrame:
    """Admissions per month, in no order. Patients without an admission date form a null month."""
    return patients.groupBy(admission_month()).agg(
        F.count("*").alias("admissions_count")
    )


def monthly_admission_trends(patients: DataFrame) -> DataFrame:
    """Admissions per month in time order, for capacity planning."""
    return monthly_admissions(patients).orderBy(F.asc_nulls_last("admission_month"))


def top_diagnoses(patients: DataFrame, limit: int = TOP_DIAGNOSES_LIMIT) -> DataFrame:
    """The most frequent diagnoses, with their share of all patients."""
    counts = patients.groupBy("diagnosis").agg(F.count("*").alias("diagnosis_count"))
    return (
        with_percentage(counts, "diagnosis_count")
        .orderBy(F.desc("diagnosis_count"), F.asc_nulls_last("diagnosis"))
        .limit(limit)
    )


def count_bills_by_status(billing: DataFrame) -> DataFrame:
    return billing.groupBy("payment_status").agg(F.count("*").alias("status_count"))


def payment_status_breakdown(billing: DataFrame) -> DataFrame:
    """Bills per payment status with their share, to judge the revenue cycle."""
    shares = with_percentage(count_bills_by_status(billing), "status_count")
    return shares.orderBy(F.desc("status_count"), F.asc_nulls_last("payment_status"))


def avg_stay_duration_by_ward(patients: DataFrame) -> DataFrame:
    """The mean stay in days per ward, of patients with both dates, to compare turnover."""
    return (
        patients.where(
            F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
        )
        .groupBy("ward")
        .agg(rounded_ratio(F.sum(stay_days()), F.count("*")).alias("avg_stay_days"))
        .orderBy(F.desc("avg_stay_days"), F.asc_nulls_last("ward"))
    )


def high_risk_patients(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Every pending bill of a patient over 60, oldest first, for financial counselling."""
    elderly = patients.where(is_high_risk_age())
    # Sorting by bill as well lets the sort spread one patient's bills over many tasks.
    return (
        join_patient_attributes(
            billing.where(is_pending()), elderly, "name", "age", "diagnosis"
        )
        .orderBy(F.desc("age"), "patient_id", "bill_id")
        .select("patient_id", "name", "age", "diagnosis", "total_amount")
    )


def revenue_by_insurance_provider(billing: DataFrame) -> DataFrame:
    """Claimed revenue per insurance provider, highest first, for negotiating with them."""
    return (
        billing.where(F.col("payment_status") == CLAIMED)
        .groupBy("insurance_provider")
        .agg(F.sum("total_amount").alias("total_revenue"))
        .orderBy(
            F.desc_nulls_first("total_revenue"), F.asc_nulls_last("insurance_provider")
        )
    )


def patients_without_billing(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Admitted patients who are on no bill, so that no treatment goes unbilled."""
    unbilled = patients.join(
        distinct_keys(billing, "patient_id"), "patient_id", "left_anti"
    )
    return unbilled.select("patient_id", "name", "admission_date", "ward")


def build_standard_reports(
    patients: DataFrame, billing: DataFrame
) -> dict[str, DataFrame]:
    """All eight reports by name."""
    return {
        "avg_cost_by_diagnosis": avg_cost_by_diagnosis(patients, billing),
        "monthly_admission_trends": monthly_admission_trends(patients),
        "top_diagnoses": top_diagnoses(patients),
        "payment_status_breakdown": payment_status_breakdown(billing),
        "avg_stay_duration_by_ward": avg_stay_duration_by_ward(patients),
        "high_risk_patients": high_risk_patients(patients, billing),
        "revenue_by_insurance_provider": revenue_by_insurance_provider(billing),
        "patients_without_billing": patients_without_billing(patients, billing),
    }
