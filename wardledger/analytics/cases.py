"""Helpers for joining bills to patients, either per bill or pre-aggregated by patient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import lookup_join
from wardledger.schemas import PENDING

# Patients above this age get financial counselling when a bill is pending.
HIGH_RISK_AGE = 60


def is_pending() -> Column:
    return F.col("payment_status") == PENDING


def is_high_risk_age() -> Column:
    return F.col("age") > HIGH_RISK_AGE


def total_if_status(status: str) -> Column:
    return F.when(F.col("payment_status") == status, F.col("total_amount"))


def join_patient_attributes(
    billing: DataFrame, patients: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Join the given patient attributes to each bill, dropping bills with no matching patient."""
    return lookup_join(
        billing, patients.select("patient_id", *attributes), "patient_id"
    )


def aggregate_by_patient(billing: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate bills to one row per patient, so hot keys like house accounts don't skew joins."""
    return (
        billing.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
