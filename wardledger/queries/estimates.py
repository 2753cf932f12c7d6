"""Approximate aggregations for tables too large to count or sort exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.analytics.cases import join_patient_attributes
from wardledger.operators import sketches
from wardledger.operators.audit import union_with_label
from wardledger.operators.missing import normalize_missing
from wardledger.queries.support import read_raw_tables, read_stored_tables
from wardledger.schemas import AMOUNT_COLUMNS
from wardledger.sources.tables import read_table


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences of the raw amounts, with exact counts outside the fences."""
    return sketches.approx_fences(
        read_table(spark, data_dir, "raw_billing"), AMOUNT_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many distinct values each raw column has, which tells keys from categories."""
    patients, billing = (
        sketches.column_cardinality(normalize_missing(df))
        for df in read_raw_tables(spark, data_dir)
    )
    return union_with_label("dataset", {"patients": patients, "billing": billing})


def approx_patients_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed patients per provider and status, per provider, and overall."""
    billing = read_table(spark, data_dir, "billing")
    group_columns = ["insurance_provider", "payment_status"]
    rollup = sketches.distinct_rollup(billing, group_columns, "patient_id")
    return rollup.withColumnsRenamed(
        {"row_count": "bill_count", "distinct_estimate": "patient_estimate"}
    )


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which patient IDs appear on at least 0.1% of raw bills, such as house accounts."""
    patient_ids = normalize_missing(
        read_table(spark, data_dir, "raw_billing").select("patient_id")
    )
    return sketches.frequent_values(
        patient_ids, "patient_id", share=0.001
    ).withColumnsRenamed({"row_estimate": "bill_estimate", "total_rows": "total_bills"})


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of bill totals per diagnosis."""
    patients, billing = read_stored_tables(spark, data_dir)
    return sketches.approx_group_quantiles(
        join_patient_attributes(billing, patients, "diagnosis"),
        "diagnosis",
        F.col("total_amount"),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    ).withColumnRenamed("value_count", "bill_count")
