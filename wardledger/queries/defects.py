"""Copies of the stored tables with injected defects, matching the types and rates in extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.defects import DefectInjector
from wardledger.queries.support import read_stored_tables, with_doubles
from wardledger.schemas import AMOUNT_COLUMNS, BILLING, DATE_COLUMNS, PATIENTS
from wardledger.sources.tables import read_table

# Fraction of rows affected by each defect.
ORPHAN_RATE = 0.04
OUTLIER_RATE = 0.03
MISSING_RATE = 0.04
DUPLICATE_RATE = 0.03


def inject_billing_defects(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Inject and flag orphans, 10x outliers, missing values and duplicates in the bills."""
    patients, billing = read_stored_tables(spark, data_dir)
    injector = DefectInjector(BILLING.key, seed)
    return (
        billing.transform(injector.orphan, patients, "patient_id", ORPHAN_RATE)
        .transform(injector.inflate, AMOUNT_COLUMNS, OUTLIER_RATE)
        .transform(with_doubles)
        .transform(injector.blank, BILLING.value_columns, MISSING_RATE)
        .transform(injector.copy, DUPLICATE_RATE)
    )


def inject_patient_defects(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Inject and flag missing values and duplicates in the patients.

    The result uses the raw column types, with mixed date formats.
    """
    injector = DefectInjector(PATIENTS.key, seed)
    return (
        read_table(spark, data_dir, "patients")
        .withColumn("age", F.col("age").cast("double"))
        .transform(injector.mix_date_formats, DATE_COLUMNS)
        .transform(injector.blank, PATIENTS.value_columns, MISSING_RATE)
        .transform(injector.copy, DUPLICATE_RATE)
    )
