"""Pre-load validation of a staged delivery's key constraints and column types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators import integrity
from wardledger.operators.audit import union_with_label
from wardledger.operators.conform import conform
from wardledger.plans.maintenance import preview_delivery
from wardledger.queries.shared_sql import (
    AMOUNTS_AS_DOUBLE_SQL,
    conform_bills_sql,
    conform_patients_sql,
    expand_template,
)
from wardledger.queries.support import (
    resolve_output_dir,
    read_staged_tables,
    with_doubles,
)
from wardledger.schemas import BILLING, PATIENTS, TABLES
from wardledger.sources.tables import read_table, read_tables


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bills with no matching patient in the delivery."""
    patients, billing = read_staged_tables(spark, data_dir)
    return integrity.orphan_rows(billing, patients, "patient_id")


ORPHAN_ROWS_SQL = (
    "SELECT * FROM staged_billing ANTI JOIN staged_patients USING (patient_id)"
)


def integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of the delivery's orphan bills and save their patient IDs."""
    patients, billing = read_staged_tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/invalid_patient_ids"
    return integrity.audit_references(
        billing, patients, "patient_id", path
    ).withColumnsRenamed(
        {
            "child_rows": "total_billing_records",
            "orphan_rows": "records_without_valid_patient",
            "orphan_keys": "invalid_patient_id_count",
        }
    )


INTEGRITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM staged_billing) AS total_billing_records,
    count(*) AS records_without_valid_patient,
    count(DISTINCT [patient_id]) AS invalid_patient_id_count, count(*) = 0 AS passed
FROM ({ORPHAN_ROWS_SQL})
"""


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the delivery."""
    violations = {
        table.name: integrity.find_primary_key_violations(df, table.key)
        for table, df in zip(TABLES, read_staged_tables(spark, data_dir))
    }
    return union_with_label("table_name", violations)


PRIMARY_KEY_CHECK_SQL = "UNION ALL".join(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS key_value,
        CASE WHEN {table.key} IS NULL THEN 'null' ELSE 'repeated' END AS problem,
        count(*) AS row_count, count(DISTINCT delivered) AS version_count
    FROM staged_{table.name} AS delivered
    GROUP BY {table.key} HAVING {table.key} IS NULL OR count(*) > 1
    """ for table in TABLES)


def foreign_key_enforce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce the patient foreign key, saving accepted and rejected bills separately.

    Return all bills with an `accepted` flag.
    """
    patients, billing = read_staged_tables(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/billing"
    accepted, rejected = integrity.enforce_foreign_key(
        billing, patients, "patient_id", path
    )
    return accepted.withColumn("accepted", F.lit(True)).union(
        rejected.withColumn("accepted", F.lit(False))
    )


FOREIGN_KEY_ENFORCE_SQL = """
SELECT *, patient_id IS NULL
    OR coalesce(patient_id IN (SELECT patient_id FROM staged_patients), false) AS accepted
FROM staged_billing
"""


def conform_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged patients to the stored schema, listing the columns that violate it."""
    return conform(read_table(spark, data_dir, "staged_patients"), PATIENTS)


CONFORM_PATIENTS_SQL = f"SELECT * FROM {conform_patients_sql('staged_patients')}"


def conform_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the staged bills to whole cents, listing the columns that violate the stored schema."""
    return with_doubles(conform(read_table(spark, data_dir, "staged_billing"), BILLING))


CONFORM_BILLING_SQL = f"""
SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}) FROM {conform_bills_sql("staged_billing")}
"""


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the delivery would affect each stored or staged bill."""
    return preview_delivery(
        *read_tables(spark, data_dir, "billing", "staged_billing"), BILLING
    )


_NAME_IF_DIFFERENT_SQL = "CASE WHEN billing.@ IS DISTINCT FROM delivered.@ THEN '@' END"
DELIVERY_DIFF_SQL = f"""
WITH delivered AS (
    SELECT DISTINCT ON (bill_id) *, count(*) OVER (PARTITION BY bill_id) AS n
    FROM {conform_bills_sql("staged_billing")} WHERE bill_id IS NOT NULL
), compared AS (
    SELECT bill_id, concat_ws(',',
        {expand_template(_NAME_IF_DIFFERENT_SQL, BILLING.value_columns)}
    ) AS differing,
    CASE WHEN n IS NULL THEN 'absent' WHEN n > 1 OR violations IS NOT NULL THEN 'unloadable'
        WHEN billing.bill_id IS NULL THEN 'new' WHEN differing <> '' THEN 'changed'
        ELSE 'unchanged' END AS change
    FROM billing FULL JOIN delivered USING (bill_id)
)
SELECT bill_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
"""
