"""Load, merge and delete queries, each run against a store seeded with the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.audit import union_with_label
from wardledger.operators.joins import lookup_join
from wardledger.plans import loading, maintenance
from wardledger.plans.running_reports import MONTHLY_ADMISSIONS
from wardledger.queries.shared_sql import (
    BILL_COLUMNS_SQL,
    AMOUNTS_AS_DOUBLE_SQL,
    LOADING_CTES,
    ADMISSION_MONTH_SQL,
    PATIENT_COLUMNS_SQL,
    conform_bills_sql,
    conform_patients_sql,
    latest,
    row_outcome_sql,
)
from wardledger.queries.support import (
    resolve_output_dir,
    read_staged_tables,
    open_seeded_store,
    with_doubles,
)
from wardledger.schemas import BILLING, PATIENTS, TABLES
from wardledger.session import run_concurrently
from wardledger.sources.store import TableStore
from wardledger.sources.tables import (
    read_table,
    read_tables,
    create_local_dataframe,
    table_path,
)


def verify_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each stored table's total rows and the rows that violate a type or key constraint."""
    return loading.verify_tables(open_seeded_store(spark, data_dir, output_dir))


VERIFY_LOAD_SQL = f"""
SELECT 'patients' AS table_name, count(*) AS row_count, count(*) FILTER (faulty) AS violations
FROM (
    SELECT {row_outcome_sql("patient_id")} <> 'loaded' AS faulty FROM {conform_patients_sql("patients")}
)
UNION ALL
SELECT 'billing', count(*), count(*) FILTER (faulty OR orphan) FROM (
    SELECT {row_outcome_sql("bill_id")} <> 'loaded' AS faulty,
        patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) AS orphan
    FROM {conform_bills_sql("billing")}
)
"""


def resume_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a load, and return the stored bills with their patient's ward.

    The first run stops after writing the patients. The second reopens the store, so it relies
    only on the state that the first run persisted.
    """
    patients, billing = read_staged_tables(spark, data_dir)
    delivery_id = loading.fingerprint(spark, table_path(data_dir, "staged_patients"))
    interrupted_store = open_seeded_store(spark, data_dir, output_dir)
    loading.write_new_patients(interrupted_store, patients, delivery_id)

    store = TableStore(spark, interrupted_store.root)
    loading.replace_tables(store, patients, billing, delivery_id)
    wards = store.read("patients").select("patient_id", "ward")
    return with_doubles(lookup_join(store.read("billing"), wards, "patient_id", "left"))


RESUME_LOAD_SQL = f"""
WITH {LOADING_CTES}
SELECT loaded_bills.* REPLACE ({AMOUNTS_AS_DOUBLE_SQL}), ward
FROM loaded_bills LEFT JOIN loaded_patients USING (patient_id)
"""


def strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged tables only if they have no violations, and return each table's outcome."""
    store = open_seeded_store(spark, data_dir, output_dir)
    return loading.replace_strictly(store, *read_staged_tables(spark, data_dir))


STRICT_LOAD_SQL = f"""
WITH {LOADING_CTES}, verdicts AS (
    SELECT 'patients' AS table_name, count(*) AS staged_rows,
        count(*) FILTER (outcome <> 'loaded') AS violations,
        (SELECT count(*) FROM patients) AS old_rows
    FROM judged_patients
    UNION ALL
    SELECT 'billing', count(*), count(*) FILTER (outcome <> 'loaded'),
        (SELECT count(*) FROM billing)
    FROM judged_bills
)
SELECT table_name, staged_rows, violations, sum(violations) OVER () = 0 AS committed,
    CASE WHEN sum(violations) OVER () = 0 THEN staged_rows ELSE old_rows END AS stored_rows
FROM verdicts
"""


def table_load_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged patients into a separate store per load mode, and compare row counts."""
    output_path = resolve_output_dir(spark, output_dir)
    staged_patients = read_table(spark, data_dir, "staged_patients")

    def load_with_mode(mode: str) -> list[tuple]:
        store = open_seeded_store(spark, data_dir, f"{output_path}/{mode}")
        counts_before, refused = dict(loading.stored_row_counts(store).collect()), False
        try:
            loading.load_table(store, PATIENTS, staged_patients, mode)
        except loading.TableExistsError:
            refused = True
        counts_after = loading.stored_row_counts(store).collect()
        return [
            (mode, name, counts_before[name], count, refused)
            for name, count in counts_after
        ]

    results = run_concurrently(
        spark, [partial(load_with_mode, mode) for mode in loading.LOAD_MODES]
    )
    schema = "load_mode string, table_name string, rows_before long, rows_after long, refused boolean"
    return create_local_dataframe(
        spark, [row for rows in results for row in rows], schema
    )


TABLE_LOAD_MODES_SQL = f"""
WITH {LOADING_CTES}, sizes AS (
    SELECT (SELECT count(*) FROM patients) AS old_patients,
        (SELECT count(*) FROM billing) AS old_bills,
        (SELECT count(*) FROM loaded_patients) AS batch,
        (SELECT count(*) FROM loaded_patients ANTI JOIN patients USING (patient_id)) AS unseen
)
SELECT loads.* FROM sizes, (VALUES
    ('replace', 'patients', old_patients, batch, false),
    ('replace', 'billing', old_bills, 0, false),
    ('append', 'patients', old_patients, old_patients + unseen, false),
    ('append', 'billing', old_bills, old_bills, false),
    ('fail', 'patients', old_patients, old_patients, true),
    ('fail', 'billing', old_bills, old_bills, true)
) AS loads (load_mode, table_name, rows_before, rows_after, refused)
"""


def append_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged tables, and return all stored bills with an `is_new` flag."""
    store = open_seeded_store(spark, data_dir, output_dir)
    existing_bills = store.read("billing").withColumn("is_new", F.lit(False))
    new_bills = loading.append_delivery(store, *read_staged_tables(spark, data_dir))
    return with_doubles(
        existing_bills.union(new_bills.withColumn("is_new", F.lit(True)))
    )


APPEND_DELIVERY_SQL = f"""
WITH {LOADING_CTES}
SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}) FROM (
    SELECT *, false AS is_new FROM billing
    UNION ALL
    SELECT {BILL_COLUMNS_SQL}, true FROM judged_bills ANTI JOIN billing USING (bill_id)
    WHERE outcome = 'loaded'
        OR outcome = 'orphan' AND patient_id IN (SELECT patient_id FROM patients)
)
"""


def upsert_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged patients, and return all stored patients with the action taken on each."""
    store = open_seeded_store(spark, data_dir, output_dir)
    return maintenance.upsert_patients(
        store, read_table(spark, data_dir, "staged_patients")
    )


UPSERT_PATIENTS_SQL = f"""
WITH {LOADING_CTES}, changed AS (SELECT * FROM loaded_patients EXCEPT SELECT * FROM patients)
SELECT *, 'unchanged' AS action FROM patients ANTI JOIN changed USING (patient_id)
UNION ALL
SELECT *,
    CASE WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'updated' ELSE 'inserted' END
FROM changed
"""


def merge_patient_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the patient change feed, and return all patients with their last applied change ID."""
    store = open_seeded_store(spark, data_dir, output_dir)
    maintenance.merge_changes(store, read_table(spark, data_dir, "patient_changes"))
    return maintenance.with_applied_message(store, PATIENTS)


MERGE_PATIENT_CHANGES_SQL = f"""
SELECT {PATIENT_COLUMNS_SQL}, change_id FROM {latest("patient_changes", "patient_id")}
UNION ALL SELECT *, NULL FROM patients ANTI JOIN patient_changes USING (patient_id)
"""


def merge_billing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both change feeds, and return all bills with their last applied change ID and ward."""
    store = open_seeded_store(spark, data_dir, output_dir)
    feeds = read_tables(spark, data_dir, "patient_changes", "billing_changes")
    maintenance.merge_changes(store, *feeds)
    bills = maintenance.with_applied_message(store, BILLING)
    stored_bills = store.read(BILLING.name)
    wards = store.read(PATIENTS.name).select("patient_id", "ward")
    return with_doubles(
        lookup_join(bills, wards, "patient_id", "left", sample_from=stored_bills)
    )


MERGE_BILLING_CHANGES_SQL = f"""
WITH valid AS (
    SELECT * FROM billing_changes WHERE patient_id IS NULL OR patient_id IN (
        SELECT patient_id FROM patients UNION SELECT patient_id FROM patient_changes
    )
), applied AS {latest("valid", "bill_id")}
SELECT bills.* REPLACE ({AMOUNTS_AS_DOUBLE_SQL}), ward FROM (
    SELECT {BILL_COLUMNS_SQL}, change_id FROM applied
    UNION ALL SELECT *, NULL FROM billing ANTI JOIN applied USING (bill_id)
) AS bills LEFT JOIN ({MERGE_PATIENT_CHANGES_SQL}) USING (patient_id)
"""


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested patients and their bills, and return the IDs of all remaining rows."""
    store = open_seeded_store(spark, data_dir, output_dir)
    maintenance.erase_patients(store, read_table(spark, data_dir, "deletion_requests"))
    remaining_ids = {
        table.name: store.read(table.name).select(
            F.col(table.key).alias("row_id"), "patient_id"
        )
        for table in TABLES
    }
    return union_with_label("table_name", remaining_ids)


CASCADE_DELETE_SQL = """
WITH erased AS (SELECT patient_id FROM patients SEMI JOIN deletion_requests USING (patient_id))
SELECT 'patients' AS table_name, patient_id AS row_id, patient_id
FROM patients ANTI JOIN erased USING (patient_id)
UNION ALL SELECT 'billing', bill_id, patient_id FROM billing ANTI JOIN erased USING (patient_id)
"""


def refresh_monthly_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly admissions, apply the patient feed, and return the counts before and after."""
    store = open_seeded_store(spark, data_dir, output_dir)
    MONTHLY_ADMISSIONS.start(store)
    counts_before = store.read(MONTHLY_ADMISSIONS.name)
    MONTHLY_ADMISSIONS.update(store, read_table(spark, data_dir, "patient_changes"))
    versions = {
        "count_before": counts_before,
        "count_after": store.read(MONTHLY_ADMISSIONS.name),
    }
    return (
        union_with_label("version", versions)
        .groupBy("admission_month")
        .pivot("version", list(versions))
        .sum("admissions_count")
        .fillna(0)
    )


REFRESH_MONTHLY_ADMISSIONS_SQL = f"""
SELECT {ADMISSION_MONTH_SQL} AS admission_month,
    count(*) FILTER (NOT is_current) AS count_before, count(*) FILTER (is_current) AS count_after
FROM (
    SELECT admission_date, false AS is_current FROM patients
    UNION ALL SELECT admission_date, true FROM patients ANTI JOIN patient_changes USING (patient_id)
    UNION ALL SELECT admission_date, true FROM {latest("patient_changes", "patient_id")}
) GROUP BY ALL
"""
