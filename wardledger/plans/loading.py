"""Load deliveries into the stored tables while enforcing key constraints.

Each load validates the entire delivery before modifying any table, then commits all its changes
atomically. The quarantine tables, `rejected_patients` and `rejected_billing`, accumulate the rows
rejected since each table was last replaced. `malformed_records` does the same for CSV records
that could not be parsed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.audit import union_with_label
from wardledger.plans.screening import (
    LOADED,
    LoadError,
    Screened,
    screen,
    with_load_outcome,
)
from wardledger.schemas import BILLING, PATIENTS, TABLES, Table
from wardledger.session import run_concurrently
from wardledger.sources.csv_files import scan_csv
from wardledger.sources.files import Location
from wardledger.sources.store import Append, TableUpdates, TableStore, Written
from wardledger.sources.tables import create_local_dataframe

LOAD_MODES = ("replace", "append", "fail")
MALFORMED_RECORDS = "malformed_records"

_UNFINISHED = "unfinished_load"


class TableExistsError(LoadError):
    """Raised when the target table already exists and the load mode is 'fail'."""


class CsvDelivery(NamedTuple):
    """Parsed rows from both CSV inputs, plus any `malformed` records labeled by `table_name`."""

    patients: DataFrame
    billing: DataFrame
    malformed: DataFrame | None


def quarantine_table_name(table: Table) -> str:
    return f"rejected_{table.name}"


def applied_messages_of(table: Table) -> str:
    """Return the name of the table that tracks the last change message applied to each key."""
    return f"applied_{table.name}_messages"


def _delivery_log_name(table: Table) -> str:
    """Return the name of the table that logs deliveries whose rejected rows are quarantined."""
    return f"{table.name}_deliveries"


def create_tables(store: TableStore) -> None:
    """Create empty patients and billing tables with their target schemas if they do not exist."""
    if missing_tables := [table for table in TABLES if table.name not in store]:
        store.publish({table.name: Written(table.schema) for table in missing_tables})


def adopt_tables(store: TableStore, patients_path: str, billing_path: str) -> None:
    """Initialize the store with shallow clones of two Parquet tables that match the target schemas.

    No data is copied: the store reads the source files until their rows are replaced, and never
    modifies them.
    """
    paths = [str(Location(store.spark, path)) for path in (patients_path, billing_path)]
    store.publish(
        {
            table.name: Written(table.schema, (path,))
            for table, path in zip(TABLES, paths)
        }
    )


def stored_row_counts(store: TableStore) -> DataFrame:
    """Return the `row_count` of each stored table."""
    row_count = F.count("*").alias("row_count")
    counts = {table.name: store.read(table.name).agg(row_count) for table in TABLES}
    return union_with_label("table_name", counts)


def verify_tables(store: TableStore) -> DataFrame:
    """Return each stored table's `row_count` and number of rows violating type or key constraints.

    Loads reject such rows, but tables registered with `adopt_tables` bypass validation.
    """
    patients = store.read(PATIENTS.name)
    validated = {
        PATIENTS.name: with_load_outcome(patients, PATIENTS),
        BILLING.name: with_load_outcome(
            store.read(BILLING.name), BILLING, patients=patients
        ),
    }
    violation_count = F.count_if(F.col("outcome") != LOADED)
    counts = F.count("*").alias("row_count"), violation_count.alias("violations")
    return union_with_label(
        "table_name", {name: df.agg(*counts) for name, df in validated.items()}
    )


def csv_delivery(
    spark: SparkSession, patients_csv: str, billing_csv: str
) -> CsvDelivery:
    """Parse both cleaned CSV inputs concurrently."""
    table_paths = zip(TABLES, (patients_csv, billing_csv))
    scans = run_concurrently(
        spark,
        [
            partial(scan_csv, spark, path, table.staged_schema)
            for table, path in table_paths
        ],
    )
    malformed_by_table = {
        table.name: scan.malformed
        for table, scan in zip(TABLES, scans)
        if scan.malformed_count
    }
    malformed_df = (
        union_with_label("table_name", malformed_by_table)
        if malformed_by_table
        else None
    )
    return CsvDelivery(*[scan.rows for scan in scans], malformed_df)


def run_loader(
    spark: SparkSession, patients_csv: str, billing_csv: str, store_dir: str
) -> DataFrame:
    """Replace the stored tables with two cleaned CSV inputs and return the `load_summary`.

    Rerunning with the same files resumes an interrupted load.
    """
    store = TableStore(spark, store_dir)
    patients, billing, malformed_df = csv_delivery(spark, patients_csv, billing_csv)
    replace_tables(
        store, patients, billing, fingerprint(spark, patients_csv), malformed_df
    )
    return load_summary(store)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a delivery ID for a file or directory from file paths, sizes and modification times."""
    files_df = spark.read.format("binaryFile").load(path)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def compute_content_id(delivery: DataFrame) -> str:
    """Compute a delivery ID by hashing row contents, independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    return "{}:{}".format(*delivery.agg(F.count("*"), F.sum(row_hash)).first())


def get_unfinished_delivery_id(store: TableStore) -> str | None:
    """Return the delivery ID of the load that has started but not completed, if any."""
    return (store.notes.get(_UNFINISHED) or {}).get("delivery")


def write_new_patients(
    store: TableStore, patients: DataFrame, delivery_id: str
) -> Screened:
    """Validate and stage patients for `replace_tables`, checkpointing so retries skip this step."""
    if get_unfinished_delivery_id(store) != delivery_id:
        store.publish({}, {_UNFINISHED: {"delivery": delivery_id}})
    if "patients" not in store.notes[_UNFINISHED]:
        staged_patients = screen(store, patients, PATIENTS, delivery_id)
        checkpoint = {"delivery": delivery_id, "patients": staged_patients.to_json()}
        store.publish({}, {_UNFINISHED: checkpoint})
    return Screened.from_json(store.notes[_UNFINISHED]["patients"])


def replace_tables(
    store: TableStore,
    patients: DataFrame,
    billing: DataFrame,
    delivery_id: str,
    malformed_df: DataFrame | None = None,
) -> None:
    """Replace both tables with a delivery's valid rows and quarantine the rejected rows.

    Patients are staged first, then bills, and readers see the old tables until both are committed.
    After an interruption, calling again with the same `delivery_id` resumes from the checkpoint.
    """
    create_tables(store)
    staged_patients = write_new_patients(store, patients, delivery_id)
    valid_patients = staged_patients.accepted.read(store.spark)
    staged_bills = screen(store, billing, BILLING, delivery_id, patients=valid_patients)
    _publish_tables(store, staged_patients, staged_bills, malformed_df)


def load_summary(store: TableStore) -> DataFrame:
    """Return stored row counts by table and outcome after a full refresh.

    The row for loaded bills also includes the sum of `total_amount`.
    """

    def count_outcomes(table: Table) -> DataFrame:
        row_count = F.count("*").alias("row_count")
        total = F.sum("total_amount") if table is BILLING else F.lit(None)
        loaded = store.read(table.name).groupBy(F.lit(LOADED).alias("outcome"))
        rejected = store.read(quarantine_table_name(table)).groupBy("outcome")
        return loaded.agg(row_count, total.alias("total_amount")).unionByName(
            rejected.agg(row_count), allowMissingColumns=True
        )

    summary_df = union_with_label(
        "table_name", {table.name: count_outcomes(table) for table in TABLES}
    )
    if MALFORMED_RECORDS not in store:
        return summary_df
    malformed_counts = (
        store.read(MALFORMED_RECORDS).groupBy("table_name", F.lit("malformed")).count()
    )
    return summary_df.union(malformed_counts.withColumn("total_amount", F.lit(None)))


def replace_strictly(
    store: TableStore, patients: DataFrame, billing: DataFrame
) -> DataFrame:
    """Replace both tables only if every incoming row is valid; otherwise leave them unchanged.

    Returns one row per table with its staged row count, violation count, whether the load was
    `committed`, and its current stored row count.
    """
    create_tables(store)
    staged_patients = screen(store, patients, PATIENTS, compute_content_id(patients))
    valid_patients = staged_patients.accepted.read(store.spark)
    staged_bills = screen(
        store, billing, BILLING, compute_content_id(billing), patients=valid_patients
    )
    committed = staged_patients.rejected_rows == staged_bills.rejected_rows == 0
    if committed:
        _publish_tables(store, staged_patients, staged_bills)

    row_counts = dict(stored_row_counts(store).collect())
    summary_rows = [
        (
            name,
            staged.accepted_rows + staged.rejected_rows,
            staged.rejected_rows,
            committed,
            row_counts[name],
        )
        for name, staged in (
            (PATIENTS.name, staged_patients),
            (BILLING.name, staged_bills),
        )
    ]
    schema = "table_name string, staged_rows long, violations long, committed boolean, stored_rows long"
    return create_local_dataframe(store.spark, summary_rows, schema)


def load_table(
    store: TableStore, table: Table, delivery: DataFrame, mode: str = "replace"
) -> None:
    """Load one table, creating it if it does not exist.

    'replace' overwrites existing rows; replacing patients also truncates billing. 'append' inserts
    only rows with new keys. 'fail' raises `TableExistsError` if the table exists.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown load mode {mode!r}; choose from {list(LOAD_MODES)}")
    if mode == "fail" and table.name in store:
        raise TableExistsError(f"Table {table.name!r} already exists in {store.root}")

    patients = (
        store.read_or_empty(PATIENTS.name, PATIENTS.schema)
        if table is BILLING
        else None
    )
    existing_df = (
        store.read_or_empty(table.name, table.schema) if mode == "append" else None
    )
    staged = screen(
        store, delivery, table, compute_content_id(delivery), existing_df, patients
    )
    if mode == "append":
        store.publish(_build_append_contents(store, table, staged))
    else:
        dependent_tables = (
            (BILLING.name, *_history_table_names(BILLING)) if table is PATIENTS else ()
        )
        store.publish(
            _build_replace_contents(store, table, staged)
            | store.emptied(*dependent_tables)
        )


def append_delivery(
    store: TableStore,
    patients: DataFrame,
    billing: DataFrame,
    malformed_df: DataFrame | None = None,
) -> DataFrame:
    """Append a delivery's new patients, then its new bills, and return the inserted bills.

    Existing rows are neither updated nor rewritten. The load is idempotent: replaying a delivery
    adds no rows, including to the quarantine tables.
    """
    create_tables(store)
    existing_patients = store.read(PATIENTS.name)
    existing_bills = store.read(BILLING.name)
    staged_patients = screen(
        store, patients, PATIENTS, compute_content_id(patients), existing_patients
    )
    all_patients = existing_patients.union(staged_patients.accepted.read(store.spark))
    staged_bills = screen(
        store,
        billing,
        BILLING,
        compute_content_id(billing),
        existing_bills,
        all_patients,
    )
    updates = _build_append_contents(
        store, PATIENTS, staged_patients
    ) | _build_append_contents(store, BILLING, staged_bills)
    if malformed_df is not None:
        existing_malformed_df = store.read_or_empty(
            MALFORMED_RECORDS, malformed_df.schema
        )
        updates[MALFORMED_RECORDS] = Append(
            malformed_df.subtract(existing_malformed_df)
        )
    store.publish(updates)
    return staged_bills.accepted.read(store.spark)


def add_rejects(store: TableStore, table: Table, staged: Screened) -> TableUpdates:
    """Build updates that quarantine a delivery's rejected rows, unless it is already logged."""
    log_entry_df = create_local_dataframe(
        store.spark, [(staged.delivery_id,)], "delivery_id string"
    )
    delivery_log_df = store.read_or_empty(
        _delivery_log_name(table), log_entry_df.schema
    )
    if not delivery_log_df.where(F.col("delivery_id") == staged.delivery_id).isEmpty():
        return {}
    return {
        quarantine_table_name(table): Append(staged.rejected),
        _delivery_log_name(table): Append(log_entry_df),
    }


def _history_table_names(table: Table) -> tuple[str, str]:
    """Return the names of a table's ingestion logs, which must be cleared along with its rows."""
    return applied_messages_of(table), _delivery_log_name(table)


def _publish_tables(
    store: TableStore,
    patients: Screened,
    bills: Screened,
    malformed_df: DataFrame | None = None,
) -> None:
    updates = _build_replace_contents(
        store, PATIENTS, patients
    ) | _build_replace_contents(store, BILLING, bills)
    updates |= (
        {MALFORMED_RECORDS: malformed_df}
        if malformed_df
        else store.emptied(MALFORMED_RECORDS)
    )
    store.publish(updates, {_UNFINISHED: None})


def _build_replace_contents(
    store: TableStore, table: Table, staged: Screened
) -> TableUpdates:
    updates = {
        table.name: staged.accepted,
        quarantine_table_name(table): staged.rejected,
    }
    return updates | store.emptied(*_history_table_names(table))


def _build_append_contents(
    store: TableStore, table: Table, staged: Screened
) -> TableUpdates:
    return {table.name: Append(staged.accepted)} | add_rejects(store, table, staged)
