"""Table maintenance between loads: upserts, change data capture (CDC) merges and data erasure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.functions.text import concat_matching_names
from wardledger.operators.changes import replace_rows, get_state_transitions, upsert
from wardledger.operators.conform import conform
from wardledger.operators.joins import distinct_keys, flag_matches, lookup_join
from wardledger.plans.loading import (
    add_rejects,
    applied_messages_of,
    compute_content_id,
)
from wardledger.plans.screening import screen
from wardledger.schemas import BILLING, MESSAGE_ORDER_COLUMNS, PATIENTS, TABLES, Table
from wardledger.sources.scratch import save_parquet, temporary
from wardledger.sources.store import TableStore, Written
from wardledger.sources.tables import create_local_dataframe

REJECTED_MESSAGES = "rejected_billing_messages"


def upsert_patients(store: TableStore, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the patients table, leaving billing unchanged.

    Returns the merged table with each row's `action`: 'inserted', 'updated' or 'unchanged'.
    """
    staged = screen(store, delivery, PATIENTS, compute_content_id(delivery))
    merged_df = upsert(
        store.read(PATIENTS.name), staged.accepted.read(store.spark), PATIENTS.key
    )
    # The `action` column is written to the Parquet files but excluded from the table schema.
    output_path = store.new_folder(PATIENTS.name)
    saved_df = save_parquet(merged_df, output_path)
    patients = Written(PATIENTS.schema, (output_path,))
    store.publish({PATIENTS.name: patients} | add_rejects(store, PATIENTS, staged))
    return saved_df


def merge_changes(
    store: TableStore,
    patient_messages: DataFrame | None = None,
    billing_messages: DataFrame | None = None,
) -> None:
    """Atomically apply the latest CDC message for each patient and bill.

    Billing messages that reference an unknown patient are held in `rejected_billing_messages` and
    retried on every later run. Both feeds can therefore be batched arbitrarily, and batches can be
    replayed or applied out of order. Messages for erased patients and bills are dropped.
    """
    updates, patients = {}, store.read(PATIENTS.name)
    if patient_messages is not None:
        updates = _write_merged_table(
            store, PATIENTS, _exclude_erased(store, patient_messages)
        )
        patients = updates[PATIENTS.name].read(store.spark)
    if billing_messages is not None or REJECTED_MESSAGES in store:
        schema = BILLING.message_schema
        incoming_df = (
            billing_messages or create_local_dataframe(store.spark, [], schema)
        ).select(schema.names)
        pending_df = incoming_df.union(store.read_or_empty(REJECTED_MESSAGES, schema))
        flagged_df = flag_matches(
            _exclude_erased(store, pending_df), patients, PATIENTS.key, "is_known"
        )
        is_valid = F.col(PATIENTS.key).isNull() | F.col("is_known")
        with temporary(store.spark, flagged_df) as materialized_df:
            rejected_df = (
                materialized_df.where(~is_valid).select(schema.names).distinct()
            )
            updates |= store.write({REJECTED_MESSAGES: rejected_df})
            updates |= _write_merged_table(
                store, BILLING, materialized_df.where(is_valid)
            )
    store.publish(updates)


def _write_merged_table(
    store: TableStore, table: Table, messages: DataFrame
) -> dict[str, Written]:
    """Apply CDC messages, then write the merged table and its log of applied messages."""
    key = table.key
    log_table = applied_messages_of(table)
    applied_df = store.read_or_empty(
        log_table, messages.select(key, *MESSAGE_ORDER_COLUMNS).schema
    )
    with temporary(
        store.spark,
        get_state_transitions(applied_df, messages, key).select(key, "new.*"),
    ) as changes_df:
        return store.write(
            {
                table.name: replace_rows(store.read(table.name), changes_df, key),
                log_table: replace_rows(applied_df, changes_df, key),
            }
        )


def with_applied_message(store: TableStore, table: Table) -> DataFrame:
    """Return a merged table with the `change_id` of the last message applied to each row, if any."""
    applied_df = store.read(applied_messages_of(table)).select(table.key, "change_id")
    return store.read(table.name).join(applied_df, table.key, "left")


def erased_ids_of(table: Table) -> str:
    """Return the name of the tombstone table that prevents messages from restoring erased keys."""
    return f"erased_{table.name}"


def erase_patients(store: TableStore, erasure_requests: DataFrame) -> None:
    """Permanently delete the requested patients, their bills and their pending messages.

    Unknown IDs delete nothing but are still tombstoned to block late-arriving messages. Rows are
    physically removed only once the store's `retired_folders` have been deleted.
    """
    patient_ids = distinct_keys(erasure_requests, PATIENTS.key)
    bills = lookup_join(
        store.read(BILLING.name), patient_ids, PATIENTS.key, "left_semi"
    )
    tombstones = store.write(
        {
            erased_ids_of(table): _read_erased_ids(store, table)
            .union(df.select(table.key))
            .distinct()
            for table, df in zip(TABLES, (patient_ids, bills))
        }
    )
    id_tables = [tombstones[erased_ids_of(table)].read(store.spark) for table in TABLES]
    table_names = [
        name
        for name in (PATIENTS.name, BILLING.name, REJECTED_MESSAGES)
        if name in store
    ]
    store.publish(
        tombstones
        | {name: _exclude_ids(store.read(name), id_tables) for name in table_names}
    )


def _read_erased_ids(store: TableStore, table: Table) -> DataFrame:
    return store.read_or_empty(
        erased_ids_of(table), StructType([table.schema[table.key]])
    )


def _exclude_erased(store: TableStore, df: DataFrame) -> DataFrame:
    return _exclude_ids(
        df, [store.read(name) for name in map(erased_ids_of, TABLES) if name in store]
    )


def _exclude_ids(df: DataFrame, id_tables: list[DataFrame]) -> DataFrame:
    """Anti-join `df` against each ID table whose key column it contains."""
    for ids_df in id_tables:
        if ids_df.columns[0] in df.columns:
            df = lookup_join(df, ids_df, ids_df.columns[0], "left_anti")
    return df


def preview_delivery(
    existing_df: DataFrame, delivery: DataFrame, table: Table
) -> DataFrame:
    """Diff a delivery against the existing rows by key, without loading it.

    `change` is 'absent', 'unloadable' (duplicate key or invalid value), 'new', 'changed' or
    'unchanged'. For 'changed', `changed_columns` lists the columns that differ.
    """
    value_struct = F.struct(*table.value_columns)
    incoming_df = (
        conform(delivery.where(F.col(table.key).isNotNull()), table)
        .groupBy(table.key)
        .agg(
            ((F.count("*") == 1) & (F.count("violations") == 0)).alias("loadable"),
            F.any_value(value_struct).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(new.isNull(), "absent")
        .when(~F.col("loadable"), "unloadable")
        .when(old.isNull(), "new")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    change_flags = {
        name: ~old[name].eqNullSafe(new[name]) for name in table.value_columns
    }
    return (
        existing_df.select(table.key, value_struct.alias("old"))
        .join(incoming_df, table.key, "full")
        .select(table.key, change_type.alias("change"), "old", "new")
        .withColumn(
            "changed_columns",
            F.when(F.col("change") == "changed", concat_matching_names(change_flags)),
        )
        .drop("old", "new")
    )
