"""Test the store's state after loads and merges, beyond what the reference SQL checks cover."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import SKEWED_PATIENT_ID
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from wardledger.plans import loading, maintenance
from wardledger.plans.running_reports import MONTHLY_ADMISSIONS
from wardledger.queries import loading as queries
from wardledger.queries.support import (
    read_staged_tables,
    open_seeded_store,
    with_doubles,
)
from wardledger.schemas import BILLING, PATIENTS, TABLES
from wardledger.sources.store import TableStore
from wardledger.sources.tables import read_table, read_tables

LOADED_TABLES = ["patients", "billing", "rejected_patients", "rejected_billing"]


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return open_seeded_store(spark, awkward_dir, str(tmp_path / "store"))


@pytest.fixture
def delivery(spark, awkward_dir):
    return read_staged_tables(spark, awkward_dir)


@pytest.fixture
def sound_delivery(table):
    """Return a valid delivery with one synthetic patient and one bill."""
    return (
        table(
            PATIENTS.staged_schema,
            ("N1", "Ada Voss", 52.5, None, None, None, None, "North"),
        ),
        table(BILLING.staged_schema, ("B1", "N1", 1.005, None, 1.005, "Paid", "None")),
    )


def snapshot_tables(store: TableStore, table_names: list[str]) -> dict:
    reopened_store = TableStore(store.spark, store.root)
    return {
        name: sorted(map(repr, collect_rows(reopened_store.read(name))))
        for name in table_names
    }


def spy_on_validation(monkeypatch, fail_on: str | None = None) -> list[str]:
    validated_tables = []
    original_screen = loading.screen

    def screen_spy(store, rows, table, *args, **kwargs):
        result = original_screen(store, rows, table, *args, **kwargs)
        validated_tables.append(table.name)
        if table.name == fail_on:
            raise ConnectionError("the job was killed")
        return result

    monkeypatch.setattr(loading, "screen", screen_spy)
    return validated_tables


@pytest.mark.parametrize(
    ("stop_at", "left_to_do"),
    [("patients", ["patients", "billing"]), ("billing", ["billing"])],
)
def test_resumed_load_matches_uninterrupted_load(
    spark, store, delivery, tmp_path, monkeypatch, stop_at, left_to_do
):
    baseline_store = TableStore(spark, str(tmp_path / "undisturbed"))
    loading.replace_tables(baseline_store, *delivery, "march")
    before = snapshot_tables(store, LOADED_TABLES[:2])

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        spy_on_validation(patch, fail_on=stop_at)
        loading.replace_tables(store, *delivery, "march")
    reopened_store = TableStore(spark, store.root)
    assert loading.get_unfinished_delivery_id(reopened_store) == "march"
    assert snapshot_tables(reopened_store, LOADED_TABLES[:2]) == before

    validated_tables = spy_on_validation(monkeypatch)
    loading.replace_tables(reopened_store, *delivery, "march")
    assert validated_tables == left_to_do
    assert loading.get_unfinished_delivery_id(reopened_store) is None
    assert snapshot_tables(reopened_store, LOADED_TABLES) == snapshot_tables(
        baseline_store, LOADED_TABLES
    )


def test_new_delivery_ignores_output_of_interrupted_load(
    store, delivery, sound_delivery
):
    loading.write_new_patients(store, delivery[0], "march")
    loading.replace_tables(store, *sound_delivery, "april")
    assert_rows(store.read("patients").select("patient_id", "age"), [("N1", 53)])


def test_quarantine_preserves_source_values(store, table, sound_delivery):
    billing_df = table(
        BILLING.staged_schema, ("B1", "N1", 1e9, None, 1.005, "Paid", None)
    )
    loading.replace_tables(store, sound_delivery[0], billing_df, "march")
    rejected_df = store.read("rejected_billing").select("outcome", "delivered.*")
    assert_rows(rejected_df, [("bad_value", *collect_rows(billing_df)[0])])


def test_strict_load_is_atomic(store, delivery, sound_delivery):
    before = snapshot_tables(store, LOADED_TABLES[:2])
    aborted_summary_df = loading.replace_strictly(store, sound_delivery[0], delivery[1])
    assert [row.committed for row in aborted_summary_df.collect()] == [False, False]
    assert snapshot_tables(store, LOADED_TABLES[:2]) == before

    committed_summary_df = loading.replace_strictly(store, *sound_delivery)
    assert_rows(
        committed_summary_df, [("patients", 1, 0, True, 1), ("billing", 1, 0, True, 1)]
    )
    rounded_amount = Decimal("1.01")
    assert_rows(
        store.read("billing"),
        [("B1", "N1", rounded_amount, None, rounded_amount, "Paid", None)],
    )


def test_load_modes_preserve_schemas(spark, sound_delivery, tmp_path):
    store, (patients_df, billing_df) = TableStore(spark, str(tmp_path)), sound_delivery
    loading.load_table(store, PATIENTS, patients_df, "fail")
    loading.load_table(store, BILLING, billing_df, "append")
    assert_rows(loading.stored_row_counts(store), [("patients", 1), ("billing", 1)])
    with pytest.raises(loading.TableExistsError):
        loading.load_table(store, BILLING, billing_df, "fail")
    with pytest.raises(ValueError, match="Unknown load mode"):
        loading.load_table(store, BILLING, billing_df, "merge")

    loading.load_table(store, PATIENTS, patients_df, "replace")
    assert_rows(loading.stored_row_counts(store), [("patients", 1), ("billing", 0)])
    assert all(store.read(table.name).schema == table.schema for table in TABLES)


def test_append_upsert_and_erase_are_idempotent_and_preserve_key_integrity(
    spark, store, delivery, awkward_dir
):
    requests_df = read_table(spark, awkward_dir, "deletion_requests")
    initial_violations = collect_rows(
        loading.verify_tables(store).select("table_name", "violations")
    )
    for apply_change in (
        lambda: loading.append_delivery(store, *delivery),
        lambda: maintenance.upsert_patients(store, delivery[0]),
        lambda: maintenance.erase_patients(store, requests_df),
    ):
        before = snapshot_tables(store, LOADED_TABLES[:2])
        apply_change()
        after = snapshot_tables(store, LOADED_TABLES[:2])
        apply_change()
        assert before != after == snapshot_tables(store, LOADED_TABLES[:2])
    assert_rows(
        loading.verify_tables(store).select("table_name", "violations"),
        initial_violations,
    )


@pytest.mark.parametrize(
    ("query", "stored"),
    [(queries.append_delivery, BILLING), (queries.upsert_patients, PATIENTS)],
)
def test_returned_rows_match_stored_rows(spark, awkward_dir, tmp_path, query, stored):
    result_df = query(spark, awkward_dir, str(tmp_path)).select(*stored.columns)
    store = TableStore(spark, str(tmp_path))
    assert_rows(with_doubles(store.read(stored.name)), collect_rows(result_df))
    assert not store.read(loading.quarantine_table_name(stored)).isEmpty()


def in_three_runs(messages):
    """Split messages into three out-of-order batches, newest first, and replay the second batch."""
    month = F.month("changed_at")
    batches = [
        messages.where(condition)
        for condition in (month >= 4, month <= 1, month.isin(2, 3))
    ]
    return [*batches, batches[1]]


@pytest.fixture
def feeds(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "patient_changes", "billing_changes")


def assert_fully_merged(store: TableStore, data_dir: str) -> None:
    patients_df, billing_df = (
        maintenance.with_applied_message(store, table) for table in TABLES
    )
    assert_matches_sql(patients_df, queries.MERGE_PATIENT_CHANGES_SQL, data_dir)
    statement = f"SELECT * EXCLUDE (ward) FROM ({queries.MERGE_BILLING_CHANGES_SQL})"
    assert_matches_sql(with_doubles(billing_df), statement, data_dir)


def test_change_feed_merge_handles_out_of_order_and_replayed_batches(
    store, feeds, awkward_dir
):
    patient_batches, billing_batches = map(in_three_runs, feeds)
    for batch_pair in zip(
        [None, *patient_batches[:0:-1], patient_batches[0]], [*billing_batches, None]
    ):
        maintenance.merge_changes(store, *batch_pair)
        assert loading.verify_tables(store).where("violations > 0").isEmpty()
    assert_fully_merged(store, awkward_dir)

    with_patient_id_df = feeds[1].dropna(subset="patient_id").distinct()
    orphans_df = with_patient_id_df.join(
        store.read("patients"), "patient_id", "left_anti"
    ).select(with_patient_id_df.columns)
    assert_rows(store.read(maintenance.REJECTED_MESSAGES), collect_rows(orphans_df))


def test_messages_are_reapplied_after_full_reload(
    spark, store, feeds, delivery, tmp_path
):
    baseline_store = TableStore(spark, str(tmp_path / "other"))
    maintenance.merge_changes(store, *feeds)
    for target_store in (store, baseline_store):
        loading.replace_tables(target_store, *delivery, "march")
    assert (
        maintenance.with_applied_message(store, BILLING)
        .dropna(subset="change_id")
        .isEmpty()
    )
    for target_store in (store, baseline_store):
        maintenance.merge_changes(target_store, *feeds)
    table_names = [*LOADED_TABLES, *map(loading.applied_messages_of, TABLES)]
    assert snapshot_tables(store, table_names) == snapshot_tables(
        baseline_store, table_names
    )


def test_merge_does_not_restore_erased_patients_or_bills(store, feeds, table):
    erased_ids = [SKEWED_PATIENT_ID, *(f"P{number}" for number in range(50, 120, 3))]
    erased_bills_df = (
        store.read("billing")
        .where(F.col("patient_id").isin(erased_ids))
        .select("bill_id")
    )
    maintenance.erase_patients(
        store, table("patient_id string", *zip([*erased_ids, None]))
    )
    maintenance.merge_changes(store, *feeds)
    for name in ("patients", "billing", maintenance.REJECTED_MESSAGES):
        assert not store.read(name).isEmpty()
        assert store.read(name).where(F.col("patient_id").isin(erased_ids)).isEmpty()
    assert store.read("billing").join(erased_bills_df, "bill_id").isEmpty()


def test_quarantine_persists_across_deliveries_and_replay_is_idempotent(
    store, delivery, sound_delivery
):
    def count_rejects_by_delivery() -> list[dict]:
        quarantine_dfs = map(store.read, LOADED_TABLES[2:])
        return [
            dict(df.groupBy("delivery_id").count().collect()) for df in quarantine_dfs
        ]

    loading.append_delivery(store, *delivery)
    initial_counts = count_rejects_by_delivery()
    duplicated_dfs = [df.union(df) for df in sound_delivery]
    maintenance.upsert_patients(store, duplicated_dfs[0])
    loading.append_delivery(store, *duplicated_dfs)
    expected = [
        counts | {loading.compute_content_id(df): 2}
        for counts, df in zip(initial_counts, duplicated_dfs)
    ]
    assert count_rejects_by_delivery() == expected and all(
        len(counts) == 2 for counts in expected
    )
    loading.append_delivery(store, *[df.repartition(3) for df in delivery])
    assert count_rejects_by_delivery() == expected


def test_incremental_report_handles_out_of_order_and_replayed_batches(
    spark, store, awkward_dir
):
    for batch_df in in_three_runs(read_table(spark, awkward_dir, "patient_changes")):
        MONTHLY_ADMISSIONS.update(store, batch_df)
    statement = f"""
        SELECT admission_month, count_after AS admissions_count
        FROM ({queries.REFRESH_MONTHLY_ADMISSIONS_SQL}) WHERE count_after > 0
    """
    assert_matches_sql(store.read(MONTHLY_ADMISSIONS.name), statement, awkward_dir)
