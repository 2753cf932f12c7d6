import shutil

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from wardledger.sources import store as store_module
from wardledger.sources.store import Append, TableStore, Upsert


@pytest.fixture
def store(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    store.publish({"a": table("x int", (1,)), "b": table("x int", (1,))}, {"step": 1})
    return store


def test_reopened_store_reads_published_data(spark, store, table):
    snapshot_df = store.read("a")
    store.publish({"a": table("x int", (2,)), "b": Append(table("x int", (2,)))})
    reopened = TableStore(spark, store.root)
    assert_rows(reopened.read("a"), [(2,)])
    assert_rows(reopened.read("b"), [(1,), (2,)])
    assert reopened.notes == {"step": 1}
    assert_rows(snapshot_df, [(1,)])


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    backup = TableStore(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "backup"))
    )
    assert_rows(backup.read("a"), [(1,)])
    assert all("/backup/data/" in file for file in backup.read("a").inputFiles())


def test_failed_publish_leaves_tables_unchanged(spark, store, table):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish({"a": table("x int", (2,)), "b": failing_df}, {"step": 2})
    for reader in (store, TableStore(spark, store.root)):
        assert_rows(reader.read("a"), [(1,)])
        assert reader.notes == {"step": 1}


def test_schema_mismatch_and_missing_table_raise(store, table):
    with pytest.raises(TypeError, match="struct<x:int>"):
        store.publish({"a": table("x string", ("1",))})
    with pytest.raises(LookupError):
        store.read("absent")


def test_stale_writer_is_rejected(spark, store, table):
    stale_store = TableStore(spark, store.root)
    store.publish({"a": table("x int", (2,))})
    with pytest.raises(FileExistsError):
        stale_store.publish({"a": table("x int", (3,))})
    assert_rows(TableStore(spark, store.root).read("a"), [(2,)])


def test_only_unreferenced_folders_are_obsolete(spark, store, table):
    assert store.retired_folders() == []
    pending = store.write({"b": table("x int", (3,))})["b"]
    store.publish({"a": table("x int", (2,))}, {"pending": pending.to_json()})
    [obsolete_folder] = store.retired_folders()
    assert_rows(spark.read.parquet(obsolete_folder), [(1,)])


def test_unmanaged_and_newly_published_folders_are_not_obsolete(
    spark, store, table, tmp_path
):
    for root in (tmp_path, tmp_path / "a store"):
        (root / "data/extracts").mkdir(parents=True)
    TableStore(spark, store.root).publish({"c": table("x int", (1,))})
    assert (
        store.retired_folders()
        == TableStore(spark, str(tmp_path)).retired_folders()
        == []
    )


def test_appends_are_compacted_without_rewriting_base_files(spark, store):
    base_files = set(store.read("a").inputFiles())
    for value in range(2, 102):
        df = spark.range(value, value + 1, numPartitions=1)
        store.publish({"a": Append(df.select(F.col("id").cast("int").alias("x")))})
        files = store.read("a").inputFiles()
        assert len(
            {file.rpartition("/")[0] for file in files}
        ) <= 15 and base_files < set(files)
    assert_rows(TableStore(spark, store.root).read("a"), zip(range(1, 102)))


def test_upserts_update_insert_and_delete_without_rewriting(
    spark, store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_JOIN", 2)
    store.publish(
        {"c": table("note string, id int", ("kept", 1), ("old", 2), ("old", 3))}
    )
    base_df = store.read("c")
    for changes in (
        [("z", 2, False), (None, 3, True), ("z", 4, False)],
        [("newest", 2, False), (None, 4, True)],
        [("back", 3, False), (None, 9, True)],
    ):
        changes_df = table("note string, id int, gone boolean", *changes)
        store.publish({"c": Upsert(changes_df, ("id",), removed_if="gone")})
    store.publish({"c": Append(table(base_df.schema, ("added", 5)))})
    current_df = TableStore(spark, store.root).read("c")
    assert_rows(current_df, [("kept", 1), ("newest", 2), ("back", 3), ("added", 5)])
    assert set(base_df.inputFiles()) < set(current_df.inputFiles())
    store.publish({"c": base_df})
    assert_rows(store.read("c"), collect_rows(base_df))
