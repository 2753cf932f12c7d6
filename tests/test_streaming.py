"""Streams give the same result whatever the order of arrival, and however they are interrupted."""

import random
import threading
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_table
from tests.comparing import assert_matches_sql
from wardledger.queries import streams
from wardledger.queries.shared_sql import (
    BILL_COLUMNS_SQL,
    AMOUNTS_AS_DOUBLE_SQL,
    latest,
)
from wardledger.queries.support import with_doubles
from wardledger.sources import store as store_module
from wardledger.sources.store import TableStore, Upsert
from wardledger.sources.tables import stream_table
from wardledger.streaming import dashboards, state
from wardledger.streaming.state import filter_saved_events

STREAMS = [name for name in vars(streams) if hasattr(streams, f"{name.upper()}_SQL")]
FEEDS = ["csv_lines", "raw_billing", "patient_changes", "billing_changes"]
NUM_FEED_PARTS = 3
SMALL_AGGREGATE_TABLES = {
    "stay_by_ward",
    "payment_status",
    "daily_claims",
    "billing_feed_clock",
}
PENDING_STATE_TABLES = {"held_billing_messages", "unbilled_discharges"}


class Feeds:
    """A data folder whose feeds arrive shuffled, in parts."""

    def __init__(self, folder: Path):
        self.data_dir = str(folder)
        self._folder = folder
        self._tables = generate_edge_case_tables(seed=2)
        for name in FEEDS:
            random.Random(0).shuffle(self._tables[name])
            (folder / f"{name}.parquet").mkdir(parents=True)
        for name in self._tables.keys() - FEEDS:
            write_table(folder / f"{name}.parquet", name, self._tables[name])

    def deliver(self, part: int) -> None:
        for name in FEEDS:
            file = self._folder / f"{name}.parquet/{part}.parquet"
            write_table(file, name, self._tables[name][part::NUM_FEED_PARTS])


@pytest.fixture
def feeds(tmp_path) -> Feeds:
    return Feeds(tmp_path / "data")


def inject_publish_failure(patch, after_publishing: bool) -> None:
    publish = TableStore.publish

    def killed(store, tables, notes):
        if after_publishing:
            publish(store, tables, notes)
        else:
            store.write(tables)
        raise ConnectionError("the job was killed")

    patch.setattr(TableStore, "publish", killed)


def spy_on_batch_reads(patch) -> set[str]:
    """The tables that are read from now on by any thread but this one."""
    names = set()
    own_thread = threading.current_thread()
    for method in (TableStore.read, TableStore.read_or_empty):

        def recorded(store, name, *others, method=method):
            if threading.current_thread() is not own_thread:
                names.add(name)
            return method(store, name, *others)

        patch.setattr(TableStore, method.__name__, recorded)
    return names


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_batches_and_crashes_change_nothing(
    spark, name, feeds, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_JOIN", 2)

    def run():
        return getattr(streams, name)(spark, feeds.data_dir, str(tmp_path / "output"))

    feeds.deliver(0)
    run()
    feeds.deliver(1)
    for after_publishing in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was killed"
        ):
            inject_publish_failure(patch, after_publishing)
            run()
    feeds.deliver(2)
    read_by_batches = spy_on_batch_reads(monkeypatch)
    assert_matches_sql(run(), getattr(streams, f"{name.upper()}_SQL"), feeds.data_dir)
    assert read_by_batches <= SMALL_AGGREGATE_TABLES | PENDING_STATE_TABLES


@pytest.mark.parametrize("name", ["stream_payment_status", "stream_stuck_pending"])
def test_many_bills_share_a_state_entry_across_batches(
    spark, name, feeds, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "STATE_BUCKETS", 3, raising=False)
    for part in range(NUM_FEED_PARTS):
        feeds.deliver(part)
        result = getattr(streams, name)(spark, feeds.data_dir, str(tmp_path / "output"))
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), feeds.data_dir)
    [checkpoint] = (tmp_path / "output/checkpoints").iterdir()
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 3


def test_a_batch_skips_the_files_of_older_open_cases(
    spark, table, tmp_path, capsys, settings
):
    settings("spark.sql.maxMetadataStringLength", 1000)
    store = TableStore(spark, str(tmp_path))
    days = [datetime(2026, 1, n) for n in (1, 2, 3)]
    cases = table("seen_at timestamp, change_id long", (days[0], 1), (days[1], 2))
    store.publish({"cases": Upsert(cases, ("seen_at", "change_id"))})
    keys = table("first_case_at timestamp, seen_at timestamp", days[1:])
    recent = filter_saved_events(store.read("cases"), keys)
    assert [row.change_id for row in recent.collect()] == [2]
    recent.explain()
    assert "GreaterThanOrEqual(seen_at" in capsys.readouterr().out


def test_a_stream_without_files_yet_has_an_empty_result(spark, feeds, tmp_path):
    assert streams.stream_stuck_pending(
        spark, feeds.data_dir, str(tmp_path / "out")
    ).isEmpty()
    for part in range(NUM_FEED_PARTS):
        feeds.deliver(part)
    stuck = streams.stream_stuck_pending(spark, feeds.data_dir, str(tmp_path / "out"))
    assert_matches_sql(stuck, streams.STREAM_STUCK_PENDING_SQL, feeds.data_dir)


def test_an_absent_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="billing_changes"):
        streams.stream_stuck_pending(spark, str(tmp_path))


def test_a_running_job_updates_totals_and_sets_late_claims_aside(
    spark, feeds, tmp_path
):
    store = TableStore(spark, str(tmp_path / "output"))
    job = dashboards.daily_claims_job(
        stream_table(spark, feeds.data_dir, "billing_changes")
    )
    feeds.deliver(0)
    query = job.start(store, every="100 milliseconds")
    try:
        for part in range(1, NUM_FEED_PARTS):
            feeds.deliver(part)
            query.processAllAvailable()
            totals = with_doubles(store.read(dashboards.DAILY_CLAIMS))
            assert_matches_sql(totals, streams.STREAM_DAILY_CLAIMS_SQL, feeds.data_dir)
    finally:
        query.stop()

    statement = """
        SELECT DISTINCT change_id FROM billing_changes
        WHERE payment_status = 'Insurance Claimed' AND posted_at > changed_at + INTERVAL 48 HOURS
    """
    late = store.read(dashboards.LATE_CLAIMS).select("change_id")
    assert_matches_sql(late, statement, feeds.data_dir)


def test_the_payment_stream_keeps_every_bill_current(spark, awkward_dir, tmp_path):
    streams.stream_payment_status(spark, awkward_dir, str(tmp_path))
    bills = TableStore(spark, str(tmp_path)).read("billing")
    statement = f"""
        SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}) FROM (
            SELECT {BILL_COLUMNS_SQL} FROM {latest("billing_changes", "bill_id")}
            UNION ALL SELECT * FROM billing ANTI JOIN billing_changes USING (bill_id)
        )
    """
    assert_matches_sql(with_doubles(bills), statement, awkward_dir)
