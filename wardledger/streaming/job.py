"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.sources.scratch import temporary
from wardledger.sources.store import TableUpdates, TableStore
from wardledger.sources.tables import create_local_dataframe

# Lateness is unbounded, so state never expires and must be stored on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to queries started in the block. Session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and a function that returns the table updates for each micro-batch.

    The batch ID is committed atomically with the updates. If the job stops before Spark has
    checkpointed the batch, the replayed batch is detected and skipped. Set `rereads_batch` if the
    function reads its batch more than once, so that it receives a materialized copy.
    """

    name: str
    source: DataFrame
    apply: Callable[[TableStore, DataFrame], TableUpdates]
    rereads_batch: bool = False

    def start(self, store: TableStore, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint in the store if one exists.

        `every` is a trigger interval such as '5 minutes'. If omitted, the query processes all
        available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/checkpoints/{self.name}")
            .foreachBatch(partial(self._publish, store))
        )
        with _use_rocksdb_state_store(self.source.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self, store: TableStore) -> None:
        """Process all available input, then stop. Output tables are created even without input."""
        self.start(store).awaitTermination()
        if self.name not in store.notes:
            store.publish(
                self.apply(
                    store, create_local_dataframe(store.spark, [], self.source.schema)
                )
            )

    def _publish(self, store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        if store.notes.get(self.name) == batch_id:
            # Spark commits streaming state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with (
            temporary(store.spark, batch_df)
            if self.rereads_batch
            else nullcontext(batch_df)
        ) as df:
            store.publish(self.apply(store, df), {self.name: batch_id})
