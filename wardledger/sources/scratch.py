"""Intermediate tables, persisted to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardledger.session import is_single_process
from wardledger.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardledger-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_dir(spark)}/wardledger/{prefix}-{uuid.uuid4().hex}"


def save_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet folder with the rows and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class _ScratchDir(Location):
    """A temporary folder named and created by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "scratch"))

    def hold(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        rows.write.options(**options or {}).parquet(str(self))
        return self._spark.read.schema(rows.schema).parquet(str(self))

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def materialize(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the rows once and persist them as Parquet until the application exits.

    Unlike `checkpoint()`, this allows column pruning on later reads and gives the join planner
    accurate size statistics.
    """
    scratch_dir = _ScratchDir(rows.sparkSession)
    saved = scratch_dir.hold(rows, parquet_options)
    scratch_dir.remove_at_exit()
    return saved


def save_bytes(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file that is deleted when the application exits, and return its path."""
    scratch_dir = _ScratchDir(spark)
    Location(spark, f"{scratch_dir}/{name}").write_bytes(content)
    scratch_dir.remove_at_exit()
    return f"{scratch_dir}/{name}"


class IterationCheckpoint:
    """A checkpoint for an iterative computation. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._latest: _ScratchDir | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        scratch_dir = _ScratchDir(rows.sparkSession)
        saved = scratch_dir.hold(rows)
        scratch_dir.remove_at_exit()
        if self._latest:
            self._latest.remove()
        self._latest = scratch_dir
        return saved


@contextmanager
def temporary(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data on context exit. Rows are read back with `spark`."""
    scratch_dir = _ScratchDir(spark)
    try:
        yield scratch_dir.hold(rows)
    finally:
        scratch_dir.remove()
