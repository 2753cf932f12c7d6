"""Stream I/O for tasks that read and write the library's custom formats in a shared directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from wardledger.sources.files import Location

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that tasks resolve it the same way as the session."""
    return str(Location(spark, path))


def ensure_empty_dir(spark: SparkSession, folder: str) -> str:
    """Create the directory if needed and return its qualified path. Raise if it is not empty."""
    location = Location(spark, folder)
    if location.child_names():
        raise FileExistsError(f"{location} is not empty")
    file_system, path = _resolve_filesystem(str(location))
    file_system.create_dir(path)
    return str(location)


def partition_file_name(extension: str) -> str:
    """Return the current partition's file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{extension}"


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `name` on success.

    Readers never see partial output from a lost executor, and a retried task replaces its own file.
    """
    file_system, path = _resolve_filesystem(folder)
    tmp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    file_system.move(tmp_path, f"{path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)
