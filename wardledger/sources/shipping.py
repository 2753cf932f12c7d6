"""Distribute the library's code to executors that may not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import wardledger
from wardledger.sources.scratch import save_bytes

_ARCHIVE_NAME = "wardledger-code.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. If it was loaded from a zip, it already is."""
    package_dir = Path(wardledger.__file__).parent
    context = spark.sparkContext
    with _SHIP_LOCK:
        if package_dir.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in context.listFiles
        ):
            context.addPyFile(
                save_bytes(spark, _ARCHIVE_NAME, _zip_package(package_dir))
            )


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
