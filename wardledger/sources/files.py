"""Small-file I/O and folder listings on any file system accessible to Spark."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            item.getPath().getName()
            for item in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(str(target))
