"""Readers for the Parquet tables in a data folder, each stored as `<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from wardledger.schemas import BILLING, PATIENTS, build_schema
from wardledger.sources.files import Location

TABLE_SCHEMAS = {
    "raw_patients": PATIENTS.raw_schema,
    "raw_billing": BILLING.raw_schema,
    "staged_patients": PATIENTS.staged_schema,
    "staged_billing": BILLING.staged_schema,
    "patients": PATIENTS.schema,
    "billing": BILLING.schema,
    "patient_changes": PATIENTS.message_schema,
    "billing_changes": BILLING.message_schema,
    "csv_lines": build_schema(
        file_name=StringType(),
        line_no=LongType(),
        dataset=StringType(),
        line=StringType(),
    ),
    "deletion_requests": build_schema(
        request_id=LongType(), patient_id=StringType(), requested_at=TimestampNTZType()
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a file stream, oldest files first, including files that arrive later."""
    if not Location(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(f"Table not found: {table_path(data_dir, name)}")
    # The file stream source expects a folder. A glob lets the path match a single file as well.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, readable without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), schema.names), schema
    )
