"""A Parquet layout for patients that enables data skipping on date, diagnosis and id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from wardledger.functions.dates import admission_month
from wardledger.schemas import PATIENTS

_CLUSTERING_COLUMNS = ("admission_month", "diagnosis", "patient_id")
_SCHEMA = StructType([*PATIENTS.schema, StructField("admission_month", DateType())])
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "parquet.bloom.filter.enabled#patient_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def write_for_lookups(patients: DataFrame, folder: str) -> None:
    """Overwrite the folder with the patients, partitioned and clustered for data skipping.

    Data is partitioned by admission month. Sorting by diagnosis within each partition makes
    Parquet's min/max statistics selective, and a Bloom filter prunes row groups by id. Range
    partitioning spreads a skewed month or diagnosis across multiple files.
    """
    (
        patients.select(*PATIENTS.columns, admission_month())
        .repartitionByRange(*_CLUSTERING_COLUMNS)
        .sortWithinPartitions(*_CLUSTERING_COLUMNS)
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .partitionBy("admission_month")
        .parquet(folder)
    )


def read_for_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved patients. Filter on `admission_month` for partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(folder)
