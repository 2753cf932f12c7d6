"""Shared helpers for the query modules."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from wardledger.functions.columns import column, get_columns_of_type
from wardledger.plans.loading import adopt_tables
from wardledger.sources.scratch import new_folder
from wardledger.sources.store import TableStore
from wardledger.sources.tables import read_tables, table_path

logger = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new directory under the shared scratch directory."""
    output_path = output_dir or new_folder(spark, "output")
    logger.info("Writing to %s", output_path)
    return output_path


def with_doubles(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = get_columns_of_type(rows, DecimalType)
    return rows.withColumns(
        {name: column(name).cast("double") for name in decimal_columns}
    )


def read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "patients", "billing")


def read_staged_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "staged_patients", "staged_billing")


def read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_patients", "raw_billing")


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, resolve_output_dir(spark, output_dir))


def open_seeded_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    """Open the store in `output_dir`, seeding a new one with both stored tables from `data_dir`."""
    store = open_store(spark, output_dir)
    if "patients" not in store:
        adopt_tables(
            store, table_path(data_dir, "patients"), table_path(data_dir, "billing")
        )
    return store
