"""Run caller-supplied SQL statements."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the tables as temporary views and run the statement with `:name` parameters bound.

    An invalid statement raises instead of returning an empty result.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
