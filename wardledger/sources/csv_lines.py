"""Line-by-line parsing of raw CSV text stored as a table of (file_name, line_no, dataset, line).

A malformed line doesn't affect other lines, and keeps its file name and line number for tracing.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardledger.functions.csv_fields import (
    is_integer,
    is_plain_number,
    split_fields,
    unquote,
)
from wardledger.functions.missing import null_if_token
from wardledger.operators.audit import summarize_columns
from wardledger.schemas import Table

_HEADER_LINE = 1


def split_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Split the table's data lines into string columns; missing trailing fields are null.

    `unreadable` flags lines with invalid quoting or too many fields.
    """
    data_lines = lines.where(
        (F.col("dataset") == table.name)
        & (F.col("line_no") != _HEADER_LINE)
        & (F.col("line") != "")
    )
    # Filters aren't pushed through a generator, so each line is split only once.
    tokenized = data_lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line"))))
    )
    fields = F.col("fields")
    return tokenized.select(
        "file_name",
        "line_no",
        "line",
        (fields.isNull() | (F.size(fields) > len(table.columns))).alias("unreadable"),
        *[
            unquote(F.get(fields, index)).alias(name)
            for index, name in enumerate(table.columns)
        ],
    ).withColumns({name: null_if_token(F.col(name)) for name in table.columns})


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the table's data lines using its raw schema. Supports batch and streaming input.

    A line is `malformed` if it is unreadable or has anything but a plain number in a numeric
    column. Malformed lines have all-null values; `line` is null for all other lines.
    """
    invalid_number_checks = [
        F.col(field.name).isNotNull() & ~is_plain_number(F.col(field.name))
        for field in table.raw_schema
        if isinstance(field.dataType, NumericType)
    ]
    values = [
        F.when(~F.col("malformed"), F.col(field.name).try_cast(field.dataType)).alias(
            field.name
        )
        for field in table.raw_schema
    ]
    return (
        split_lines(lines, table)
        .withColumn(
            "malformed", reduce(or_, invalid_number_checks, F.col("unreadable"))
        )
        .withColumn("line", F.when(F.col("malformed"), F.col("line")))
        .select("file_name", "line_no", "line", "malformed", *values)
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("malformed").select("file_name", "line_no", "line")


def infer_types(lines: DataFrame, table: Table) -> DataFrame:
    """Infer each column's type per file, using all readable lines rather than a sample.

    Integer columns containing nulls are inferred as 'float', as they would be in a NumPy array.
    """
    readable = split_lines(lines, table).where(~F.col("unreadable"))

    def build_aggregations(name: str) -> dict:
        text = F.col(name)
        type_rank = (
            F.when(text.isNull(), 1)
            .when(is_integer(text), 0)
            .when(is_plain_number(text), 1)
        )
        max_type_rank = F.max(type_rank.otherwise(2))
        return {
            "inferred_type": F.get(F.lit(["integer", "float", "text"]), max_type_rank),
            "missing_count": F.count_if(text.isNull()),
        }

    return summarize_columns(
        readable,
        {name: build_aggregations(name) for name in table.columns},
        by=["file_name"],
    )
