"""Read and write RFC 4180 UTF-8 CSV with headers: inner quotes are doubled and nothing is trimmed.

Files of any size are split across tasks and parsed with the same rules:

- A record ends at LF or CRLF. Inside a quoted field, both characters are part of the value and
  are preserved.
- Empty lines are skipped. Any other line is a row, and missing fields are null.
- Each file's first line is its header, with columns in any order. Unrequested columns are ignored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from wardledger.functions.columns import column
from wardledger.functions.csv_fields import is_integer, split_fields, unquote
from wardledger.functions.missing import NULL_TOKENS, null_if_token
from wardledger.schemas import build_schema
from wardledger.sources.files import Location
from wardledger.sources.scratch import materialize
from wardledger.sources.tables import create_local_dataframe
from wardledger.sources.text_files import (
    PLACE,
    split_records,
    read_blocks,
    merge_multiline_records,
    with_line_numbers,
)

_MALFORMED_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), problem=StringType(), text=StringType()
)
_IS_HEADER = "block = 0 AND index = 0"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, and NUL characters would be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvScanResult(NamedTuple):
    """Valid rows, plus malformed records with `file_name`, `line_no`, `problem` and `text`."""

    rows: DataFrame
    malformed: DataFrame
    malformed_count: int


def write_csv(rows: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files, each with a header, ISO dates and nulls as empty fields.

    Sort order is preserved when the files are read in file name order.
    """
    rows.write.mode(mode).options(**_CSV_OPTIONS, nullValue="", emptyValue="").csv(
        folder
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return the rows parsed by `scan_csv`, raising ValueError if any record is malformed."""
    result = scan_csv(spark, path, schema, null_tokens)
    if result.malformed_count:
        error = result.malformed.orderBy("file_name", "line_no").first()
        raise ValueError(
            f"MALFORMED line {error.line_no} of {error.file_name}: {error.problem}"
        )
    return result.rows


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvScanResult:
    """Parse a CSV file or folder once. Empty fields and `null_tokens` are null in every column.

    A record is malformed if it has invalid quoting, more fields than its header, or a value that
    can't be cast to its column's type. Without a schema, numeric types are inferred from all rows.
    Raises if the path doesn't exist, or if a header omits or duplicates a requested column.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"CSV input not found: {path}")
    lines = read_blocks(spark, path)
    header_sample = lines.where("block = 0").select(_parse_header()).take(1)
    header = _validate_header(header_sample[0][0], schema) if header_sample else []
    read_schema = schema or build_schema(**dict.fromkeys(header, StringType()))
    result = _scan_records(
        split_records(lines), header, read_schema, ["", *null_tokens]
    )
    return result if schema else result._replace(rows=_with_inferred_types(result.rows))


def _scan_records(
    records: DataFrame, header: list[str], schema: StructType, null_tokens: list[str]
) -> CsvScanResult:
    """Parse records assuming all files share `header` (the common case); reparse if any differ."""
    default_header, header_overrides = F.lit(header).cast("array<string>"), None

    def parse(rows: DataFrame) -> DataFrame:
        joined = (
            rows.join(header_overrides, "file_name", "left")
            if header_overrides
            else rows
        )
        with_header = joined.withColumn(
            "header",
            (
                F.coalesce("header", default_header)
                if header_overrides
                else default_header
            ),
        )
        return materialize(_parse_records(with_header, schema, null_tokens))

    def count_issues(rows: DataFrame) -> list[int]:
        is_header_mismatch = F.expr(_IS_HEADER) & ~_parse_header().eqNullSafe(
            default_header
        )
        counts = (
            F.count_if(is_header_mismatch),
            F.count_if("is_loose"),
            F.count("problem"),
        )
        return rows.where("text IS NOT NULL").agg(*counts).first()

    parsed = parse(records)
    header_mismatch_count, unresolved_count, malformed_count = count_issues(parsed)
    if header_mismatch_count:
        headers = parsed.where(_IS_HEADER).select(
            "file_name", _parse_header().alias("header")
        )
        header_overrides = materialize(
            headers.where(~F.col("header").eqNullSafe(default_header))
        )
        for (names,) in header_overrides.select("header").distinct().toLocalIterator():
            _validate_header(names, schema)
        parsed = parse(records)
        _, unresolved_count, malformed_count = count_issues(parsed)

    resolved = parsed.where("NOT is_loose")
    if unresolved_count:
        merged = parse(
            merge_multiline_records(with_line_numbers(parsed.where("is_loose"), parsed))
        )
        resolved = resolved.union(merged)
        malformed_count = malformed_count + count_issues(merged)[-1]

    malformed = with_line_numbers(resolved.where("problem IS NOT NULL"), parsed)
    if not malformed_count:
        malformed = create_local_dataframe(records.sparkSession, [], _MALFORMED_SCHEMA)
    values = [
        F.col(f"value{index}").alias(name) for index, name in enumerate(schema.names)
    ]
    rows = resolved.where("text IS NULL").select(values)
    return CsvScanResult(
        rows, malformed.select(_MALFORMED_SCHEMA.names), malformed_count
    )


def _strip_carriage_return() -> Column:
    text = F.col("text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _parse_header() -> Column:
    return F.transform(split_fields(_strip_carriage_return()), unquote)


def _validate_header(header: list[str] | None, schema: StructType | None) -> list[str]:
    expected = schema.names if schema else header
    if header is None or any(header.count(name) != 1 for name in expected):
        raise ValueError(
            f"CSV header does not conform: found {header}, expected each of {expected}"
        )
    return header


def _parse_records(
    records: DataFrame, schema: StructType, null_tokens: Sequence[str]
) -> DataFrame:
    """Parse each record into typed values or a `problem`. `text` is null only for valid rows."""
    # Filters aren't pushed through a generator, so each record is split only once.
    fields = F.explode(F.array(split_fields(F.col("record"))))
    tokenized = records.withColumn("record", _strip_carriage_return()).withColumn(
        "fields", fields
    )
    problem = F.when(F.col("fields").isNull(), "Broken quoting").when(
        F.size("fields") > F.size("header"), "More fields than the header has"
    )
    text_exprs = {}
    value_exprs = {}
    null_literals = list(map(F.lit, null_tokens))
    for index, field in enumerate(schema):
        raw = F.get("fields", (F.array_position("header", field.name) - 1).cast("int"))
        text_col = f"text{index}"
        value_col = f"value{index}"
        text_exprs[text_col] = unquote(raw)
        normalized = null_if_token(F.col(text_col), null_literals)
        value_exprs[value_col] = normalized.try_cast(field.dataType)
        if not isinstance(field.dataType, StringType):
            error_prefix = (
                f"Column {field.name} expects {field.dataType.simpleString()}, found: "
            )
            cast_failed = F.col(value_col).isNull() & normalized.isNotNull()
            problem = problem.when(cast_failed, F.concat(F.lit(error_prefix), text_col))

    is_data = ~F.expr(_IS_HEADER) & ~F.col("is_loose") & ~F.col("text").isin("", "\r")
    parsed = tokenized.withColumns(text_exprs).withColumns(value_exprs)
    parsed = parsed.withColumn("problem", F.when(is_data, problem))
    text_col = F.when(~is_data | F.col("problem").isNotNull(), F.col("text"))
    return parsed.select(
        *PLACE, "lines", "is_loose", "problem", text_col.alias("text"), *value_exprs
    )


def _with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types.

    Spark's own inference supports only one null token, so a single 'N/A' would force a string type.
    """

    def max_type_rank(text: Column) -> Column:
        type_rank = (
            F.when(is_integer(text) & text.try_cast("long").isNotNull(), 0)
            .when(text.try_cast("double").isNotNull(), 1)
            .when(text.isNotNull(), 2)
        )
        return F.coalesce(F.max(type_rank), F.lit(1))

    types = (LongType(), DoubleType(), StringType())
    names = df.columns
    ranks = df.agg(*map(max_type_rank, map(column, names))).first() if names else []
    return df.withColumns(
        {name: column(name).cast(types[rank]) for name, rank in zip(names, ranks)}
    )
