"""Parse mixed-format date strings into date columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardledger.functions.columns import column, get_columns_of_type
from wardledger.functions.dates import (
    DATE_FORMATS,
    DATE_PATTERNS,
    parse_date,
    parse_date_as,
)
from wardledger.functions.missing import null_if_token
from wardledger.operators.audit import WHOLE_ROW, Audited, build_audit_report

UNDATED_DROPPED = "undated_rows_dropped"


def parse_dates(
    df: DataFrame, columns: Sequence[str], patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Parse each value independently, yielding null on failure. Non-string columns are skipped."""
    string_cols = get_columns_of_type(df, StringType, among=columns)
    return df.withColumns(
        {name: parse_date(column(name), patterns) for name in string_cols}
    )


def is_undated(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether all the given date columns present in `df` are null; false if none exist."""
    date_cols = [column(name) for name in columns if name in df.columns]
    return F.coalesce(*date_cols).isNull() if date_cols else F.lit(False)


def drop_undated(df: DataFrame, columns: Sequence[str]) -> Audited:
    """Drop rows where all the given date columns are null. Columns not in `df` are ignored."""
    all_dates_null = is_undated(df, columns)
    report = build_audit_report(
        df, {(UNDATED_DROPPED, WHOLE_ROW): F.count_if(all_dates_null)}
    )
    return Audited(df.where(~all_dates_null), report)


def standardize_dates(
    df: DataFrame, columns: Sequence[str], patterns: Sequence[str] = DATE_PATTERNS
) -> Audited:
    """Parse the date columns and drop rows with no valid date."""
    return drop_undated(parse_dates(df, columns, patterns), columns)


def date_format_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values by date format, or as 'missing' or 'unparsed'.

    Values are aggregated first so that each distinct string is parsed only once.
    """
    unpivoted_df = df.unpivot([], list(map(column, columns)), "column_name", "text")
    text = F.col("text")
    format_name = F.when(null_if_token(text).isNull(), "missing")
    for name, pattern in DATE_FORMATS.items():
        format_name = format_name.when(parse_date_as(text, pattern).isNotNull(), name)
    return (
        unpivoted_df.groupBy("column_name", "text")
        .count()
        .withColumns(
            {"date_form": format_name.otherwise("unparsed"), "day": parse_date(text)}
        )
        .groupBy("column_name", "date_form")
        .agg(
            F.sum("count").alias("cell_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )
