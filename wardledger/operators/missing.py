"""Normalize missing values to null and count them per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from wardledger.functions.columns import column, get_columns_of_type
from wardledger.functions.missing import NULL_TOKENS, null_if_nan, null_if_token
from wardledger.operators.audit import summarize_columns


def normalize_missing(
    rows: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace string `tokens` and numeric NaNs with null. Also supports streaming DataFrames."""
    string_cols = get_columns_of_type(rows, StringType)
    token_literals = list(map(F.lit, tokens))
    float_cols = get_columns_of_type(rows, DoubleType) + get_columns_of_type(
        rows, FloatType
    )
    return rows.withColumns(
        {name: null_if_token(column(name), token_literals) for name in string_cols}
        | {name: null_if_nan(column(name)) for name in float_cols}
    )


def null_profile(rows: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Return one row per column with the total `row_count` and the column's `missing_count`."""
    metrics = {
        name: {
            "row_count": F.count("*"),
            "missing_count": F.count_if(column(name).isNull()),
        }
        for name in rows.columns
    }
    return summarize_columns(normalize_missing(rows, tokens), metrics)
