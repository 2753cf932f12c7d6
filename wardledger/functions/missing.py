"""Missing-value markers in raw extracts, and expressions that convert them to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers that spreadsheets, databases and C runtimes write to CSV files.
NULL_TOKENS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder used to fill missing strings during cleaning.
UNKNOWN = "Unknown"


def null_if_token(text: Column, tokens: Sequence[str | Column] = NULL_TOKENS) -> Column:
    """Replace exact token matches with null. Matching is case-sensitive and doesn't trim."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def null_if_nan(number: Column) -> Column:
    return F.nanvl(number, F.lit(None).cast("float"))


def null_unless_finite(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)
