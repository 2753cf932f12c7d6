"""Impute missing values with the median, the mode or a constant label.

Nulls and numeric NaNs count as missing. Apply `normalize_missing` first if string columns contain
null tokens. `tally` names an optional output column that counts the imputed values in each row.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
)

from wardledger.functions.columns import (
    column,
    get_columns_of_type,
    widen_to_fractional_type,
)
from wardledger.functions.missing import UNKNOWN, null_if_nan
from wardledger.operators.audit import Audited, Repair, apply_repairs
from wardledger.operators.joins import lookup_join
from wardledger.operators.quantiles import SortedColumns, group_quantiles

NUMBERS_FILLED = "numeric_filled_median"
LABELS_FILLED = "categorical_filled"


def _build_fill_repair(value: Column, fill_value: Any, data_type: DataType) -> Repair:
    is_filled = value.isNull() & F.lit(fill_value is not None)
    return Repair(F.coalesce(value, F.lit(fill_value).cast(data_type)), is_filled)


def fill_numbers(
    rows: DataFrame, medians: Mapping[str, float | None], tally: str | None = None
) -> Audited:
    """Impute columns with precomputed medians, widening them with `widen_to_fractional_type`.

    A column whose median is None isn't filled, and keeps its type if it is integral or decimal.
    """

    def build_repair(name: str, median: float | None) -> Repair:
        source_type = rows.schema[name].dataType
        preserve_type = (
            isinstance(source_type, IntegralType | DecimalType) and median is None
        )
        target_type = (
            source_type if preserve_type else widen_to_fractional_type(source_type)
        )
        value = column(name).cast(target_type)
        return _build_fill_repair(
            null_if_nan(value) if target_type == DoubleType() else value,
            median,
            target_type,
        )

    repairs = {name: build_repair(name, median) for name, median in medians.items()}
    return apply_repairs(rows, repairs, NUMBERS_FILLED, tally)


def fill_labels(
    rows: DataFrame, labels: Mapping[str, Any], tally: str | None = None
) -> Audited:
    """Fill nulls in each column with its given label; None leaves the column unchanged."""
    repairs = {
        name: _build_fill_repair(column(name), label, rows.schema[name].dataType)
        for name, label in labels.items()
    }
    return apply_repairs(rows, repairs, LABELS_FILLED, tally)


def impute_median(
    rows: DataFrame, columns: Sequence[str] | None = None, tally: str | None = None
) -> Audited:
    """Impute each column (default: all numeric columns) with its exact median, if it has one."""
    columns = get_columns_of_type(rows, NumericType) if columns is None else columns
    sorted_columns = SortedColumns(rows, columns)
    medians = sorted_columns.quantiles([0.5])
    fill_values = {
        name: median if sorted_columns.gaps[name] else None
        for name, (median,) in medians.items()
    }
    return fill_numbers(rows, fill_values, tally)


def impute_flag(
    rows: DataFrame, columns: Sequence[str] | None = None, tally: str | None = None
) -> Audited:
    """Impute string columns (default: all of them) with 'Unknown'. Other types raise TypeError."""
    string_cols = get_columns_of_type(rows, StringType)
    columns = string_cols if columns is None else columns
    if non_string_cols := [name for name in columns if name not in string_cols]:
        raise TypeError(
            f"Only text columns can be filled with {UNKNOWN!r}, not {non_string_cols}"
        )
    return fill_labels(rows, dict.fromkeys(columns, UNKNOWN), tally)


def impute_mode(
    rows: DataFrame, columns: Sequence[str] | None = None, tally: str | None = None
) -> Audited:
    """Impute each column (default: all string columns) with its mode, if it has one."""
    columns = get_columns_of_type(rows, StringType) if columns is None else columns
    return fill_labels(rows, column_modes(rows, columns), tally)


def column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode (the smallest on a tie), or None if it has no non-null values.

    The built-in `mode` holds all distinct values in one task, which can run out of memory on
    high-cardinality columns. This uses a distributed count instead, with one pass per data type.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[rows.schema[name].dataType].append(name)

    modes = dict.fromkeys(columns)
    for names in columns_by_type.values():
        modes_df = (
            rows.select(
                F.posexplode(F.array(*map(column, names))).alias("place", "value")
            )
            .where(F.col("value").isNotNull())
            .groupBy("place", "value")
            .count()
            .groupBy("place")
            .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
        )
        for index, value in zip(*modes_df.toArrow().to_pydict().values()):
            # A naive datetime literal would be interpreted in the driver's local time zone.
            modes[names[index]] = (
                value.isoformat() if isinstance(value, datetime) else value
            )
    return modes


def impute_median_by_group(
    rows: DataFrame, value_col: str, group_col: str, source: str
) -> DataFrame:
    """Impute a column with its group's exact median, falling back to the overall median.

    Rows with a null group key belong to no group. The output column named by `source` records each
    value's origin: 'given', the group column's name, 'overall', or 'none' if all are missing.
    """
    value = null_if_nan(column(value_col).cast("double"))
    keyed_df = rows.where(column(group_col).isNotNull())
    group_medians = group_quantiles(keyed_df, group_col, value, {"_median": 0.5})
    (overall_median,) = SortedColumns(rows, [value_col]).quantiles([0.5])[value_col]
    value_source = (
        F.when(value.isNotNull(), "given")
        .when(F.col("_median").isNotNull(), group_col)
        .otherwise("none" if overall_median is None else "overall")
    )
    return (
        lookup_join(rows, group_medians, group_col, "left")
        .withColumns(
            {
                value_col: F.coalesce(value, "_median", F.lit(overall_median)),
                source: value_source,
            }
        )
        .drop("_median")
    )
