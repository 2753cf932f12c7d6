"""Helpers for referencing and selecting columns when the schema isn't known in advance."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

_DOUBLE_DIGITS = 15


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_columns_of_type(
    df: DataFrame, base_type: type[DataType], among: Iterable[str] | None = None
) -> list[str]:
    """Return the names of `base_type` columns in schema order, optionally limited to `among`."""
    candidates = set(df.columns if among is None else among)
    return [
        field.name
        for field in df.schema
        if field.name in candidates and isinstance(field.dataType, base_type)
    ]


def widen_to_fractional_type(numeric_type: DataType) -> DataType:
    """Return a type for a column's values, medians and fences, which may need steps of 1/8.

    Uses double, or a wider decimal if double would lose precision.
    """
    exact_type = DecimalType(19, 0) if numeric_type == LongType() else numeric_type
    if (
        not isinstance(exact_type, DecimalType)
        or exact_type.precision <= _DOUBLE_DIGITS
    ):
        return DoubleType()
    extra_scale = min(3, 38 - exact_type.precision)
    return DecimalType(
        exact_type.precision + extra_scale, exact_type.scale + extra_scale
    )
