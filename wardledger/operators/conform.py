"""Cast incoming data to a target table's schema, as a database does on insert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from wardledger.functions.columns import column
from wardledger.functions.missing import null_if_nan
from wardledger.functions.money import to_money
from wardledger.functions.text import concat_matching_names
from wardledger.schemas import MONEY_TYPE, Table


def _cast_to_stored_type(field: StructField) -> Column:
    value = column(field.name)
    if field.dataType == MONEY_TYPE:
        return to_money(value)
    if isinstance(field.dataType, IntegralType):
        # `round` is exact but slow, so use it only for .5 ties, which `rint` rounds to even.
        value = F.when(F.abs(value % 1) == 0.5, F.round(value)).otherwise(F.rint(value))
    return value.try_cast(field.dataType)


def _overflows(field: StructField) -> Column:
    return (
        null_if_nan(column(field.name)).isNotNull()
        & _cast_to_stored_type(field).isNull()
    )


def cast_to_stored_types(table: Table) -> list[Column]:
    """Cast columns to their stored types, rounding half away from zero. Overflow yields null."""
    return [_cast_to_stored_type(field).alias(field.name) for field in table.schema]


def violations(table: Table) -> Column:
    """Return the names of columns that overflow or exceed their length limit, or null if none."""
    checks = {}
    for field in table.schema:
        if field.name in table.text_limits:
            checks[field.name] = (
                F.length(column(field.name)) > table.text_limits[field.name]
            )
        elif isinstance(field.dataType, NumericType):
            checks[field.name] = _overflows(field)
    return concat_matching_names(checks)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Cast to the table's schema and add a `violations` column. Strings are not truncated."""
    return df.select(
        *cast_to_stored_types(table), violations(table).alias("violations")
    )
