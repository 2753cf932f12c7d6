"""Per-column metrics and the audit report that every cleaning operator returns with its output."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.sources.tables import create_local_dataframe

# The `column_name` used for row-level metrics.
WHOLE_ROW = "*"


class Audited(NamedTuple):
    """A cleaning step's output rows and its audit report of (measure, column_name, value).

    Both are evaluated lazily, so an unused report is never computed.
    """

    rows: DataFrame
    report: DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summarize_columns(
    df: DataFrame, measures: Mapping[str, Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-column aggregates in a single pass, with one row per group and `column_name`."""
    records = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[aggregate.alias(alias) for alias, aggregate in aggregates.items()],
        )
        for name, aggregates in measures.items()
    ]
    summary = df.groupBy(*by).agg(F.array(*records).alias("_records"))
    return summary.select(*by, F.inline("_records"))


def build_audit_report(
    df: DataFrame, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Build an audit report in a single pass from aggregates keyed by (measure, column name)."""
    if not counts:
        return create_local_dataframe(
            df.sparkSession, [], "measure string, column_name string, value long"
        )
    records = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(name).alias("column_name"),
            F.coalesce(count, F.lit(0)).alias("value"),
        )
        for (measure, name), count in counts.items()
    ]
    return df.agg(F.array(*records).alias("_records")).select(F.inline("_records"))


class Repair(NamedTuple):
    """A column's replacement value and a flag for whether it counts as a repair."""

    value: Column
    applied: Column


def apply_repairs(
    df: DataFrame,
    repairs: Mapping[str, Repair],
    measure: str,
    count_col: str | None = None,
) -> Audited:
    """Apply repairs and report counts per column, adding per-row counts as `count_col` if given."""
    new_columns = {name: repair.value for name, repair in repairs.items()}
    if count_col:
        new_columns[count_col] = sum(
            (repair.applied.cast("int") for repair in repairs.values()), F.lit(0)
        )
    counts = {
        (measure, name): F.count_if(repair.applied) for name, repair in repairs.items()
    }
    return Audited(df.withColumns(new_columns), build_audit_report(df, counts))
