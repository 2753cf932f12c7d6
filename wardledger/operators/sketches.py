"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.missing import null_if_nan
from wardledger.functions.money import sum_or_zero
from wardledger.operators.audit import summarize_columns
from wardledger.operators.outliers import Quartiles

# 2^14 HyperLogLog registers give a 0.65% standard error and near-exact counts at low cardinality.
_REGISTER_BITS = 14
# Pre-aggregate sketches into this many buckets so that no single task has to merge a sketch
# from every scan task.
_MERGE_BUCKETS = 256
# A frequent-items sketch overestimates by at most 3.5 / (items tracked) of the total row count.
_SKETCH_CAPACITY_FACTOR = 16


def _lane() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support all data types and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact `value_count` and `distinct_estimate`, ignoring nulls."""
    partial_aggs, metrics = [], {}
    for index, name in enumerate(df.columns):
        count_col = f"count{index}"
        sketch_col = f"sketch{index}"
        value = column(name)
        partial_aggs += [
            F.count(value).alias(count_col),
            _distinct_sketch(value).alias(sketch_col),
        ]
        metrics[name] = {
            "value_count": sum_or_zero(count_col),
            "distinct_estimate": _merged_estimate(sketch_col),
        }
    return summarize_columns(df.groupBy(_lane()).agg(*partial_aggs), metrics)


def distinct_rollup(
    df: DataFrame, group_cols: Sequence[str], distinct_col: str
) -> DataFrame:
    """Return `row_count` and a column's `distinct_estimate` for every prefix of `group_cols`.

    `depth` is the prefix length. Subtotals merge the sketches from the finest grain, so the input
    is scanned once and no value is double-counted.
    """
    sketches_df = df.groupBy(*group_cols, _lane()).agg(
        F.count("*").alias("_rows"),
        _distinct_sketch(column(distinct_col)).alias("_sketch"),
    )
    return (
        sketches_df.rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("_rows").alias("row_count"),
            _merged_estimate("_sketch").alias("distinct_estimate"),
        )
        .select("depth", *group_cols, "row_count", "distinct_estimate")
    )


def approx_fences(
    df: DataFrame, columns: Sequence[str], relative_error: float = 5e-4
) -> DataFrame:
    """Return one row per column with approximate quartiles, IQR fences and an exact outlier count.

    Each estimate's rank error is at most `relative_error` times the number of values.
    """
    values = {name: null_if_nan(column(name).cast("double")) for name in columns}
    numeric_df = df.select(
        *[value.alias(f"value{i}") for i, value in enumerate(values.values())]
    )
    # Unlike percentile_approx, approxQuantile merges per-task sketches with a tree aggregation.
    estimates = numeric_df.approxQuantile(
        numeric_df.columns, [0.25, 0.5, 0.75], relative_error
    )

    metrics = {}
    for (name, value), estimate in zip(values.items(), estimates):
        quartiles = Quartiles(*(estimate or [None] * 3))
        fences = quartiles.fences
        metrics[name] = {
            "value_count": F.count(value),
            **{
                label: F.lit(quartile).cast("double")
                for label, quartile in quartiles._asdict().items()
            },
            "lower_fence": fences.lower,
            "upper_fence": fences.upper,
            "outlier_count": F.count_if(fences.excludes(value)),
        }
    return summarize_columns(df, metrics)


def approx_group_quantiles(
    df: DataFrame,
    group_col: str,
    value: Column,
    probabilities: Mapping[str, float],
    relative_error: float = 1e-3,
) -> DataFrame:
    """Return `value_count` and the named approximate quantiles for each group that has values."""
    values_df = df.select(
        column(group_col), null_if_nan(value.cast("double")).alias("_value")
    )
    estimates = F.percentile_approx(
        "_value", list(probabilities.values()), round(1 / relative_error)
    )
    return (
        values_df.where(F.col("_value").isNotNull())
        .groupBy(column(group_col))
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def frequent_values(df: DataFrame, column_name: str, share: float = 0.001) -> DataFrame:
    """Return non-null values occurring in at least `share` of rows, with `row_estimate` and `total_rows`.

    There are no false negatives, and no value with a frequency below `share` / 2 is reported. The
    error in each estimated frequency is less than `share` / 4.
    """
    max_items_tracked = round(_SKETCH_CAPACITY_FACTOR / share)
    sketches_df = (
        df.select(column(column_name).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(_lane())
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", "value", F.lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(round(2 / share))
    )
    return (
        sketches_df.groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), top_items.alias("leaders"))
        .select(F.inline("leaders"), "total_rows")
        .where(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .select(
            F.col("item").alias(column_name),
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
    )
