"""Row numbering for groups too large for a window function, which sorts each in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.joins import lookup_join, materialize_for_broadcast
from wardledger.sources.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group. Only exact duplicates should tie on `order_by`.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the
    per-partition row counts go through a window, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    partition_keys = [*within, "_slice"]
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_count = F.sum("_rows").over(offset_window) - F.col("_rows")
    offsets_df = (
        indexed_df.groupBy(*partition_keys)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *partition_keys, (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    return (
        lookup_join(
            indexed_df,
            materialize_for_broadcast(offsets_df),
            partition_keys,
            match_nulls=True,
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )
