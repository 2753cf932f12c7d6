"""Detect inconsistent spellings of a label, which would split one report group into several."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.text import loose_form


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return labels that differ from their canonical spelling only in case or surrounding spaces.

    Each variant has its `row_count`, plus the canonical `usual_label` and its `usual_row_count`.
    The canonical spelling is the most frequent one, with ties going to the one that sorts first.
    """
    group_keys = ["column_name", "loose_label"]
    label_counts = (
        df.unpivot([], list(map(column, columns)), "column_name", "label")
        .where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("loose_label", loose_form(F.col("label")))
    )
    canonical_df = label_counts.groupBy(*group_keys).agg(
        F.min_by("label", F.struct(-F.col("row_count"), "label")).alias("usual_label"),
        F.max("row_count").alias("usual_row_count"),
    )
    variants_df = label_counts.join(canonical_df, group_keys).where(
        F.col("label") != F.col("usual_label")
    )
    return variants_df.drop("loose_label")
