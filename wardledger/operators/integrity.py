"""Primary and foreign key checks. Keys are compared exactly, and null keys never match."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.money import sum_or_zero
from wardledger.operators.joins import (
    distinct_keys,
    flag_matches,
    lookup_join,
    materialize_for_broadcast,
)
from wardledger.sources.scratch import save_parquet


def orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows with no matching parent, including those with a null key."""
    return lookup_join(child_df, distinct_keys(parent_df, key), key, "left_anti")


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each distinct orphan key, including null, with its `row_count`."""
    key_counts = child_df.groupBy(column(key)).agg(F.count("*").alias("row_count"))
    return key_counts.join(distinct_keys(parent_df, key), key, "left_anti")


def audit_references(
    child_df: DataFrame, parent_df: DataFrame, key: str, folder: str
) -> DataFrame:
    """Write orphan keys to `folder` and return a one-row summary. No rows are removed."""
    orphan_keys_df = save_parquet(orphan_keys(child_df, parent_df, key), folder)
    return orphan_keys_df.agg(
        sum_or_zero("row_count").alias("orphan_rows"), F.count("*").alias("orphan_keys")
    ).select(
        child_df.agg(F.count("*")).scalar().alias("child_rows"),
        "orphan_rows",
        "orphan_keys",
        (F.col("orphan_rows") == 0).alias("passed"),
    )


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that are null or duplicated."""
    key_counts = df.groupBy(column(key)).agg(F.count("*").alias("_rows"))
    return key_counts.where(column(key).isNull() | (F.col("_rows") > 1)).drop("_rows")


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate key with its total and distinct row counts.

    Only the key column is shuffled for the whole table; full rows are shuffled only if their key
    is invalid.
    """
    invalid_keys = materialize_for_broadcast(find_invalid_keys(df, key))
    versions_df = (
        lookup_join(df, invalid_keys, key, "left_semi", match_nulls=True)
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_rows"))
    )
    violation_type = F.when(column(key).isNull(), "null").otherwise("repeated")
    return versions_df.groupBy(
        column(key).alias("key_value"), violation_type.alias("problem")
    ).agg(F.sum("_rows").alias("row_count"), F.count("*").alias("version_count"))


class ForeignKeySplit(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def enforce_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: str, folder: str
) -> ForeignKeySplit:
    """Split child rows by whether they satisfy the foreign key, writing both sets in one pass.

    As in SQL, a null key is accepted. The output overwrites `folder` and is partitioned into
    `verdict=accepted` and `verdict=rejected`.
    """
    flagged_df = flag_matches(
        child_df, distinct_keys(parent_df, key), key, "_has_parent"
    )
    verdict = F.when(column(key).isNull() | F.col("_has_parent"), "accepted").otherwise(
        "rejected"
    )
    validated_df = flagged_df.withColumn("verdict", verdict).drop("_has_parent")
    writer = validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict").parquet(folder)

    saved_df = child_df.sparkSession.read.schema(validated_df.schema).parquet(folder)
    return ForeignKeySplit(
        *[
            saved_df.where(F.col("verdict") == status).drop("verdict")
            for status in ForeignKeySplit._fields
        ]
    )
