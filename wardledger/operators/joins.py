"""Many-to-one joins that handle skew, where one key (e.g. a house account) has most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType

from wardledger.functions.columns import column, get_columns_of_type
from wardledger.sources.scratch import materialize

# Keys with more rows than this are hot, and are salted into buckets of roughly this size.
ROWS_PER_PORTION = 50_000
# Sampling fraction for hot key detection. The estimate affects only partitioning, not results.
SAMPLE_SHARE = 0.001
# Caps the broadcast list of hot keys. Any remaining key has under 1/10,000 of the rows; it is
# joined unsalted, and left for adaptive query execution (AQE) to split.
MAX_HOT_KEYS = 10_000
_MAX_PORTIONS = 50_000
_SALT_COLUMNS = 2


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the table's planned size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_for_broadcast(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame estimated as too large to broadcast, in case it is actually small.

    Spark would also discover the actual size, but only after shuffling the other side of the join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, including null, with their salt bucket count in `_portions`, or None.

    The result is collected once, so every use of it sees the same keys.
    """
    if fits_broadcast(rows):
        return None
    num_buckets = F.ceil(F.count("*") / (SAMPLE_SHARE * ROWS_PER_PORTION))
    hot_keys = (
        rows.select(*map(column, keys))
        # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
        .sample(fraction=SAMPLE_SHARE, seed=0)
        .groupBy(*map(column, keys))
        .agg(num_buckets.alias("_portions"))
        .where(F.col("_portions") > 1)
        .orderBy(F.desc("_portions"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, optionally null-safe, preserving the column order of `rows`."""
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    join_conditions = [
        (
            column(key).eqNullSafe(F.col(alias))
            if match_nulls
            else column(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join (inner, left, left_semi or left_anti) to a table with at most one row per key.

    The lookup table is broadcast if it fits the threshold. If `rows` fits instead, its keys filter
    the lookup before the shuffle. Otherwise both sides are shuffled, with each hot key salted and
    its lookup row replicated per salt bucket. Hot key detection scans the key columns of `rows`.
    If those are expensive to compute, pass a cheaper table with the same keys as `sample_from`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return join_on(rows, F.broadcast(lookup_df), keys, how, match_nulls)
    if fits_broadcast(rows):
        left_keys = F.broadcast(rows.select(*map(column, keys)).distinct())
        lookup_df = join_on(lookup_df, left_keys, keys, "left_semi", match_nulls)
    hot_keys = find_hot_keys(rows if sample_from is None else sample_from, keys)
    if hot_keys is None:
        return join_on(rows, lookup_df, keys, how, match_nulls)
    rows, lookup_df = _add_salt(rows, lookup_df, keys, hot_keys)
    return join_on(rows, lookup_df, [*keys, "_salt"], how, match_nulls).drop("_salt")


def shuffled_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but force a sort-merge join so neither side is broadcast, even by AQE.

    Use this in loops and for lookup tables that grow with the input: every broadcast is first
    collected on the driver, where it takes many times its size on disk.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return join_on(rows, lookup_df.hint("merge"), keys, how)
    rows, lookup_df = _add_salt(rows, lookup_df, keys, hot_keys)
    return join_on(rows, lookup_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _add_salt(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> list[DataFrame]:
    """Assign each input row a `_salt` bucket and replicate lookup rows across those buckets."""
    num_buckets = F.least(F.coalesce("_portions", F.lit(1)), F.lit(_MAX_PORTIONS)).cast(
        "int"
    )
    return [
        join_on(df, F.broadcast(hot_keys), keys, "left", match_nulls=True)
        .withColumn("_salt", salt)
        .drop("_portions")
        for df, salt in (
            (rows, F.pmod(_deterministic_row_hash(rows, keys), num_buckets)),
            (lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        )
    ]


def _deterministic_row_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies across rows with the same key and is stable across task retries.

    The input partition ID spreads exact duplicates, and the leading columns spread rows within a
    partition. Hashing all columns would prevent column pruning.
    """
    candidate_cols = get_columns_of_type(
        rows.drop(*keys), NumericType | StringType | DatetimeType
    )
    return F.xxhash64(
        F.spark_partition_id(), *map(column, candidate_cols[:_SALT_COLUMNS])
    )


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the key column."""
    return rows.select(column(key)).where(column(key).isNotNull()).distinct()


def filter_by_keys(large_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `large_df` to the keys in `rows`. It isn't shuffled if there are few keys."""
    return join_on(large_df, distinct_keys(rows, key), [key], "left_semi")


def flag_matches(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in `keys`, which must be unique."""
    flagged_keys = keys.select(column(key), F.lit(True).alias(flag))
    return lookup_join(rows, flagged_keys, key, "left").withColumn(
        flag, column(flag).isNotNull()
    )
