"""Correlation matrix over pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.statistics import pearson_from_moments
from wardledger.sources.tables import create_local_dataframe


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `pair_count` and Pearson's `corr` for each ordered pair (`col_a`, `col_b`).

    The coefficient is null if either column is constant. Rows are first aggregated by null
    pattern so that all pairs share each column's moments. Computing separate moments per pair
    would make the aggregate too wide for Spark's code generation.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    double_cols = {name: column(name).cast("double") for name in columns}
    moments = [_moments(double_cols[a], double_cols[b]) for a, b in pairs]
    partial_moments = (
        df.groupBy(*[col.isNull() for col in double_cols.values()])
        .agg(F.count("*").alias("rows"), F.array(*moments).alias("pairs"))
        .select("rows", F.posexplode("pairs").alias("pair", "moments"))
        .select("pair", "rows", "moments.*")
        .where(F.col("xy").isNotNull())
    )
    ordered_pairs = sorted(
        {(i, *names) for i, pair in enumerate(pairs) for names in (pair, pair[::-1])}
    )
    pairs_df = create_local_dataframe(
        df.sparkSession, ordered_pairs, "pair int, col_a string, col_b string"
    )
    return (
        pairs_df.join(_merge_moments(partial_moments), "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def _moments(x: Column, y: Column) -> Column:
    def summarize(value: Column) -> Column:
        return F.struct(
            F.avg(value).alias("mean"),
            F.covar_pop(value, value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    return F.struct(
        summarize(x).alias("x"), summarize(y).alias("y"), F.covar_pop(x, y).alias("xy")
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by combining within-group and between-group co-moments."""
    row_count = F.col("rows")
    pair_window = Window.partitionBy("pair")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )

    def sum_comoments(covariance_col: str, dx_col: str, dy_col: str) -> Column:
        return F.sum(
            row_count * (F.col(covariance_col) + F.col(dx_col) * F.col(dy_col))
        )

    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    corr = pearson_from_moments(
        sum_comoments("xy", "dx", "dy"),
        sum_comoments("x.variance", "dx", "dx"),
        sum_comoments("y.variance", "dy", "dy"),
    )
    return (
        partial_moments.withColumns(
            {
                "dx": subtract_pooled_mean(F.col("x.mean")),
                "dy": subtract_pooled_mean(F.col("y.mean")),
            }
        )
        .groupBy("pair")
        .agg(
            F.sum(row_count).alias("pair_count"), F.when(both_vary, corr).alias("corr")
        )
    )
