"""Exact quantiles without a global sort or collecting all values on one node.

The built-in `percentile` merges all distinct values in a single task. This module instead builds
a histogram of ordered buckets, each with a count, minimum and maximum. Cumulative counts identify
the buckets containing the target ranks; only those are refined, until each has one distinct value.
Each pass is a scan that shuffles only pre-aggregated buckets. Two or three passes are typical, and
five are enough for any set of doubles, regardless of row count or ties.

Quantile p is at the zero-based position p * (n - 1), with linear interpolation.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.missing import null_if_nan
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import IterationCheckpoint

# Initial buckets are 1/64 wide on a log scale, so 190,000 buckets cover all doubles.
_CELLS_PER_LOG_UNIT = 64
_LOG_OF_SMALLEST_DOUBLE = -746
# Sub-buckets per split. A bucket with at most this many rows is split by distinct value instead.
CELL_PARTS = 16_384


def _initial_bucket(value: Column) -> Column:
    magnitude = F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE
    return F.when(value == 0, 0.0).otherwise(
        F.signum(value) * F.rint(magnitude * _CELLS_PER_LOG_UNIT)
    )


def _sub_bucket(value: Column, cell: Column) -> Column:
    bucket_id = F.rint(
        (value - cell["low"]) / (cell["high"] - cell["low"]) * CELL_PARTS
    )
    return F.when(cell["size"] <= CELL_PARTS, value).otherwise(bucket_id)


def _bucket_aggregates(weight: Column) -> list[Column]:
    return [
        F.sum(weight).alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _interpolate(low: float, high: float, share: float) -> float:
    if low == high:
        return low
    if math.isinf(high - low):
        return low * (1 - share) + high * share
    return low + (high - low) * share


def _adjacent_ranks(position: float) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


class Bucket(NamedTuple):
    """A histogram bucket of `size` values in [`low`, `high`], preceded by `before` smaller values."""

    before: int
    size: int
    low: float
    high: float


class _Histogram:
    """Contiguous buckets for one column, sorted by value."""

    def __init__(self, buckets: pd.DataFrame, rank_offset: int = 0):
        self._cells = buckets.sort_values("low")
        self._ends = rank_offset + self._cells["size"].to_numpy().cumsum()

    def holding(self, rank: int) -> Bucket:
        index = np.searchsorted(self._ends, rank, side="right")
        size, low, high = (
            self._cells[name].iloc[index] for name in ("size", "low", "high")
        )
        return Bucket(int(self._ends[index] - size), int(size), float(low), float(high))


class SortedColumns:
    """Order statistics for numeric columns, ignoring nulls and NaN.

    Construction scans the input once, and each query rescans it for all columns together. Only
    buckets are collected to the driver, and their number is bounded regardless of table size.
    `weight` names a column of positive integer frequency weights.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], weight: str | None = None
    ):
        self._columns = list(columns)
        value_array = F.array(
            *[null_if_nan(column(name).cast("double")) for name in columns]
        )
        self._values = rows.select(
            (column(weight) if weight else F.lit(1)).alias("weight"),
            F.posexplode(value_array.cast("array<double>")).alias("index", "value"),
        )
        buckets = self._count(
            self._values, F.col("index"), _initial_bucket(F.col("value"))
        )

        self.counts: dict[str, int] = {}
        self.gaps: dict[str, int] = {}
        self._histograms: dict[str, _Histogram] = {}
        for index, name in enumerate(columns):
            column_buckets = buckets[buckets["owner"] == index]
            non_null_buckets = column_buckets[column_buckets["low"].notna()]
            self.counts[name] = int(non_null_buckets["size"].sum())
            self.gaps[name] = int(column_buckets["size"].sum()) - self.counts[name]
            self._histograms[name] = _Histogram(non_null_buckets)

    def extremes(self, name: str) -> tuple[float, float]:
        """Return a column's minimum and maximum without a scan. The column must have values."""
        histogram = self._histograms[name]
        return histogram.holding(0).low, histogram.holding(self.counts[name] - 1).high

    def quantiles(
        self, probabilities: Sequence[float], gaps_as_median: bool = False
    ) -> dict[str, list[float | None]]:
        """Return each column's quantiles, or all None for a column with no values.

        With `gaps_as_median`, compute them as if missing values were imputed with the median.
        This only shifts positions, so it requires no extra scan.
        """
        locations = {
            (name, p): self._locate(name, p, self.gaps[name] if gaps_as_median else 0)
            for name in self._columns
            for p in probabilities
            if self.counts[name]
        }
        values = self._values_at(
            (name, position)
            for (name, _), (bounds, _) in locations.items()
            for position in bounds
        )
        results = {
            (name, p): _interpolate(values[name, lower], values[name, upper], fraction)
            for (name, p), ((lower, upper), fraction) in locations.items()
        }
        return {
            name: [results.get((name, p)) for p in probabilities]
            for name in self._columns
        }

    def _locate(
        self, name: str, probability: float, imputed_count: int
    ) -> tuple[list[float], float]:
        """Return a quantile's bounding positions in the non-null values and interpolation fraction."""
        count = self.counts[name]
        median_pos = (count - 1) / 2
        position = probability * (count + imputed_count - 1)
        bounds = [
            rank if rank <= median_pos else max(median_pos, rank - imputed_count)
            for rank in _adjacent_ranks(position)
        ]
        return bounds, position % 1

    def ties_at(
        self, ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], Bucket]:
        """Return the bucket of tied values at each (column name, zero-based rank) pair."""
        buckets = {
            (name, rank): self._histograms[name].holding(rank) for name, rank in ranks
        }
        while unresolved := {
            (name, bucket)
            for (name, _), bucket in buckets.items()
            if bucket.low < bucket.high
        }:
            refined = self._split(sorted(unresolved))
            buckets = {
                (name, rank): (
                    refined[name, bucket].holding(rank)
                    if (name, bucket) in refined
                    else bucket
                )
                for (name, rank), bucket in buckets.items()
            }
        return buckets

    def _values_at(
        self, positions: Iterable[tuple[str, float]]
    ) -> dict[tuple[str, float], float]:
        targets = set(positions)
        buckets = self.ties_at(
            (name, rank) for name, pos in targets for rank in _adjacent_ranks(pos)
        )
        return {
            (name, position): _interpolate(
                *[buckets[name, rank].low for rank in _adjacent_ranks(position)],
                position % 1,
            )
            for name, position in targets
        }

    def _split(
        self, buckets: Sequence[tuple[str, Bucket]]
    ) -> dict[tuple[str, Bucket], _Histogram]:
        value = F.col("value")
        bucket_exprs = [
            F.when(
                (F.col("index") == self._columns.index(name))
                & value.between(bucket.low, bucket.high),
                F.struct(
                    F.lit(parent_id).alias("owner"),
                    F.lit(bucket.size).cast("long").alias("size"),
                    F.lit(bucket.low).alias("low"),
                    F.lit(bucket.high).alias("high"),
                ),
            )
            for parent_id, (name, bucket) in enumerate(buckets)
        ]
        matched_df = self._values.withColumn("cell", F.coalesce(*bucket_exprs)).where(
            "cell IS NOT NULL"
        )
        sub_buckets = self._count(
            matched_df, F.col("cell.owner"), _sub_bucket(value, F.col("cell"))
        )
        return {
            (name, bucket): _Histogram(
                sub_buckets[sub_buckets["owner"] == parent_id], bucket.before
            )
            for parent_id, (name, bucket) in enumerate(buckets)
        }

    @staticmethod
    def _count(values_df: DataFrame, parent_id: Column, cell: Column) -> pd.DataFrame:
        grouped = values_df.groupBy(parent_id.alias("owner"), cell.alias("part"))
        return grouped.agg(*_bucket_aggregates(F.col("weight"))).toArrow().to_pandas()


def group_quantiles(
    rows: DataFrame, group: str, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return exact quantiles with one row per group and one column per named probability.

    Null keys form their own group, and groups with no values are omitted. Buckets are never
    collected to the driver, so the number and size of groups are unrestricted.
    """
    values_df = rows.select(
        column(group).alias("group"), null_if_nan(value.cast("double")).alias("value")
    ).where(F.col("value").isNotNull())
    positions = {name: p * (F.col("total") - 1) for name, p in probabilities.items()}
    has_target_rank = reduce(
        or_,
        [
            _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos))
            for pos in positions.values()
        ],
    )
    needs_split = F.col("low") < F.col("high")

    checkpoint = IterationCheckpoint()
    buckets_df = checkpoint.save(
        _initial_group_buckets(values_df).where(has_target_rank)
    )
    while not buckets_df.where(needs_split).isEmpty():
        sub_buckets_df = _split_group_buckets(
            values_df, buckets_df.where(needs_split)
        ).where(has_target_rank)
        buckets_df = checkpoint.save(
            buckets_df.where(~needs_split).unionByName(sub_buckets_df)
        )

    def quantile_expr(position: Column) -> Column:
        low = F.max(F.when(_contains_rank(F.floor(position)), F.col("low")))
        high = F.max(F.when(_contains_rank(F.ceil(position)), F.col("low")))
        fraction = position % 1
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return (
        buckets_df.groupBy("group", "total")
        .agg(
            *[
                quantile_expr(position).alias(name)
                for name, position in positions.items()
            ]
        )
        .select(F.col("group").alias(group), *positions)
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("before")) & (rank < F.col("before") + F.col("size"))


def _rows_before(*partition_cols: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("low")
    ) - F.col("size")


def _initial_group_buckets(values_df: DataFrame) -> DataFrame:
    buckets_df = values_df.groupBy("group", _initial_bucket(F.col("value"))).agg(
        *_bucket_aggregates(F.lit(1))
    )
    total = F.sum("size").over(Window.partitionBy("group"))
    return buckets_df.select(
        "group",
        total.alias("total"),
        _rows_before("group").alias("before"),
        "size",
        "low",
        "high",
    )


def _split_group_buckets(values_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    # The collected lists stay small: each group has at most two buckets per probability.
    bucket_struct = F.struct("total", "before", "size", "low", "high")
    group_buckets_df = buckets_df.groupBy("group").agg(
        F.collect_list(bucket_struct).alias("cells")
    )
    value, bucket = F.col("value"), F.col("cell")
    sub_buckets_df = (
        lookup_join(values_df, group_buckets_df, "group", match_nulls=True)
        .withColumn("cell", F.explode("cells"))
        .where(value.between(bucket["low"], bucket["high"]))
        .groupBy("group", "cell.total", "cell.before", _sub_bucket(value, bucket))
        .agg(*_bucket_aggregates(F.lit(1)))
    )
    rank_offset = F.col("before") + _rows_before("group", "before")
    return sub_buckets_df.select(
        "group", "total", rank_offset.alias("before"), "size", "low", "high"
    )
