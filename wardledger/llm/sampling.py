"""Bounded, deterministic sampling for model fitting, independent of partitioning."""

from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Class counts are collected to the driver, so the number of classes must be bounded.
MAX_CLASSES = 1000
_RESOLUTION = 1 << 52


@dataclass(frozen=True)
class StratifiedSample:
    """Sampled rows, and the share of each class's distinct values that they stand for."""

    rows: DataFrame
    shares: dict


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_RESOLUTION)) / _RESOLUTION


def sample_excerpt(text: str, max_chars: int) -> Column:
    """Extract up to `max_chars` characters of a text, at an offset derived from its hash."""
    offset_count = F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    return F.substring(text, F.pmod(F.hash(text), offset_count) + 1, max_chars).alias(
        text
    )


def sample_stratified(
    rows: DataFrame, label: str, value: str, per_class: int
) -> StratifiedSample:
    """About `per_class` distinct values of each label, or all if it has fewer. No nulls."""
    non_null = rows.select(label, value).dropna()
    counts = (
        non_null.groupBy(label)
        .agg(F.approx_count_distinct(value))
        .take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"Column {label} has more than {MAX_CLASSES} distinct values")
    fractions = {name: min(1.0, per_class / count) for name, count in counts}
    if not fractions:
        return StratifiedSample(non_null, fractions)
    fraction = F.create_map(*map(F.lit, chain.from_iterable(fractions.items())))[
        F.col(label)
    ]
    return StratifiedSample(
        non_null.where(hash_to_uniform(value) < fraction).distinct(), fractions
    )


def collect_sample(rows: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows to the driver, selected and ordered by row hash."""
    return rows.orderBy(F.xxhash64(*rows.columns)).limit(limit).toArrow()
