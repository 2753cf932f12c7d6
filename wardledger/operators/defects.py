"""Inject known defects into a clean table to test cleaning at scale.

Rows are sampled by hashing the seed, the defect type and the row key. Defects are therefore
independent of each other and unaffected by row order or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import column
from wardledger.functions.dates import DATE_PATTERNS

_SAMPLING_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class DefectInjector:
    """Injects defects into rows identified by `key`, adding columns that flag the affected rows."""

    key: str
    seed: int = 42

    def _draw(self, salt: str, num_buckets: int) -> Column:
        row_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), column(self.key))
        return F.pmod(row_hash, F.lit(num_buckets)).cast("int")

    def _hits(self, salt: str, fraction: float) -> Column:
        return self._draw(salt, _SAMPLING_RESOLUTION) < fraction * _SAMPLING_RESOLUTION

    def orphan(
        self, df: DataFrame, parent_df: DataFrame, foreign_key: str, fraction: float
    ) -> DataFrame:
        """Give a fraction of rows a foreign key with no parent, and flag them as `orphaned`."""
        # Appending a suffix to the max ID gives a string that sorts last, so it matches no parent.
        max_id = parent_df.agg(F.max(column(foreign_key))).scalar()
        unknown_id = F.concat_ws("-", max_id, column(self.key))
        is_sampled = self._hits("orphan", fraction)
        return df.withColumns(
            {
                foreign_key: F.when(is_sampled, unknown_id).otherwise(
                    column(foreign_key)
                ),
                "orphaned": is_sampled,
            }
        )

    def inflate(
        self, df: DataFrame, columns: Sequence[str], fraction: float, factor: int = 10
    ) -> DataFrame:
        """Multiply the columns by `factor` in a fraction of rows, and flag them as `inflated`."""
        is_sampled = self._hits("inflate", fraction)
        scaled_cols = {
            name: column(name) * F.when(is_sampled, factor).otherwise(1)
            for name in columns
        }
        return df.withColumns(scaled_cols | {"inflated": is_sampled})

    def mix_date_formats(
        self,
        df: DataFrame,
        columns: Sequence[str],
        patterns: Sequence[str] = DATE_PATTERNS,
    ) -> DataFrame:
        """Format each date as a string, choosing uniformly among `patterns`."""

        def format_date(name: str) -> Column:
            pattern_index = self._draw(f"format of {name}", len(patterns))
            return F.coalesce(
                *[
                    F.when(pattern_index == index, F.date_format(column(name), pattern))
                    for index, pattern in enumerate(patterns)
                ]
            )

        return df.withColumns({name: format_date(name) for name in columns})

    def blank(
        self, df: DataFrame, columns: Sequence[str], fraction: float
    ) -> DataFrame:
        """Null out one of the columns in a fraction of rows, recording it in `blanked_column`."""
        target_name = F.get(
            F.lit(list(columns)), self._draw("column to blank", len(columns))
        )
        flagged_df = df.withColumn(
            "blanked_column", F.when(self._hits("blank", fraction), target_name)
        )
        keep_conditions = {
            name: ~F.col("blanked_column").eqNullSafe(name) for name in columns
        }
        return flagged_df.withColumns(
            {name: F.when(keep_conditions[name], column(name)) for name in columns}
        )

    def copy(self, df: DataFrame, fraction: float) -> DataFrame:
        """Duplicate a fraction of rows, and flag the added rows with `is_copy`."""
        copy_flags = F.when(
            self._hits("copy", fraction), F.lit([False, True])
        ).otherwise(F.lit([False]))
        return df.withColumn("is_copy", F.explode(copy_flags))
