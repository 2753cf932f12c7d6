"""Standard data cleaning pipeline, applicable to any table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wardledger.functions.columns import column, get_columns_of_type
from wardledger.functions.dates import parse_date
from wardledger.functions.missing import NULL_TOKENS, UNKNOWN
from wardledger.functions.statistics import Fences
from wardledger.operators.audit import WHOLE_ROW, Audited, build_audit_report
from wardledger.operators.dates import UNDATED_DROPPED, is_undated
from wardledger.operators.duplicates import COPIES_REMOVED, remove_duplicates
from wardledger.operators.imputation import (
    LABELS_FILLED,
    NUMBERS_FILLED,
    column_modes,
    fill_labels,
    fill_numbers,
)
from wardledger.operators.missing import normalize_missing
from wardledger.operators.outliers import (
    OUTLIERS_CAPPED,
    Quartiles,
    clamp_columns,
    is_outlier,
    compute_quartiles,
)
from wardledger.operators.quantiles import SortedColumns
from wardledger.sources.scratch import materialize

ORIGINAL_ROWS = "original_rows"
DUPLICATES_REMOVED = "duplicates_removed"
MISSING_REMAINING = "gaps_left"

TEXT_STRATEGIES = ("flag", "mode")


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned rows with audit flag columns, and the `counts` expressions that aggregate them."""

    marked: DataFrame
    counts: Mapping[tuple[str, str], Column]
    is_dropped: Column
    columns: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self._finished(self.marked)

    def save(self, write: Callable[[DataFrame], None]) -> list[tuple[str, str, int]]:
        """Write the cleaned rows and return the audit metrics observed in the same pass."""
        observation = Observation()
        count_exprs = [
            expr.alias(str(i)) for i, expr in enumerate(self.counts.values())
        ]
        write(self._finished(self.marked.observe(observation, *count_exprs)))
        metrics = observation.get
        return [
            (*metric_key, metrics[str(i)] or 0)
            for i, metric_key in enumerate(self.counts)
        ]

    def _finished(self, flagged_df: DataFrame) -> DataFrame:
        return flagged_df.where(~self.is_dropped).select(*map(column, self.columns))


def normalize_and_deduplicate(
    raw: DataFrame, keep: Sequence[str | Column], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Normalize missing values to null, deduplicate, and select `keep` plus `copies_removed`.

    The result is materialized because every later step reads it. This is the only full-row
    shuffle that cleaning needs.
    """
    deduped_df = remove_duplicates(normalize_missing(raw, tokens))
    selected_cols = [column(col) if isinstance(col, str) else col for col in keep]
    return materialize(deduped_df.select(*selected_cols, COPIES_REMOVED))


def get_medians(quartiles: Mapping[str, Quartiles]) -> dict[str, float | None]:
    return {name: stats.median for name, stats in quartiles.items()}


def get_fences(quartiles: Mapping[str, Quartiles]) -> dict[str, Fences]:
    return {name: stats.fences for name, stats in quartiles.items()}


def clean_table(
    raw: DataFrame,
    dates: Sequence[str] = (),
    capped: Sequence[str] = (),
    text_strategy: str = "flag",
    tokens: Sequence[str] = NULL_TOKENS,
) -> Audited:
    """Deduplicate, impute nulls, cap outliers in `capped`, parse dates and drop undated rows.

    Order matters: medians are computed after deduplication, and outlier fences after imputation.
    Missing strings become 'Unknown'. Boolean, date and timestamp columns can't hold that value, so
    their nulls are kept and reported. The 'mode' strategy instead fills all of these with the
    column's most frequent value.
    """
    result = prepare_cleaning(raw, dates, capped, text_strategy, tokens)
    return Audited(result.rows, build_audit_report(result.marked, result.counts))


def prepare_cleaning(
    raw: DataFrame,
    dates: Sequence[str] = (),
    capped: Sequence[str] = (),
    text_strategy: str = "flag",
    tokens: Sequence[str] = NULL_TOKENS,
) -> CleaningResult:
    """Build the `clean_table` pipeline for jobs that collect audit metrics while writing."""
    if text_strategy not in TEXT_STRATEGIES:
        raise ValueError(
            f"Unknown strategy {text_strategy!r}; choose from {list(TEXT_STRATEGIES)}"
        )
    numeric_cols = get_columns_of_type(raw, NumericType)
    string_cols = get_columns_of_type(raw, StringType)
    other_cols = get_columns_of_type(
        raw, BooleanType | DateType | TimestampType | TimestampNTZType
    )
    use_mode = text_strategy == "mode"
    label_cols, unfilled_cols = (
        (string_cols + other_cols, []) if use_mode else (string_cols, other_cols)
    )

    # Parse dates during materialization so they are only parsed once.
    parsed_cols = {
        name: f"_date{i}" for i, name in enumerate(dates) if name in string_cols
    }
    date_exprs = [
        parse_date(column(name)).alias(alias) for name, alias in parsed_cols.items()
    ]
    deduped_df = normalize_and_deduplicate(raw, [*raw.columns, *date_exprs], tokens)
    sorted_columns = SortedColumns(deduped_df, numeric_cols)
    quartiles = compute_quartiles(sorted_columns, gaps_as_median=True)
    medians = {
        name: quartiles[name].median
        for name in numeric_cols
        if sorted_columns.gaps[name]
    }
    fences = {name: quartiles[name].fences for name in capped if name in numeric_cols}

    counts = {
        (ORIGINAL_ROWS, WHOLE_ROW): F.sum(F.col(COPIES_REMOVED) + 1),
        (DUPLICATES_REMOVED, WHOLE_ROW): F.sum(COPIES_REMOVED),
    }

    def add_audit_flags(
        df: DataFrame, conditions: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        """Add flag columns and register their counts before a repair overwrites the values."""
        flag_cols = {key: f"_mark{i}" for i, key in enumerate(conditions, len(counts))}
        counts.update({key: F.count_if(name) for key, name in flag_cols.items()})
        return df.select(
            "*", *(conditions[key].alias(name) for key, name in flag_cols.items())
        )

    metric_cols = {
        NUMBERS_FILLED: numeric_cols,
        LABELS_FILLED: label_cols,
        MISSING_REMAINING: unfilled_cols,
    }
    null_checks = {
        (metric, name): column(name).isNull()
        for metric, names in metric_cols.items()
        for name in names
    }
    fill_values = (
        column_modes(deduped_df, label_cols)
        if use_mode
        else dict.fromkeys(label_cols, UNKNOWN)
    )
    label_fills = {
        name: value for name, value in fill_values.items() if name not in parsed_cols
    }
    imputed_df = fill_labels(
        fill_numbers(add_audit_flags(deduped_df, null_checks), medians).rows,
        label_fills,
    ).rows
    outlier_checks = {
        (OUTLIERS_CAPPED, name): is_outlier(name, bounds)
        for name, bounds in fences.items()
    }
    capped_df = clamp_columns(add_audit_flags(imputed_df, outlier_checks), fences).rows

    def build_date_column(name: str) -> Column:
        fill_value = (
            parse_date(F.lit(fill_values[name]).cast("string")) if use_mode else None
        )
        return F.when(column(name).isNull(), fill_value).otherwise(
            F.col(parsed_cols[name])
        )

    parsed_df = capped_df.withColumns(
        {name: build_date_column(name) for name in parsed_cols}
    )
    all_dates_null = is_undated(raw, dates)
    counts[UNDATED_DROPPED, WHOLE_ROW] = F.count_if(all_dates_null)
    return CleaningResult(parsed_df, counts, all_dates_null, raw.columns)
