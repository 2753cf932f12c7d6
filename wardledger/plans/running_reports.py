"""Materialized reports that are updated incrementally from change messages.

When a message changes a row, the old state's contribution is subtracted from the report and the
new state's is added.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from wardledger.functions.dates import admission_month
from wardledger.functions.money import sum_or_zero
from wardledger.operators.audit import union_all
from wardledger.operators.changes import replace_rows, get_state_transitions
from wardledger.operators.joins import filter_by_keys
from wardledger.schemas import MESSAGE_ORDER_COLUMNS, MONEY_SUM_TYPE, PATIENTS, Table
from wardledger.sources.scratch import temporary
from wardledger.sources.store import TableStore


@dataclass(frozen=True)
class IncrementalReport:
    """An incrementally maintained report of per-group sums over a table's current rows.

    `shares` maps each row to its contribution, reading only the `tracked` columns. It must return
    the grouping key, then a count of 1, then any further integer or monetary measures. `finish`
    may add columns derived from the sums. If the table exists in the store, its rows are the
    initial state, and must from then on change only through the report's messages.
    """

    name: str
    table: Table
    tracked: tuple[str, ...]
    shares: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(self, store: TableStore) -> None:
        """Initialize the report from the stored rows if it does not exist yet."""
        if self.name not in store:
            store.publish(
                {self.name: self._summed([self.shares(self._starting_rows(store))])}
            )

    def update(self, store: TableStore, messages: DataFrame) -> None:
        """Apply a batch of change messages to the report, ignoring duplicate and stale ones."""
        key = self.table.key
        state_table = f"{self.name}_states"
        messages = messages.select(key, *MESSAGE_ORDER_COLUMNS, *self.tracked)
        state = store.read_or_empty(state_table, messages.schema)
        with temporary(
            store.spark, get_state_transitions(state, messages, key)
        ) as changes:
            updated_state = replace_rows(state, changes.select(key, "new.*"), key)
            store.publish(
                {self.name: self.after(store, changes), state_table: updated_state}
            )

    def after(self, store: TableStore, changes: DataFrame) -> DataFrame:
        """Return the report after applying each key's transition from `old` to `new`.

        `old` is null for a key's first message. Only those keys are looked up in the base table.
        """
        is_first = F.col("old").isNull()
        base_rows = self._starting_rows(store)
        replaced = filter_by_keys(base_rows, changes.where(is_first), self.table.key)
        removed = self.shares(replaced).union(
            self.shares(changes.where(~is_first).select("old.*"))
        )
        added = self.shares(changes.select("new.*"))
        group_column, *measures = added.columns
        negated = removed.select(
            group_column, *[(-F.col(name)).alias(name) for name in measures]
        )
        previous = (
            store.read(self.name) if self.name in store else self.shares(base_rows)
        )
        return self._summed([previous.select(*added.columns), added, negated])

    def _starting_rows(self, store: TableStore) -> DataFrame:
        return store.read_before_upserts(self.table.name, self.table.schema)

    def _summed(self, dfs: list[DataFrame]) -> DataFrame:
        contributions = union_all(dfs)
        group_column, count_column, *_ = contributions.columns
        sums = [
            sum_or_zero(field.name)
            .cast(
                MONEY_SUM_TYPE
                if isinstance(field.dataType, DecimalType)
                else LongType()
            )
            .alias(field.name)
            for field in contributions.schema.fields[1:]
        ]
        return self.finish(
            contributions.groupBy(group_column)
            .agg(*sums)
            .where(F.col(count_column) > 0)
        )


def _admission_contributions(patients: DataFrame) -> DataFrame:
    return patients.select(admission_month(), F.lit(1).alias("admissions_count"))


MONTHLY_ADMISSIONS = IncrementalReport(
    "monthly_admissions", PATIENTS, ("admission_date",), _admission_contributions
)
