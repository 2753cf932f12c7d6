"""Row-level validation of a delivery against the target table's types and key constraints.

Each row is assigned the first outcome that applies:

    bad_value       a number overflows its column, or a string is too long
    null_key        the primary key is null
    repeated_key    the key is duplicated in the delivery; all rows with that key are rejected
    already_stored  the key already exists in the table, in an append-only load
    orphan          the bill references an unknown patient
    loaded          otherwise
"""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.audit import union_all
from wardledger.operators.conform import cast_to_stored_types, violations
from wardledger.operators.integrity import find_invalid_keys, orphan_rows
from wardledger.operators.joins import (
    lookup_join,
    filter_by_keys,
    materialize_for_broadcast,
)
from wardledger.operators.missing import normalize_missing
from wardledger.schemas import PATIENTS, Table
from wardledger.session import run_concurrently
from wardledger.sources.store import TableStore, Written

logger = logging.getLogger(__name__)

LOADED = "loaded"


class LoadError(RuntimeError):
    """Raised when a load is rejected or fails. The stored tables are left unchanged."""


class Screened(NamedTuple):
    """A validated delivery that has been written to the store but not yet published.

    `accepted` has the table's stored types. `rejected` has the `delivery_id`, each row's `outcome`
    and its original values in the `delivered` struct.
    """

    accepted: Written
    rejected: Written
    accepted_rows: int
    rejected_rows: int
    delivery_id: str

    def to_json(self) -> list[Any]:
        return [self.accepted.to_json(), self.rejected.to_json(), *self[2:]]

    @classmethod
    def from_json(cls, payload: list[Any]) -> "Screened":
        accepted, rejected, *other_fields = payload
        return cls(
            Written.from_json(accepted), Written.from_json(rejected), *other_fields
        )


def with_load_outcome(
    df: DataFrame,
    table: Table,
    stored: DataFrame | None = None,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Add an `outcome` column with each row's validation result.

    Keys that exist in `stored` are rejected. If `patients` is given, the foreign key is validated
    against it.
    """
    outcome = (
        F.when(violations(table).isNotNull(), "bad_value")
        .when(F.col(table.key).isNull(), "null_key")
        .otherwise(F.coalesce("problem", F.lit(LOADED)))
    )
    invalid_keys = materialize_for_broadcast(
        _find_key_violations(df, table.key, stored, patients)
    )
    joined = lookup_join(df, invalid_keys, table.key, "left")
    return joined.select(*table.columns, outcome.alias("outcome"))


def _find_key_violations(
    df: DataFrame, key: str, stored: DataFrame | None, patients: DataFrame | None
) -> DataFrame:
    """Return the keys that violate a constraint, with the first failed check in `problem`.

    All checks run on the key columns only. The full rows then need a single join, with no shuffle
    if few keys fail.
    """
    failures = {"repeated_key": find_invalid_keys(df, key)}
    if stored is not None:
        failures["already_stored"] = filter_by_keys(stored, df, key)
    if patients is not None:
        references = df.select(key, PATIENTS.key).dropna()
        failures["orphan"] = orphan_rows(references, patients, PATIENTS.key)
    ranked = [
        keys.select(key, F.lit(i).alias("rank"))
        for i, keys in enumerate(failures.values())
    ]
    first_violation = F.get(F.lit(list(failures)), F.min("rank"))
    return union_all(ranked).groupBy(key).agg(first_violation.alias("problem"))


def screen(
    store: TableStore,
    delivery: DataFrame,
    table: Table,
    delivery_id: str,
    stored: DataFrame | None = None,
    patients: DataFrame | None = None,
) -> Screened:
    """Validate a delivery and write its accepted and rejected rows separately, in a single pass.

    Missing-value markers are normalized to null first. After the write, row counts are reconciled:
    `LoadError` is raised unless the accepted and rejected counts add up to the input count.
    """
    is_accepted = F.col("outcome") == LOADED
    validated = with_load_outcome(
        normalize_missing(delivery), table, stored, patients
    ).select(
        *cast_to_stored_types(table),
        F.lit(delivery_id).alias("delivery_id"),
        "outcome",
        F.when(~is_accepted, F.struct(*table.columns)).alias("delivered"),
    )
    accepted_output, rejected_output = store.write_apart(
        table.name, validated, is_accepted
    )
    accepted = accepted_output.showing(*table.columns)
    rejected = rejected_output.showing("delivery_id", "outcome", "delivered")

    dfs = [delivery, accepted.read(store.spark), rejected.read(store.spark)]
    input_count, *written_counts = run_concurrently(
        store.spark, [df.count for df in dfs]
    )
    if sum(written_counts) != input_count:
        raise LoadError(
            f"Wrote {sum(written_counts)} of {input_count} rows for {table.name}"
        )
    logger.info(
        "Screened %s: %d rows accepted, %d rejected", table.name, *written_counts
    )
    return Screened(accepted, rejected, *written_counts, delivery_id)
