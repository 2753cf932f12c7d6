import math
from collections import Counter

import pytest

from tests.comparing import assert_rows, collect_rows
from wardledger.operators.defects import DefectInjector
from wardledger.queries.defects import inject_billing_defects, inject_patient_defects
from wardledger.schemas import AMOUNT_COLUMNS, BILLING, DATE_COLUMNS, PATIENTS
from wardledger.sources.tables import read_table

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)

DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d-%b-%y"]


def assert_rate_close(count: int, expected_rate: float, total: int) -> None:
    assert (
        abs(count - expected_rate * total) <= 5 * math.sqrt(expected_rate * total) + 1
    )


def pair_with_originals(dirty_df, source_df, key: str) -> list[tuple]:
    """Check injected duplicates and the null rate, and pair each non-duplicate row with its source row."""
    originals = {row[key]: row for row in source_df.collect()}
    rows = dirty_df.collect()
    unique_rows = {row[key]: row for row in rows if not row.is_copy}
    duplicates = [row for row in rows if row.is_copy]
    assert unique_rows.keys() == originals.keys() and len(rows) == len(
        unique_rows
    ) + len(duplicates)
    assert all(
        duplicate[:-1] == unique_rows[duplicate[key]][:-1] for duplicate in duplicates
    )
    assert_rate_close(len(duplicates), 0.03, len(unique_rows))
    assert_rate_close(
        sum(row.blanked_column is not None for row in unique_rows.values()),
        0.04,
        len(unique_rows),
    )
    return [(row, originals[row_id]) for row_id, row in unique_rows.items()]


@parametrize_data_dirs
def test_injected_billing_defects_match_flags(spark, data_dir):
    patient_ids = {
        row.patient_id for row in read_table(spark, data_dir, "patients").collect()
    }
    source_df = read_table(spark, data_dir, "billing")
    pairs = pair_with_originals(
        inject_billing_defects(spark, data_dir), source_df, "bill_id"
    )
    for row, original in pairs:
        for name in BILLING.columns:
            if name == row.blanked_column:
                assert row[name] is None
            elif name == "patient_id" and row.orphaned:
                assert row[name] is not None and row[name] not in patient_ids
            elif name in AMOUNT_COLUMNS and original[name] is not None:
                assert row[name] == float(original[name] * (10 if row.inflated else 1))
            else:
                assert row[name] == original[name]
    assert_rate_close(sum(row.orphaned for row, _ in pairs), 0.04, len(pairs))
    assert_rate_close(sum(row.inflated for row, _ in pairs), 0.03, len(pairs))
    assert_rate_close(
        sum(row.orphaned and row.inflated for row, _ in pairs), 0.04 * 0.03, len(pairs)
    )


@parametrize_data_dirs
def test_injected_patient_defects_match_flags(spark, data_dir):
    source_df = read_table(spark, data_dir, "patients")
    pairs = pair_with_originals(
        inject_patient_defects(spark, data_dir), source_df, "patient_id"
    )
    format_counts = Counter()
    for row, original in pairs:
        for name in PATIENTS.columns:
            if name == row.blanked_column:
                assert row[name] is None
            elif name in DATE_COLUMNS and original[name] is not None:
                formatted_dates = [original[name].strftime(fmt) for fmt in DATE_FORMATS]
                format_counts[formatted_dates.index(row[name])] += 1
            else:
                assert row[name] == original[name]
    for index in range(len(DATE_FORMATS)):
        assert_rate_close(format_counts[index], 1 / 3, format_counts.total())


def test_defect_injection_depends_on_seed_not_row_order(spark):
    df = spark.range(500)
    baseline_rows = collect_rows(DefectInjector("id").copy(df, 0.2))
    assert_rows(DefectInjector("id").copy(df.repartition(7), 0.2), baseline_rows)
    assert collect_rows(DefectInjector("id", seed=7).copy(df, 0.2)) != baseline_rows
