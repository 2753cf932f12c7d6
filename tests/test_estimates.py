"""Check that approximate queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb
from wardledger.operators.sketches import frequent_values
from wardledger.queries import estimates
from wardledger.queries.shared_sql import NULL_HANDLING_CTES

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)


def run_reference_query(data_dir: str, statement: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {NULL_HANDLING_CTES} {statement}")
        .fetchall()
    )


def assert_rank_error_within(
    values, estimates_by_quantile: dict, max_error: float
) -> None:
    values = np.array(values)
    assert list(estimates_by_quantile.values()) == sorted(
        estimates_by_quantile.values()
    )
    for quantile, estimate in estimates_by_quantile.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + max_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - max_error) * len(values) - 1


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_data_dirs
def test_approx_iqr_fences(spark, data_dir):
    rows = estimates.approx_iqr_fences(spark, data_dir).collect()
    assert len(rows) == 3
    for name, count, q1, median, q3, lower, upper, outlier_count in rows:
        values = [
            x
            for (x,) in run_reference_query(data_dir, f"SELECT {name} FROM raw_bills")
            if x is not None
        ]
        assert count == len(values)
        assert outlier_count == sum(not lower <= value <= upper for value in values)
        if values:
            assert_rank_error_within(values, {0.25: q1, 0.5: median, 0.75: q3}, 0.001)
            assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        else:
            assert {q1, median, q3, lower, upper} == {None}


@parametrize_data_dirs
def test_approx_column_cardinality(spark, data_dir):
    rows = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 15
    for dataset, name, count, estimate in rows:
        source = {"patients": "raw_cases", "billing": "raw_bills"}[dataset]
        statement = f"SELECT count({name}), count(DISTINCT {name}) FROM {source}"
        [(exact_count, distinct_count)] = run_reference_query(data_dir, statement)
        assert (count, estimate) == (exact_count, about(distinct_count))


@parametrize_data_dirs
def test_approx_patients_by_provider(spark, data_dir):
    statement = """
        SELECT 2 - bit_count(grouping(insurance_provider, payment_status)),
            insurance_provider, payment_status, count(*), count(DISTINCT patient_id)
        FROM billing GROUP BY ROLLUP (insurance_provider, payment_status) HAVING count(*) > 0
    """
    expected = {
        row[:3]: (row[3], about(row[4]))
        for row in run_reference_query(data_dir, statement)
    }
    rows = estimates.approx_patients_by_provider(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in rows} == expected
    assert len(rows) == len(expected)


@parametrize_data_dirs
def test_approx_cost_percentiles(spark, data_dir):
    statement = """
        SELECT diagnosis, list(total_amount::DOUBLE) FROM patients JOIN billing USING (patient_id)
        WHERE total_amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_diagnosis = dict(run_reference_query(data_dir, statement))
    rows = estimates.approx_cost_percentiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_diagnosis)
    for diagnosis, count, *percentiles in rows:
        assert count == len(amounts_by_diagnosis[diagnosis])
        assert_rank_error_within(
            amounts_by_diagnosis[diagnosis],
            dict(zip([0.5, 0.9, 0.99], percentiles)),
            0.002,
        )


def assert_heavy_hitters(rows: list, counts: Counter) -> None:
    total = counts.total()
    assert {row[0] for row in rows} >= {
        key for key, n in counts.items() if n >= 0.001 * total
    }
    for key, estimate, reported_total in rows:
        assert counts[key] >= 0.0005 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total
        assert reported_total == total


@parametrize_data_dirs
def test_approx_frequent_patients(spark, data_dir):
    ids = run_reference_query(
        data_dir, "SELECT patient_id FROM raw_bills WHERE patient_id IS NOT NULL"
    )
    rows = estimates.approx_frequent_patients(spark, data_dir).collect()
    assert_heavy_hitters(rows, Counter(patient_id for (patient_id,) in ids))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 1000 < 50, row_id % 1000).otherwise(row_id)
    df = spark.range(400_000).select(value.alias("x"))
    counts = Counter(df.toArrow()["x"].to_pylist())
    assert_heavy_hitters(frequent_values(df, "x").collect(), counts)
