"""Tests for the cleaning operators on generic, non-hospital tables."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests.comparing import assert_rows, collect_rows
from wardledger.operators.cleaning import clean_table, prepare_cleaning
from wardledger.operators.correlation import pairwise_correlations
from wardledger.operators.dates import standardize_dates
from wardledger.operators.duplicates import remove_duplicates
from wardledger.operators.imputation import (
    LABELS_FILLED,
    NUMBERS_FILLED,
    impute_flag,
    impute_median,
    impute_mode,
)
from wardledger.operators.missing import normalize_missing
from wardledger.operators.outliers import cap_outliers


def test_null_tokens_are_configurable(table):
    df = table("a string, b float", ("None", math.nan), ("?", 1.0), ("", None))
    assert_rows(normalize_missing(df), [(None, None), ("?", 1.0), (None, None)])
    assert_rows(normalize_missing(df, ["?"]), [("None", None), (None, 1.0), ("", None)])
    assert normalize_missing(df).dtypes == df.dtypes


def test_deduplication_handles_nulls_and_special_column_names(table):
    df = table("`a.b` int, `c d` string", (1, None), (1, None), (1, "x"))
    assert_rows(remove_duplicates(df), [(1, None, 1), (1, "x", 0)])


def test_median_of_integers_is_not_truncated(table):
    df = table("`age.years` int, bare double", (52, None), (53, None), (None, math.nan))
    imputed_df, report = impute_median(df, tally="fills")
    assert_rows(imputed_df, [(52.0, None, 0), (53.0, None, 0), (52.5, None, 1)])
    assert_rows(report.drop("measure"), [("age.years", 1), ("bare", 0)])


def test_integer_columns_without_nulls_keep_full_precision(table):
    df = table("id long, x int", (2**60 + 1, 1), (2**60 + 2, None))
    for transform in (impute_median, clean_table):
        assert_rows(transform(df).rows, [(2**60 + 1, 1.0), (2**60 + 2, 1.0)])


def test_imputation_and_capping_preserve_large_integer_precision(table):
    large_ints = [2**60 + i * 2**20 + 1 for i in range(5)]
    df = table("x long", *zip([*large_ints, 0, None]))
    for result in (impute_median(df), cap_outliers(df, ["x"])):
        assert set(large_ints) < {value for (value,) in collect_rows(result.rows)}
        assert_rows(result.report.select("value"), [(1,)])


def test_impute_flag_rejects_non_string_columns(table):
    with pytest.raises(TypeError, match="day"):
        impute_flag(table("day date", (None,)), ["day"])


def test_null_dates_and_booleans_are_reported_or_imputed_with_mode(table):
    modes = (True, date(2024, 3, 5), datetime(2026, 3, 8, 2, 30))
    schema = "id int, paid boolean, day date, at timestamp_ntz"
    df = table(schema, (1, *modes), (2, *modes), (3, None, None, None))
    for strategy, measure, expected_values in (
        ("flag", "gaps_left", [None] * 3),
        ("mode", "categorical_filled", modes),
    ):
        cleaned_df, report = clean_table(df, text_strategy=strategy)
        assert cleaned_df.dtypes == df.dtypes
        assert_rows(cleaned_df, [(1, *modes), (2, *modes), (3, *expected_values)])
        assert {(measure, name, 1) for name in ("paid", "day", "at")} < set(
            collect_rows(report)
        )


def test_imputes_only_specified_columns(table):
    df = table("a string, b string", (None, None), ("Unknown", "x"))
    imputed_df, report = impute_flag(df, ["a"])
    assert_rows(imputed_df, [("Unknown", None), ("Unknown", "x")])
    assert_rows(report, [("categorical_filled", "a", 1)])


def test_mode_ties_resolve_to_smallest_value_for_any_type(table):
    df = table(
        "text string, number int, bare string",
        *[("b", 10, None), ("a", 9, None)] * 2,
        (None, None, None),
    )
    imputed_df = impute_mode(df, df.columns, tally="fills").rows
    assert_rows(imputed_df.where("fills > 0"), [("a", 9, None, 2)])


def test_capping_skips_missing_and_string_columns(table):
    df = table("x int, note string", *[(x, "n") for x in (1, 2, 3, 4, 100, None)])
    capped_df, report = cap_outliers(df, ["x", "note", "absent"])
    assert_rows(capped_df, [(x, "n") for x in (1.0, 2.0, 3.0, 4.0, 7.0, None)])
    assert_rows(report.drop("measure"), [("x", 1), ("note", 0), ("absent", 0)])
    assert_rows(
        cap_outliers(df, ["note"], tally="n").rows,
        [(*row, 0) for row in collect_rows(df)],
    )


def test_drops_only_rows_with_no_valid_date(table):
    df = table("start string, end string", ("2024-01-02", "soon"), ("never", None))
    standardized_df, report = standardize_dates(df, ["start", "end", "absent"])
    assert_rows(standardized_df, [(date(2024, 1, 2), None)])
    assert_rows(report, [("undated_rows_dropped", "*", 1)])
    assert_rows(standardize_dates(df, ["absent"]).rows, collect_rows(df))


def test_medians_are_computed_after_deduplication(table):
    df = table(
        "x double, tag string", *[(9.0, "a")] * 5, (1.0, "b"), (2.0, "b"), (None, "NA")
    )
    distinct_rows = [(9.0, "a"), (1.0, "b"), (2.0, "b")]
    assert_rows(clean_table(df).rows, [*distinct_rows, (2.0, "Unknown")])
    assert_rows(
        clean_table(df, text_strategy="mode").rows, [*distinct_rows, (2.0, "b")]
    )
    with pytest.raises(ValueError, match="Unknown strategy"):
        clean_table(df, text_strategy="guess")


def test_correlation_is_stable_for_large_means_and_null_for_constants(table):
    noise = np.random.default_rng(0).normal(size=(2, 200))
    x, y = 1e8 + noise[0], 1e8 + noise.sum(axis=0)
    rows = [(a, b, 0.1 if n % 2 else None) for n, (a, b) in enumerate(zip(x, y))]
    matrix_df = pairwise_correlations(
        table("x double, y double, c double", *rows), ["x", "y", "c"]
    )
    cells = {(a, b): (count, corr) for a, b, count, corr in matrix_df.collect()}
    assert (
        cells["x", "y"]
        == cells["y", "x"]
        == (200, pytest.approx(np.corrcoef(x, y)[0, 1]))
    )
    assert cells["x", "x"] == (200, 1.0)
    assert cells["x", "c"] == cells["c", "c"] == (100, None)


@pytest.mark.parametrize("copies", [0, 2])
def test_save_writes_rows_and_collects_metrics_in_one_job(
    spark, table, tmp_path, copies
):
    visits = [(float(fee), "2024-03-05") for fee in range(1, 6)] + [
        (None, "NA"),
        (900.0, "soon"),
    ]
    df = table("`fee.net` double, day string", *visits * copies)
    plan = prepare_cleaning(df, dates=["day"], capped=["fee.net"])
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    jobs_before = set(get_job_ids())
    output_dir = str(tmp_path / "cleaned")
    report = plan.save(lambda cleaned_df: cleaned_df.write.parquet(output_dir))
    assert len(set(get_job_ids()) - jobs_before) == 1

    expected_report = [
        ("original_rows", "*", 14),
        ("duplicates_removed", "*", 7),
        (NUMBERS_FILLED, "fee.net", 1),
        (LABELS_FILLED, "day", 1),
        ("outliers_capped", "fee.net", 1),
        ("undated_rows_dropped", "*", 2),
    ]
    assert report == [
        (*metric, count if copies else 0) for *metric, count in expected_report
    ]
    assert_rows(clean_table(df, dates=["day"], capped=["fee.net"]).report, report)
    expected_rows = [(float(fee), date(2024, 3, 5)) for fee in range(1, 6) if copies]
    assert_rows(spark.read.parquet(output_dir), expected_rows)
