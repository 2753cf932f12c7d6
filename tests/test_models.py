"""Compare model fits with reference solutions, and predictions with baselines on held-out rows."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, connect_duckdb, collect_rows
from wardledger.models import predictions
from wardledger.models.forecast import forecast_admissions
from wardledger.models.regression import cost_regression
from wardledger.models.robust_line import robust_cost_line
from wardledger.models.segments import FEATURES, patient_segments
from wardledger.queries import models
from wardledger.queries.models import CUTOFF
from wardledger.queries.shared_sql import AMOUNTS_AS_DOUBLE_SQL
from wardledger.queries.support import read_stored_tables
from wardledger.schemas import BILLING, PATIENTS

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)

ADMISSIONS_SQL = f"""
    SELECT *, (discharge_date - admission_date)::DOUBLE AS stay,
        coalesce(admission_date < '{CUTOFF}', false) AS earlier,
        coalesce(admission_date >= '{CUTOFF}', false) AS later
    FROM patients
"""
BILLS_SQL = f"SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}) FROM ({ADMISSIONS_SQL}) JOIN billing USING (patient_id)"


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).execute(sql).df()


@pytest.fixture
def hospital(table):
    """Return a factory for both tables, with one patient and bill per (age, stay, amount)."""

    def build(*cases: tuple, admission_date: date = date(2025, 1, 1)):
        patients = [
            (
                f"P{i}",
                None,
                age,
                None,
                None,
                admission_date,
                admission_date + timedelta(stay),
                None,
            )
            for i, (age, stay, _) in enumerate(cases)
        ]
        bills = [
            (f"B{i}", f"P{i}", *[Decimal(amount)] * 3, "Paid", None)
            for i, (_, _, amount) in enumerate(cases)
        ]
        return table(PATIENTS.schema, *patients), table(BILLING.schema, *bills)

    return build


@parametrize_data_dirs
def test_regression_matches_least_squares(spark, data_dir):
    bills = query_to_pandas(data_dir, BILLS_SQL)
    fits = models.fit_cost_regression(spark, data_dir).collect()
    assert len(fits) == 3
    for target, count, *coefficients, r_squared in fits:
        y, *features = bills[[target, "age", "stay"]].dropna().to_numpy(float).T
        expected, (residual,), *_ = np.linalg.lstsq(
            np.column_stack([np.ones(count), *features]), y
        )
        assert coefficients == pytest.approx(expected, rel=1e-9)
        assert r_squared == pytest.approx(1 - residual / (y.var() * count), rel=1e-9)


def test_regression_returns_nulls_for_degenerate_input(hospital):
    collinear = hospital((10, 1, 5), (20, 2, 6), (30, 3, 9))
    assert set(collect_rows(cost_regression(*collinear).drop("target"))) == {
        (3, *[None] * 4)
    }
    constant = hospital((10, 1, 5), (20, 7, 5), (30, 3, 5))
    assert set(collect_rows(cost_regression(*constant).drop("target"))) == {
        (3, 5.0, 0.0, 0.0, None)
    }
    assert set(collect_rows(cost_regression(*hospital()).drop("target"))) == {
        (0, *[None] * 4)
    }


def assert_minimizes_absolute_error(
    fit_df, stays: np.ndarray, totals: np.ndarray
) -> None:
    """Assert near-minimal MAE by trying all pairwise slopes; an optimal line crosses two points."""
    count, intercept, slope, mae = fit_df.first()
    assert count == len(totals)
    assert mae == pytest.approx(
        np.abs(totals - intercept - slope * stays).mean(), abs=1e-6
    )
    left, right = np.nonzero(stays[:, None] < stays)
    slopes = np.unique((totals[left] - totals[right]) / (stays[left] - stays[right]))
    offsets = totals - slopes[:, None] * stays
    min_mae = (
        np.abs(offsets - np.median(offsets, axis=1, keepdims=True)).mean(axis=1).min()
    )
    assert mae <= min_mae * 1.001 + 0.01


def test_robust_regression_minimizes_absolute_error(spark, awkward_dir):
    points = (
        query_to_pandas(awkward_dir, BILLS_SQL)[["stay", "total_amount"]]
        .dropna()
        .to_numpy()
        .T
    )
    assert_minimizes_absolute_error(
        models.fit_robust_cost_regression(spark, awkward_dir), *points
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1, 100), (2, 100)],
        [(0, -99_999_999), (1, 99_999_999)],
        [(day, 500 + 120 * day) for day in range(30)] + [(5, 90_000_000)] * 9,
        [
            (0, 7),
            (0, 9),
            (20_000, 5),
            (20_001, 90_000),
            (20_002, 180_000),
            (-20_000, 3),
        ],
    ],
)
def test_robust_regression_handles_extreme_values(hospital, points):
    fit_df = robust_cost_line(*hospital(*[(50, stay, total) for stay, total in points]))
    assert_minimizes_absolute_error(fit_df, *np.array(points, float).T)


def test_robust_regression_requires_two_distinct_stay_lengths(hospital):
    assert_rows(
        robust_cost_line(*hospital((1, 3, 5), (2, 3, 9))), [(2, None, None, None)]
    )
    assert_rows(robust_cost_line(*hospital()), [(0, None, None, None)])


def predict_group_baseline(
    pdf: pd.DataFrame, group_col: str, target: str, statistic: str
) -> pd.Series:
    """Predict each row's group statistic from training rows, falling back to the overall one."""
    train_pdf = pdf[pdf.earlier]
    group_stats = train_pdf.groupby(group_col)[target].agg(statistic)
    return pdf[group_col].map(group_stats).fillna(train_pdf[target].agg(statistic))


def join_test_predictions(
    pdf: pd.DataFrame, result_df, join_key: str, prediction_col: str
) -> pd.DataFrame:
    """Join predictions to the test rows, asserting exactly one finite prediction per row."""
    predicted_pdf = result_df.select(join_key, prediction_col).toPandas()
    test_pdf = pdf[pdf.later].merge(
        predicted_pdf, on=join_key, how="outer", validate="one_to_one"
    )
    assert (
        len(test_pdf) == pdf.later.sum() and np.isfinite(test_pdf[prediction_col]).all()
    )
    return test_pdf


def test_stay_model_beats_ward_baseline(spark, medium_dir):
    admissions = query_to_pandas(medium_dir, ADMISSIONS_SQL)
    admissions["stay"] = admissions.stay.where(admissions.stay >= 0)
    admissions["rule"] = predict_group_baseline(admissions, "ward", "stay", "median")
    result_df = models.predict_stay_length(spark, medium_dir)
    test_pdf = join_test_predictions(
        admissions, result_df, "patient_id", "predicted_stay"
    )
    errors = (
        test_pdf[["predicted_stay", "rule"]].sub(test_pdf.stay, axis=0).abs().mean()
    )
    assert errors.predicted_stay < 0.9 * errors.rule


def test_cost_model_beats_diagnosis_baseline(spark, medium_dir):
    bills = query_to_pandas(medium_dir, BILLS_SQL)
    bills["rule"] = predict_group_baseline(bills, "diagnosis", "total_amount", "median")
    test_pdf = join_test_predictions(
        bills, models.predict_bill_cost(spark, medium_dir), "bill_id", "expected_amount"
    )
    errors = (
        test_pdf[["expected_amount", "rule"]]
        .sub(test_pdf.total_amount, axis=0)
        .abs()
        .mean()
    )
    assert errors.expected_amount < 0.9 * errors.rule


def test_pending_risk_model_beats_provider_baseline(spark, medium_dir):
    bills = query_to_pandas(medium_dir, BILLS_SQL)
    has_label = bills.payment_status.notna() & (bills.payment_status != "Unknown")
    bills["pending"] = (
        (bills.payment_status == "Pending").astype(float).where(has_label)
    )
    bills["rule"] = predict_group_baseline(
        bills, "insurance_provider", "pending", "mean"
    )
    test_pdf = join_test_predictions(
        bills, models.predict_pending_risk(spark, medium_dir), "bill_id", "risk"
    )
    errors = (test_pdf[["risk", "rule"]].sub(test_pdf.pending, axis=0) ** 2).mean()
    assert test_pdf.risk.between(0, 1).all() and errors.risk < 0.99 * errors.rule


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    admissions = query_to_pandas(medium_dir, ADMISSIONS_SQL).dropna(
        subset="admission_date"
    )
    ward_months = list(
        zip(
            admissions.ward,
            admissions.admission_date.dt.year,
            admissions.admission_date.dt.month,
        )
    )
    rows = models.forecast_ward_admissions(spark, medium_dir).collect()
    wards = set(admissions.ward[admissions.earlier])
    assert sorted(map(repr, (row[:2] for row in rows))) == sorted(
        repr((ward, date(2025, month, 1))) for ward in wards for month in range(7, 13)
    )
    forecast_error = baseline_error = 0
    for ward, month, actual, forecast in rows:
        assert actual == ward_months.count((ward, 2025, month.month)) and forecast >= 0
        forecast_error += abs(actual - forecast)
        baseline_error += abs(actual - ward_months.count((ward, 2024, month.month)))
    assert forecast_error < 0.9 * baseline_error


def test_post_cutoff_outcomes_do_not_leak_into_models(spark, awkward_dir):
    patients, billing = read_stored_tables(spark, awkward_dir)
    is_test = F.col("admission_date") >= CUTOFF
    test_ids = [row.patient_id for row in patients.where(is_test).collect()]

    def overwrite_test_values(df, column: str, value):
        new_value = F.when(F.col("patient_id").isin(test_ids), value).otherwise(
            F.col(column)
        )
        return df.withColumn(column, new_value.cast(df.schema[column].dataType))

    def predict_stays(df):
        return predictions.predict_stays(df, CUTOFF).drop("actual_stay")

    def predict_admissions(df):
        return forecast_admissions(df, CUTOFF).drop("actual_count")

    def predict_costs(df):
        return predictions.predict_bill_costs(patients, df, CUTOFF).drop("total_amount")

    def predict_risks(df):
        return predictions.predict_pending_risk(patients, df, CUTOFF).drop("is_pending")

    for predict, df, column, value in (
        (predict_stays, patients, "discharge_date", date(2030, 1, 1)),
        (predict_admissions, patients, "admission_date", date(2025, 8, 1)),
        (predict_costs, billing, "total_amount", 99_999),
        (predict_risks, billing, "payment_status", "Pending"),
    ):
        expected = collect_rows(predict(df))
        assert expected and all(np.isfinite(row[-1]) for row in expected)
        assert_rows(predict(overwrite_test_values(df, column, value)), expected)


def test_models_handle_empty_or_constant_training_data(hospital):
    patients, billing = hospital((50, 3, 100), (60, 3, 100))

    def get_first_predictions(df, cutoff: str) -> list:
        results = [
            predictions.predict_stays(df, cutoff),
            predictions.predict_bill_costs(df, billing, cutoff),
            predictions.predict_pending_risk(df, billing, cutoff),
        ]
        return [result.first()[-1] for result in results]

    assert get_first_predictions(patients, "2020-01-01") == [None, None, None]
    assert forecast_admissions(patients, "2020-01-01").isEmpty()
    shifted_date = F.when(F.col("age") == 60, date(2025, 8, 1)).otherwise(
        F.col("admission_date")
    )
    shifted_patients = patients.withColumn("admission_date", shifted_date)
    assert get_first_predictions(shifted_patients, CUTOFF) == pytest.approx([3, 100, 0])


@parametrize_data_dirs
def test_clustering_converges_and_beats_quantile_bins(spark, data_dir):
    sql = f"""
        SELECT patient_id, age, stay, avg(treatment_cost) AS treatment_cost,
            avg(medication_cost) AS medication_cost
        FROM ({BILLS_SQL}) GROUP BY ALL ORDER BY patient_id
    """
    features = (
        query_to_pandas(data_dir, sql).dropna().set_index("patient_id").astype(float)
    )
    points = (features - features.mean()) / features.std(ddof=0)
    actual = (
        models.cluster_patients(spark, data_dir)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    assert list(actual.index) == list(points.index) and set(actual.segment) == set(
        range(5)
    )

    centroids = points.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    expected_distances = distances[range(len(actual)), actual.segment]
    np.testing.assert_allclose(actual.distance, expected_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    for feature in FEATURES:
        bins = np.array_split(points.sort_values(feature, kind="stable").to_numpy(), 5)
        baseline_inertia = sum(
            bin_points.var(axis=0).sum() * len(bin_points) for bin_points in bins
        )
        assert (actual.distance**2).sum() <= baseline_inertia


def test_clustering_is_independent_of_partitioning(spark, awkward_dir):
    patients, billing = read_stored_tables(spark, awkward_dir)
    expected = collect_rows(patient_segments(patients, billing))
    assert_rows(
        patient_segments(patients.repartition(5), billing.repartition(3)), expected
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(hospital):
    segments = patient_segments(*hospital((50, 3, 10), (50, 3, 10), (70, 3, 10)))
    assert [row.distance for row in segments.collect()] == pytest.approx([0, 0, 0])
    assert patient_segments(*hospital()).isEmpty()


def test_stay_and_cost_models_beat_baselines_with_high_cardinality_diagnoses(spark):
    rng, count = np.random.default_rng(0), 40_000
    diagnosis = rng.integers(5000, size=count)
    is_test = rng.random(count) < 0.2
    typical_stay, daily_rate = np.exp(rng.normal([[1.8], [5]], 0.6, (2, 5000)))[
        :, diagnosis
    ]
    stay = np.rint(typical_stay * rng.lognormal(0, 0.3, count))
    admission_dates = np.where(
        is_test, np.datetime64("2025-08-01"), np.datetime64("2025-01-01")
    )
    admissions = pd.DataFrame(
        {
            **dict.fromkeys(["patient_id", "bill_id"], np.arange(count).astype(str)),
            "age": 50,
            "gender": "Female",
            "diagnosis": diagnosis.astype(str),
            "ward": (diagnosis % 12).astype(str),
            "admission_date": admission_dates.astype(object),
            "discharge_date": (admission_dates + stay.astype(int)).astype(object),
            "total_amount": daily_rate * (stay + 1) * rng.lognormal(0, 0.1, count),
        }
    ).assign(stay=stay, earlier=~is_test, later=is_test)
    df = spark.createDataFrame(pa.Table.from_pandas(admissions))
    patients = df.drop("bill_id", "total_amount")
    billing = df.select("bill_id", "patient_id", "total_amount")
    costs_df = predictions.predict_bill_costs(patients, billing, CUTOFF)
    for result_df, target, group_col in (
        (predictions.predict_stays(patients, CUTOFF), "stay", "ward"),
        (costs_df, "total_amount", "diagnosis"),
    ):
        join_key, _, prediction_col = result_df.columns
        admissions["rule"] = predict_group_baseline(
            admissions, group_col, target, "median"
        )
        test_pdf = join_test_predictions(
            admissions, result_df, join_key, prediction_col
        )
        errors = (
            test_pdf[[prediction_col, "rule"]]
            .sub(test_pdf[target], axis=0)
            .abs()
            .mean()
        )
        assert errors[prediction_col] < 0.7 * errors.rule
