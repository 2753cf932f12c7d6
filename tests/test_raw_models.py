"""Test the models for raw extracts by injecting known defects into clean tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from wardledger.models import chained
from wardledger.models.encoding import fit_scales
from wardledger.models.imputation import impute_extracts
from wardledger.models.likely_labels import with_label_estimates
from wardledger.models.unusual_bills import rank_unusual_bills
from wardledger.operators.defects import DefectInjector
from wardledger.operators.missing import normalize_missing
from wardledger.queries import models
from wardledger.queries.support import read_raw_tables, read_stored_tables, with_doubles
from wardledger.schemas import (
    AMOUNT_COLUMNS,
    BILL_CATEGORICAL_COLUMNS,
    BILLING,
    PATIENT_CATEGORICAL_COLUMNS,
    DATE_COLUMNS,
)


@pytest.fixture(scope="module")
def sound(spark, medium_dir):
    """Return the stored patients and bills that have no nulls, cast to the raw extract types."""
    patients, billing = read_stored_tables(spark, medium_dir)
    raw_casts = {column: F.col(column).cast("string") for column in DATE_COLUMNS} | {
        "age": F.col("age") * 1.0
    }
    return patients.dropna().withColumns(raw_casts), with_doubles(billing.dropna())


def test_inflated_bills_rank_first(sound):
    patients, billing = sound
    dirty_df = DefectInjector("bill_id").inflate(billing, AMOUNT_COLUMNS, 0.03)
    ranked_df = rank_unusual_bills(patients, dirty_df.drop("inflated"))
    ranks = [
        row.audit_rank
        for row in ranked_df.join(dirty_df.where("inflated"), "bill_id").collect()
    ]
    model_hits = sum(rank <= len(ranks) for rank in ranks)
    baseline_hits = (
        dirty_df.orderBy(F.desc("total_amount"))
        .limit(len(ranks))
        .where("inflated")
        .count()
    )
    assert model_hits > 0.93 * len(ranks) and model_hits > baseline_hits


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_each_distinct_bill_has_unique_rank(spark, data_dir):
    distinct_count = (
        normalize_missing(read_raw_tables(spark, data_dir)[1]).distinct().count()
    )
    rows = models.rank_anomalous_bills(spark, data_dir).orderBy("audit_rank").collect()
    assert [row.audit_rank for row in rows] == list(range(1, distinct_count + 1))
    scores = [-1 if row.score is None else row.score for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_infinite_amount_ranks_first_and_all_null_amounts_rank_last(sound, table):
    patients, billing = sound
    infinite_bill = ("B1", None, math.inf, *[None] * 4)
    null_bill = ("B2", *[None] * 6)
    bills = billing.union(table(BILLING.raw_schema, infinite_bill, null_bill))
    first, *_, last = (
        rank_unusual_bills(patients, bills).orderBy("audit_rank").collect()
    )
    assert first.bill_id == "B1" and math.isfinite(first.score)
    assert last.bill_id == "B2" and last.score is None


@pytest.fixture(scope="module")
def refilled(sound, tmp_path_factory):
    """Mask and impute values in both tables, then join each to its ground truth."""
    patients, billing = sound
    masked_patients = DefectInjector("patient_id").blank(patients, ["age", "ward"], 0.4)
    mask_all_amounts = F.xxhash64("bill_id") % 10 == 0
    masked_bills = DefectInjector("bill_id").blank(
        billing, [*AMOUNT_COLUMNS, "payment_status"], 0.3
    )
    masked_bills = masked_bills.withColumns(
        {c: F.when(~mask_all_amounts, F.col(c)) for c in AMOUNT_COLUMNS}
    )
    imputed_tables = impute_extracts(
        masked_patients.drop("blanked_column"),
        masked_bills.drop("blanked_column"),
        str(tmp_path_factory.mktemp("completed")),
    )
    return [
        imputed_df.toPandas().merge(
            truth_df.toPandas(), on=truth_df.columns[0], suffixes=("", "_true")
        )
        for imputed_df, truth_df in zip(imputed_tables, sound)
    ]


def filter_by_imputed_columns(pdf, *columns: str):
    return pdf[
        pdf.filled_columns.map(lambda imputed_cols: set(imputed_cols) == set(columns))
    ]


def test_numeric_imputation_beats_median_baseline(refilled):
    patients, bills = refilled
    held_out = {
        "age": filter_by_imputed_columns(patients, "age"),
        "total_amount": filter_by_imputed_columns(bills, *AMOUNT_COLUMNS),
    }
    for column, pdf in held_out.items():
        truth = pdf[f"{column}_true"]
        assert (pdf[column] - truth).abs().mean() < 0.9 * (
            truth.median() - truth
        ).abs().mean()


def test_categorical_imputation_beats_mode_baseline(refilled):
    for pdf, column in zip(refilled, ["ward", "payment_status"]):
        imputed_pdf = filter_by_imputed_columns(pdf, column)
        truth = imputed_pdf[f"{column}_true"]
        assert (imputed_pdf[column] == truth).mean() > (truth == truth.mode()[0]).mean()


def test_imputed_costs_sum_to_total(refilled):
    _, bills = refilled
    for columns in (AMOUNT_COLUMNS, *zip(AMOUNT_COLUMNS)):
        pdf = filter_by_imputed_columns(bills, *columns)
        assert (
            pdf.total_amount - pdf.treatment_cost - pdf.medication_cost
        ).abs().max() < 1e-6


def test_imputation_preserves_age_cost_correlation(refilled):
    patients, bills = refilled
    is_imputed = patients.filled_columns.map(lambda imputed_cols: "age" in imputed_cols)
    median_imputed_age = patients.age.mask(is_imputed, patients.age_true.median())
    joined_pdf = bills.merge(
        patients.assign(by_median=median_imputed_age), on="patient_id"
    )
    corr = joined_pdf[["age", "by_median", "age_true"]].corrwith(
        joined_pdf.medication_cost_true
    )
    assert abs(corr.age - corr.age_true) < abs(corr.by_median - corr.age_true)


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_imputes_all_missing_values_and_preserves_observed_values(
    spark, data_dir, tmp_path
):
    imputed_cells = models.run_model_imputation(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert all(
        (row.filled_number is None) != (row.filled_label is None)
        for row in imputed_cells
    )

    raw_patients, raw_billing = read_raw_tables(spark, data_dir)
    patients = normalize_missing(raw_patients).distinct()
    recoded_billing = raw_billing.replace("None", "Unknown", "insurance_provider")
    bills = normalize_missing(recoded_billing).distinct()
    null_counts = Counter(
        column
        for df, columns in (
            (patients, ("age", *PATIENT_CATEGORICAL_COLUMNS)),
            (bills, AMOUNT_COLUMNS + BILL_CATEGORICAL_COLUMNS),
        )
        for row in df.collect()
        for column in columns
        if row[column] is None
    )
    assert Counter(row.column_name for row in imputed_cells) == null_counts

    observed_values = [
        F.when(~F.array_contains("filled_columns", column), F.col(column))
        for column in BILLING.columns
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/billing").select(*observed_values),
        collect_rows(bills),
    )


def test_imputes_high_cardinality_labels(spark):
    code = (F.col("id") % 5000).cast("string")
    df = spark.range(20_000).select(
        "id", code.alias("clinic"), F.when(F.col("id") >= 5000, code).alias("diagnosis")
    )
    estimates_df = with_label_estimates(df, {}, ["diagnosis"], hints=["clinic"])
    assert estimates_df.where("diagnosis_guess = clinic").count() == 5000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_most_likely_label_can_differ_from_per_feature_modes(
    table, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    labeled_rows = [("a", "y", "flu"), ("x", "b", "cold")] * 60 + [
        ("a", "b", "gout")
    ] * 40
    unlabeled_rows = [
        ("a", "b", None),
        ("a", None, None),
        ("new", "new", None),
        (None, None, None),
    ]
    df = table(
        "ward string, clinic string, diagnosis string", *labeled_rows, *unlabeled_rows
    )
    estimates_df = with_label_estimates(df, {}, ["diagnosis"], hints=["ward", "clinic"])
    assert_rows(
        estimates_df.where("diagnosis IS NULL").drop("diagnosis"),
        [
            ("a", "b", "gout"),
            ("a", None, "flu"),
            ("new", "new", "cold"),
            (None, None, "cold"),
        ],
    )


def test_imputation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(chained, "MAX_SWEEPS", 1)
    df = spark.range(100).selectExpr(
        "id", "if(id % 2 = 0, id, NULL) AS x", "'a' AS tag"
    )
    with pytest.raises(RuntimeError, match="didn't settle"):
        chained.with_numeric_estimates(df, fit_scales(df, ["id", "x"]), ["tag"])
