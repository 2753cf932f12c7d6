"""Impute missing values in raw extracts from each row's other columns.

Median imputation gives every patient the same value, which weakens the correlations between age,
length of stay and cost. Conditioning on each row's features preserves them.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import aggregate_by_patient
from wardledger.functions.missing import UNKNOWN, null_unless_finite
from wardledger.models.chained import with_numeric_estimates
from wardledger.models.encoding import fit_scales, signed_expm1
from wardledger.models.likely_labels import with_label_estimates
from wardledger.models.raw_cases import (
    CASE_NUMBERS,
    log_amount,
    deduplicate_cases,
    with_case_features,
)
from wardledger.operators.audit import union_with_label
from wardledger.operators.joins import lookup_join
from wardledger.operators.missing import normalize_missing
from wardledger.schemas import (
    AMOUNT_COLUMNS,
    BILL_CATEGORICAL_COLUMNS,
    BILLING,
    PATIENT_CATEGORICAL_COLUMNS,
    PATIENTS,
    Table,
)
from wardledger.sources.scratch import materialize, save_parquet

# Raw provider value for uninsured patients. It must not be treated as missing and imputed.
_UNINSURED = "None"


class ImputedExtracts(NamedTuple):
    """Deduplicated, imputed extracts. `filled_columns` lists each row's imputed columns."""

    patients: DataFrame
    billing: DataFrame


def impute_extracts(
    raw_patients: DataFrame, raw_billing: DataFrame, output_dir: str
) -> ImputedExtracts:
    """Impute ages, categorical columns and amounts, and save both tables.

    Patients are imputed first using their bills, then bills using the imputed patients. IDs, names
    and dates are not imputed, and existing values are never overwritten.
    """
    recoded_billing = raw_billing.replace(
        _UNINSURED, UNKNOWN, subset=["insurance_provider"]
    )
    bills = materialize(normalize_missing(recoded_billing).distinct())
    patients = _impute_patients(normalize_missing(raw_patients), bills)
    patients = save_parquet(patients, f"{output_dir}/{PATIENTS.name}")
    bills = save_parquet(_impute_bills(bills, patients), f"{output_dir}/{BILLING.name}")
    return ImputedExtracts(patients, bills)


def list_imputed_cells(extracts: ImputedExtracts) -> DataFrame:
    """Return one row per imputed cell, with its value in `filled_number` or `filled_label`."""

    def explode_cells(
        df: DataFrame, table: Table, numeric_cols: tuple, categorical_cols: tuple
    ) -> DataFrame:
        def select_value(columns: tuple) -> Column:
            candidates = [
                F.when(F.col("column_name") == name, F.col(name)) for name in columns
            ]
            return F.coalesce(*candidates)

        return df.withColumn("column_name", F.explode("filled_columns")).select(
            F.col(table.key).alias("row_id"),
            "column_name",
            select_value(numeric_cols).alias("filled_number"),
            select_value(categorical_cols).alias("filled_label"),
        )

    return union_with_label(
        "dataset",
        {
            PATIENTS.name: explode_cells(
                extracts.patients, PATIENTS, ("age",), PATIENT_CATEGORICAL_COLUMNS
            ),
            BILLING.name: explode_cells(
                extracts.billing, BILLING, AMOUNT_COLUMNS, BILL_CATEGORICAL_COLUMNS
            ),
        },
    )


def _fill_missing(
    df: DataFrame, table: Table, estimates: Mapping[str, Column]
) -> DataFrame:
    filled_names = [
        F.when(F.col(name).isNull() & estimate.isNotNull(), name)
        for name, estimate in estimates.items()
    ]
    new_columns = {
        name: F.coalesce(name, estimate) for name, estimate in estimates.items()
    }
    new_columns["filled_columns"] = F.array_compact(F.array(*filled_names))
    return df.withColumns(new_columns).select(*table.columns, "filled_columns")


def _with_estimates(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    hints: Sequence[str] = (),
) -> DataFrame:
    df = materialize(df)
    scales = fit_scales(df, numeric_cols)
    labelled_df = materialize(with_label_estimates(df, scales, categorical_cols, hints))
    return with_numeric_estimates(labelled_df, scales, [*categorical_cols, *hints])


def _impute_patients(patients: DataFrame, bills: DataFrame) -> DataFrame:
    cost_aggs = {f"log_{name}": F.avg(log_amount(name)) for name in AMOUNT_COLUMNS[:2]}
    cases = with_case_features(patients.distinct())
    patient_costs = aggregate_by_patient(bills, **cost_aggs)
    features_df = lookup_join(
        cases, patient_costs, "patient_id", "left", sample_from=patients
    )
    estimates_df = _with_estimates(
        features_df, [*CASE_NUMBERS, *cost_aggs], PATIENT_CATEGORICAL_COLUMNS
    )
    label_estimates = {
        name: F.col(f"{name}_guess") for name in PATIENT_CATEGORICAL_COLUMNS
    }
    return _fill_missing(
        estimates_df,
        PATIENTS,
        {"age": F.rint("plausible_age_guess"), **label_estimates},
    )


def _impute_bills(bills: DataFrame, patients: DataFrame) -> DataFrame:
    log_amounts = {f"log_{name}": log_amount(name) for name in AMOUNT_COLUMNS}
    joined_df = lookup_join(
        bills, deduplicate_cases(with_case_features(patients)), "patient_id", "left"
    )
    features_df = joined_df.withColumns(log_amounts)
    estimates_df = _with_estimates(
        features_df,
        [*log_amounts, *CASE_NUMBERS],
        BILL_CATEGORICAL_COLUMNS,
        hints=PATIENT_CATEGORICAL_COLUMNS,
    )

    # Derive amounts from total = treatment + medication where possible; otherwise use the model.
    treatment, medication, total = (
        null_unless_finite(F.col(name)) for name in AMOUNT_COLUMNS
    )
    predicted_treatment, predicted_medication, predicted_total = (
        signed_expm1(F.col(f"{name}_guess")) for name in log_amounts
    )
    scale = F.coalesce(
        F.try_divide(total, predicted_treatment + predicted_medication), F.lit(1.0)
    )
    treatment = F.coalesce(
        treatment, total - medication, F.round(predicted_treatment * scale, 2)
    )
    medication = F.coalesce(
        medication, total - treatment, F.round(predicted_medication, 2)
    )
    amounts = [
        treatment,
        medication,
        F.coalesce(treatment + medication, predicted_total),
    ]
    estimates = {
        name: F.round(amount, 2) for name, amount in zip(AMOUNT_COLUMNS, amounts)
    }
    estimates |= {name: F.col(f"{name}_guess") for name in BILL_CATEGORICAL_COLUMNS}
    return _fill_missing(estimates_df, BILLING, estimates)
