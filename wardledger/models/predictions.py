"""Predict length of stay, cost and payment risk.

Each model trains on patients admitted before an ISO `cutoff` date and scores those admitted on or
after it. To prevent data leakage, feature scales are also fitted on the training set only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.cases import (
    is_pending,
    aggregate_by_patient,
    join_patient_attributes,
)
from wardledger.functions.dates import valid_stay_days
from wardledger.functions.missing import UNKNOWN
from wardledger.models.encoding import fit_scales, signed_expm1, signed_log1p
from wardledger.models.linear import fit_linear, fit_logistic
from wardledger.schemas import PATIENT_CATEGORICAL_COLUMNS
from wardledger.sources.scratch import materialize, temporary


def _admitted_before(cutoff: str) -> Column:
    return F.col("admission_date") < F.lit(cutoff).cast("date")


def predict_stays(patients: DataFrame, cutoff: str) -> DataFrame:
    """Return `actual_stay` and `predicted_stay` for patients admitted on or after `cutoff`.

    The model uses only features known at admission. The target is log-transformed, so predictions
    reflect the typical stay and are not inflated by long stays.
    """
    cases = patients.withColumn("actual_stay", valid_stay_days())
    train_df = cases.where(
        _admitted_before(cutoff) & F.col("actual_stay").isNotNull()
    ).select(
        "age",
        *PATIENT_CATEGORICAL_COLUMNS,
        signed_log1p(F.col("actual_stay")).alias("log_stay"),
    )
    scales = fit_scales(train_df, ["age", "log_stay"])
    predict = fit_linear(
        train_df, "log_stay", ["age"], PATIENT_CATEGORICAL_COLUMNS, scales
    )
    return predict(cases.where(~_admitted_before(cutoff)), "estimate").select(
        "patient_id",
        "actual_stay",
        signed_expm1(F.col("estimate")).alias("predicted_stay"),
    )


def predict_bill_costs(
    patients: DataFrame, billing: DataFrame, cutoff: str
) -> DataFrame:
    """Predict each bill's `expected_amount` for patients admitted on or after `cutoff`.

    A patient's bills share the same features, so they are averaged into one training example. This
    also stops a high-volume house account from dominating the estimate for its ward and diagnosis.
    """
    numeric_cols = ["age", "log_stay"]
    cases = patients.withColumn("log_stay", signed_log1p(valid_stay_days()))
    totals = aggregate_by_patient(
        billing.where(F.col("total_amount").isNotNull()),
        log_total=F.avg(signed_log1p(F.col("total_amount"))),
    )
    examples = cases.where(_admitted_before(cutoff)).join(totals, "patient_id")
    projected_df = examples.select(
        *numeric_cols, *PATIENT_CATEGORICAL_COLUMNS, "log_total"
    )
    with temporary(cases.sparkSession, projected_df) as train_df:
        scales = fit_scales(train_df, [*numeric_cols, "log_total"])
        predict = fit_linear(
            train_df, "log_total", numeric_cols, PATIENT_CATEGORICAL_COLUMNS, scales
        )
    predictions = predict(cases.where(~_admitted_before(cutoff)), "estimate")
    expected_amount = signed_expm1(F.col("estimate")).alias("expected_amount")
    bills = join_patient_attributes(billing, predictions, expected_amount)
    return bills.select("bill_id", "total_amount", "expected_amount")


def predict_pending_risk(
    patients: DataFrame, billing: DataFrame, cutoff: str
) -> DataFrame:
    """Predict each bill's `risk` of being pending for patients admitted on or after `cutoff`.

    The features are provider, ward, age and amount. `is_pending` is the observed outcome, and is
    null for a null or 'Unknown' status.
    """
    numeric_cols = ["age", "log_total"]
    categorical_cols = ["insurance_provider", "ward"]
    is_history = _admitted_before(cutoff).alias("is_history")
    bills = materialize(
        join_patient_attributes(billing, patients, "age", "ward", is_history).select(
            "bill_id",
            "is_history",
            F.when(F.col("payment_status") != UNKNOWN, is_pending()).alias(
                "is_pending"
            ),
            "age",
            signed_log1p(F.abs("total_amount")).alias("log_total"),
            *categorical_cols,
        )
    )
    train_df = bills.where(F.col("is_history") & F.col("is_pending").isNotNull())
    predict = fit_logistic(
        train_df,
        "is_pending",
        numeric_cols,
        categorical_cols,
        fit_scales(train_df, numeric_cols),
    )
    predictions = predict(bills.where(~F.col("is_history")), "risk")
    return predictions.select("bill_id", "is_pending", "risk")
