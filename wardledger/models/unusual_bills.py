"""Rank raw bills by anomaly score so that auditors see likely data entry errors first."""

import sys
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.statistics import Fences
from wardledger.models.encoding import fit_scales, signed_expm1, signed_log1p
from wardledger.models.linear import fit_linear
from wardledger.models.raw_cases import (
    CASE_NUMBERS,
    log_amount,
    deduplicate_cases,
    with_case_features,
)
from wardledger.operators.joins import lookup_join
from wardledger.operators.missing import normalize_missing
from wardledger.operators.ordering import number_rows
from wardledger.operators.outliers import Quartiles, column_quartiles
from wardledger.schemas import AMOUNT_COLUMNS, PATIENT_CATEGORICAL_COLUMNS
from wardledger.session import run_concurrently
from wardledger.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Limits a 1% difference to one standard deviation, even when nearly all bills are flat-rate.
_MIN_STDDEV = 0.01


def rank_unusual_bills(raw_patients: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Return each distinct bill with its `audit_rank`, where 1 is the most anomalous.

    Each amount is compared on a log scale with the prediction for the patient's age, stay, gender,
    diagnosis and ward. `score` is the largest absolute robust z-score, `suspect_column` the column
    that produced it, and `usual_amount` that column's expected value. Bills with no matching patient
    are scored against their own, wider residual distribution. Bills with no amounts rank last, with
    a null score.
    """
    bills = materialize(normalize_missing(raw_billing).distinct())
    cases = deduplicate_cases(with_case_features(normalize_missing(raw_patients)))
    predictions = _predict_log_amounts(bills, cases.withColumn("has_case", F.lit(True)))
    joined_df = materialize(
        lookup_join(bills, predictions, "patient_id", match_nulls=True)
    )

    has_case = F.col("has_case").isNotNull()
    group_filters = {"known": has_case, "unknown": ~has_case}
    residuals = {
        f"{name}_{group}": F.when(condition, _log_residual(name))
        for name in AMOUNT_COLUMNS
        for group, condition in group_filters.items()
    }
    quartiles = column_quartiles(joined_df.withColumns(residuals), list(residuals))
    anomaly_scores = [
        F.when(has_case, _score_anomaly(name, quartiles[f"{name}_known"])).otherwise(
            _score_anomaly(name, quartiles[f"{name}_unknown"])
        )
        for name in AMOUNT_COLUMNS
    ]
    output_cols = ["bill_id", "patient_id", *AMOUNT_COLUMNS]
    scored_df = joined_df.select(
        *output_cols, F.greatest(*anomaly_scores).alias("worst")
    ).select(*output_cols, "worst.*")
    ranked_df = number_rows(
        scored_df, [F.desc_nulls_last("score"), *output_cols], "audit_rank"
    )
    return ranked_df.select("audit_rank", *scored_df.columns)


def _predict_log_amounts(bills: DataFrame, cases: DataFrame) -> DataFrame:
    """Predict the log of each amount for every billed patient ID, including the null ID."""
    mean_log_amounts = bills.groupBy("patient_id").agg(
        *[F.avg(log_amount(name)).alias(name) for name in AMOUNT_COLUMNS]
    )
    examples = materialize(mean_log_amounts.join(cases, "patient_id", "left"))
    scales = fit_scales(examples, [*CASE_NUMBERS, *AMOUNT_COLUMNS])
    fit_tasks = [
        partial(
            fit_linear,
            examples,
            target,
            CASE_NUMBERS,
            PATIENT_CATEGORICAL_COLUMNS,
            scales,
        )
        for target in AMOUNT_COLUMNS
    ]
    predictions = examples
    for name, predict in zip(
        AMOUNT_COLUMNS, run_concurrently(bills.sparkSession, fit_tasks)
    ):
        predictions = predict(predictions, f"usual_{name}")
    return predictions.select(
        "patient_id", "has_case", *[f"usual_{name}" for name in AMOUNT_COLUMNS]
    )


def _log_residual(amount_col: str) -> Column:
    finite_bounds = Fences(F.lit(0.0), F.lit(sys.float_info.max))
    return signed_log1p(finite_bounds.clamp(F.abs(amount_col))) - F.col(
        f"usual_{amount_col}"
    )


def _score_anomaly(amount_col: str, quartiles: Quartiles) -> Column:
    if quartiles.median is None:
        quartiles = Quartiles(0.0, 0.0, 0.0)
    robust_stddev = max(_MIN_STDDEV, (quartiles.q3 - quartiles.q1) / _NORMAL_IQR)
    score_struct = F.struct(
        (F.abs(_log_residual(amount_col) - quartiles.median) / robust_stddev).alias(
            "score"
        ),
        F.lit(amount_col).alias("suspect_column"),
        signed_expm1(F.col(f"usual_{amount_col}") + quartiles.median).alias(
            "usual_amount"
        ),
    )
    return F.when(_log_residual(amount_col).isNotNull(), score_struct)
