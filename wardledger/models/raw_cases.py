"""Build model features from raw extracts, which may contain duplicate IDs and invalid values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import valid_stay_days
from wardledger.functions.missing import null_unless_finite
from wardledger.models.encoding import signed_log1p
from wardledger.operators.changes import latest_per_key
from wardledger.operators.dates import parse_dates
from wardledger.schemas import PATIENT_CATEGORICAL_COLUMNS, DATE_COLUMNS

CASE_NUMBERS = ("plausible_age", "log_stay")
CASE_FEATURES = (*CASE_NUMBERS, *PATIENT_CATEGORICAL_COLUMNS)

_MAX_PLAUSIBLE_AGE = 120


def with_case_features(patients: DataFrame) -> DataFrame:
    """Parse dates and add `plausible_age` and `log_stay`, which are null for invalid inputs."""
    age = F.when(F.col("age").between(0, _MAX_PLAUSIBLE_AGE), F.col("age"))
    features = dict(zip(CASE_NUMBERS, [age, signed_log1p(valid_stay_days())]))
    return parse_dates(patients, DATE_COLUMNS).withColumns(features)


def deduplicate_cases(patients: DataFrame) -> DataFrame:
    """Return the features of the most complete row for each patient ID."""
    completeness = sum(F.col(name).isNotNull().cast("int") for name in CASE_FEATURES)
    cases = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id", *CASE_FEATURES, completeness.alias("completeness")
    )
    return latest_per_key(cases, "patient_id", order=["completeness"]).drop(
        "completeness"
    )


def log_amount(amount_col: str) -> Column:
    """Return log1p of the absolute amount, so a credit is treated like the charge it reverses."""
    return signed_log1p(F.abs(null_unless_finite(F.col(amount_col))))
