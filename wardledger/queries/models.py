"""Regression, prediction, forecasting, clustering, anomaly detection and imputation queries."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.models import predictions, regression, robust_line, segments
from wardledger.models.forecast import forecast_admissions
from wardledger.models.imputation import list_imputed_cells, impute_extracts
from wardledger.models.unusual_bills import rank_unusual_bills
from wardledger.queries.support import (
    resolve_output_dir,
    read_raw_tables,
    read_stored_tables,
    with_doubles,
)
from wardledger.sources.tables import read_table

# Train/test split: models are trained on admissions before this date and evaluated on the rest.
CUTOFF = "2025-07-01"


def fit_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each amount on age in years and length of stay in days."""
    return regression.cost_regression(*read_stored_tables(spark, data_dir))


def fit_robust_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical cost of an additional day of stay using robust regression."""
    return robust_line.robust_cost_line(*read_stored_tables(spark, data_dir))


def predict_stay_length(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return predicted and actual length of stay for patients admitted on or after the cutoff."""
    return predictions.predict_stays(read_table(spark, data_dir, "patients"), cutoff)


def predict_bill_cost(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return predicted and actual bill totals for patients admitted on or after the cutoff."""
    return with_doubles(
        predictions.predict_bill_costs(*read_stored_tables(spark, data_dir), cutoff)
    )


def predict_pending_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each bill's risk of staying pending for patients admitted on or after the cutoff."""
    return predictions.predict_pending_risk(
        *read_stored_tables(spark, data_dir), cutoff
    )


def forecast_ward_admissions(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return forecast and actual admissions per ward for the six months starting at the cutoff."""
    return forecast_admissions(read_table(spark, data_dir, "patients"), cutoff)


def cluster_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billed patients into five segments by age, length of stay and costs."""
    return segments.patient_segments(*read_stored_tables(spark, data_dir))


def rank_anomalous_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw bills by how far their amounts deviate from the values expected for the case."""
    return rank_unusual_bills(*read_raw_tables(spark, data_dir))


def run_model_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both raw extracts with missing values imputed by models, and return the imputed cells."""
    output_path = resolve_output_dir(spark, output_dir)
    return list_imputed_cells(
        impute_extracts(*read_raw_tables(spark, data_dir), output_path)
    )
