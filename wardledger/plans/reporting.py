"""Reporting and insights jobs. Each writes its outputs concurrently, one per report or chart."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardledger.analytics.insights import admission_trend, build_chart_series
from wardledger.analytics.reports import build_standard_reports
from wardledger.operators.audit import union_with_label
from wardledger.session import run_concurrently
from wardledger.sources.csv_files import write_csv
from wardledger.sources.scratch import save_parquet
from wardledger.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)


def run_reports(patients: DataFrame, billing: DataFrame, output_dir: str) -> DataFrame:
    """Write each standard report as CSV to `<output_dir>/<report>` and return the row counts."""
    spark = patients.sparkSession

    def write_report(name: str, df: DataFrame) -> tuple[str, int]:
        observation = Observation()
        write_csv(
            df.observe(observation, F.count("*").alias("rows")), f"{output_dir}/{name}"
        )
        return name, observation.get["rows"]

    reports = build_standard_reports(patients, billing)
    row_counts = run_concurrently(
        spark, [partial(write_report, name, df) for name, df in reports.items()]
    )
    logger.info("Saved %d reports in %s", len(reports), output_dir)
    return create_local_dataframe(spark, row_counts, "query string, row_count long")


def run_insights(patients: DataFrame, billing: DataFrame, output_dir: str) -> DataFrame:
    """Write each chart series as Parquet to `<output_dir>/<chart>` and return their union."""
    trend_df = admission_trend(patients).persist()
    series = build_chart_series(patients, billing, trend_df)
    write_tasks = [
        partial(save_parquet, df, f"{output_dir}/{name}") for name, df in series.items()
    ]
    try:
        saved_dfs = run_concurrently(patients.sparkSession, write_tasks)
    finally:
        trend_df.unpersist()
    logger.info("Saved %d chart series in %s", len(series), output_dir)
    return union_with_label("chart", dict(zip(series, saved_dfs)))
