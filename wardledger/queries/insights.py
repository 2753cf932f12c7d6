"""Trends, shares and correlations, and the job that saves them as chart data."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import insights
from wardledger.plans import reporting
from wardledger.queries.reports import TOP_DIAGNOSES_SQL
from wardledger.queries.shared_sql import (
    AMOUNTS_AS_DOUBLE_SQL,
    ADMISSION_MONTH_SQL,
    rounded_division_sql,
)
from wardledger.queries.support import (
    resolve_output_dir,
    read_stored_tables,
    with_doubles,
)
from wardledger.sources.tables import read_table


def _pearson_sql(x: str, y: str) -> str:
    has_variance = "count(DISTINCT {}) FILTER ({} IS NOT NULL) > 1"
    both_have_variance = f"{has_variance.format(x, y)} AND {has_variance.format(y, x)}"
    return f"CASE WHEN {both_have_variance} THEN corr({x}, {y}) END"


def stay_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bill with its patient's attributes and length of stay."""
    return with_doubles(insights.stay_enrichment(*read_stored_tables(spark, data_dir)))


STAY_ENRICHMENT_SQL = f"""
SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}), (discharge_date - admission_date)::INTEGER AS stay_duration
FROM billing JOIN patients USING (patient_id)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5x5 correlation matrix of age, the three amount columns and length of stay."""
    return insights.compute_correlation_matrix(*read_stored_tables(spark, data_dir))


CORRELATION_MATRIX_SQL = f"WITH bills AS ({STAY_ENRICHMENT_SQL})" + "UNION ALL".join(
    f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, count({a}::DOUBLE + {b}) AS pair_count,
        {_pearson_sql(a, b)} AS corr FROM bills
    """ for a, b in product(insights.CORRELATION_COLUMNS, repeat=2)
)


def correlation_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ward correlations between patient age, length of stay and mean bill total."""
    return insights.compute_correlation_by_ward(*read_stored_tables(spark, data_dir))


CORRELATION_BY_WARD_SQL = f"""
SELECT ward, count(*) AS patient_count,
    {_pearson_sql("age", "stay")} AS age_stay_corr,
    {_pearson_sql("age", "cost")} AS age_cost_corr,
    {_pearson_sql("stay", "cost")} AS stay_cost_corr
FROM (SELECT *, discharge_date - admission_date AS stay FROM patients)
LEFT JOIN (
    SELECT patient_id, (sum(total_amount) * 100)::BIGINT / nullif(count(total_amount), 0) AS cost
    FROM billing GROUP BY patient_id
) USING (patient_id)
GROUP BY ward
"""


def admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admission counts with a least-squares trend line."""
    return insights.admission_trend(read_table(spark, data_dir, "patients"))


_NUMBERED_MONTHS_SQL = f"""
SELECT admission_month, strftime(admission_month, '%b %Y') AS month_label,
    (row_number() OVER (ORDER BY admission_month) - 1)::INTEGER AS month_index,
    count(*) AS admissions_count
FROM (SELECT {ADMISSION_MONTH_SQL} AS admission_month FROM patients WHERE admission_date IS NOT NULL)
GROUP BY admission_month
"""

ADMISSION_TREND_SQL = f"""
WITH months AS ({_NUMBERED_MONTHS_SQL})
SELECT *, intercept + slope * month_index AS fitted FROM months, (
    SELECT CASE WHEN count(*) > 1 THEN regr_slope(admissions_count, month_index) END AS slope,
        CASE WHEN count(*) > 1 THEN regr_intercept(admissions_count, month_index) END AS intercept
    FROM months
)
"""


def admission_trend_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear admission trend per diagnosis, to show which conditions are increasing."""
    return insights.fit_admission_trend_by_diagnosis(
        read_table(spark, data_dir, "patients")
    )


ADMISSION_TREND_BY_DIAGNOSIS_SQL = f"""
WITH counts AS (
    SELECT diagnosis, {ADMISSION_MONTH_SQL} AS own_month, count(*) AS n
    FROM patients WHERE admission_date IS NOT NULL GROUP BY ALL
), series AS (
    SELECT diagnosis, month_index, sum(CASE WHEN own_month = admission_month THEN n ELSE 0 END) AS n
    FROM counts, ({_NUMBERED_MONTHS_SQL}) GROUP BY ALL
)
SELECT diagnosis, sum(n)::BIGINT AS admissions_count, count_if(n > 0)::INTEGER AS active_months,
    CASE WHEN count(*) > 1 THEN regr_slope(n, month_index) END AS slope,
    CASE WHEN count(*) > 1 THEN regr_intercept(n, month_index) END AS intercept
FROM series GROUP BY diagnosis
"""


def dominant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment status's share of bills for charting, and flag the largest."""
    return with_doubles(
        insights.compute_payment_status_shares(read_table(spark, data_dir, "billing"))
    )


DOMINANT_SHARE_SQL = f"""
SELECT payment_status, count(*) AS status_count,
    {rounded_division_sql("100 * count(*)", "(SELECT count(*) FROM billing)", places=1)} AS share_percent,
    row_number() OVER (ORDER BY count(*) DESC, payment_status NULLS LAST) = 1 AS is_dominant
FROM billing GROUP BY payment_status
"""


def diagnosis_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top diagnoses by ascending count for the bar chart."""
    return insights.rank_diagnoses_for_chart(read_table(spark, data_dir, "patients"))


DIAGNOSIS_RANKING_SQL = f"""
SELECT diagnosis, diagnosis_count,
    (row_number() OVER (ORDER BY diagnosis_count, diagnosis NULLS LAST))::INTEGER AS bar_position,
    diagnosis_count::VARCHAR AS count_label
FROM ({TOP_DIAGNOSES_SQL})
"""


def run_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the data points for all charts."""
    return reporting.run_insights(
        *read_stored_tables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


RUN_INSIGHTS_SQL = f"""
SELECT 'top_diagnoses' AS chart, diagnosis AS label, diagnosis_count::DOUBLE AS value
FROM ({TOP_DIAGNOSES_SQL})
UNION ALL SELECT 'monthly_admissions', month_label, admissions_count FROM ({_NUMBERED_MONTHS_SQL})
UNION ALL SELECT 'admission_trend', month_label, fitted FROM ({ADMISSION_TREND_SQL})
    WHERE fitted IS NOT NULL
UNION ALL SELECT 'payment_status', payment_status, share_percent FROM ({DOMINANT_SHARE_SQL})
UNION ALL SELECT 'correlation', col_a || ':' || col_b, corr FROM ({CORRELATION_MATRIX_SQL})
"""
