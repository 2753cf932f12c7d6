"""Bed occupancy, length of stay and case mix per ward."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import capacity
from wardledger.queries.shared_sql import (
    ADMISSION_MONTH_SQL,
    UPPER_FENCE,
    expand_template,
    rounded_division_sql,
)
from wardledger.queries.support import with_doubles
from wardledger.sources.tables import read_table


def ward_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per ward and night."""
    return capacity.compute_ward_daily_census(read_table(spark, data_dir, "patients"))


WARD_DAILY_CENSUS_SQL = """
SELECT ward, admission_date + night::INTEGER AS census_date, count(*) AS occupied_beds,
    count(*) FILTER (night = 0) AS admissions_count
FROM (SELECT *, unnest(range(discharge_date - admission_date)) AS night FROM patients)
GROUP BY ALL
"""


def long_stays_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose length of stay exceeds their ward's upper IQR fence."""
    return capacity.find_long_stays_by_ward(read_table(spark, data_dir, "patients"))


LONG_STAYS_BY_WARD_SQL = f"""
WITH stays AS (
    SELECT patient_id, ward, (discharge_date - admission_date)::INTEGER AS stay_days FROM patients
), fences AS (
    SELECT ward, {expand_template(UPPER_FENCE, ["stay_days"])} AS upper_fence FROM stays GROUP BY ward
)
SELECT stays.*, upper_fence, stay_days - upper_fence AS excess_days
FROM stays JOIN fences ON stays.ward IS NOT DISTINCT FROM fences.ward WHERE stay_days > upper_fence
"""


def top_diagnoses_by_ward_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent diagnoses per ward and month."""
    patients = read_table(spark, data_dir, "patients")
    return with_doubles(capacity.rank_diagnoses_by_ward_month(patients))


TOP_DIAGNOSES_BY_WARD_MONTH_SQL = f"""
SELECT ward, admission_month,
    (row_number() OVER (own ORDER BY diagnosis_count DESC, diagnosis NULLS LAST))::INTEGER AS place,
    diagnosis, diagnosis_count,
    {rounded_division_sql("100 * diagnosis_count", "sum(diagnosis_count) OVER own")} AS percentage
FROM (
    SELECT ward, {ADMISSION_MONTH_SQL} AS admission_month, diagnosis, count(*) AS diagnosis_count
    FROM patients GROUP BY ALL
)
WINDOW own AS (PARTITION BY ward, admission_month) QUALIFY place <= 5
"""
