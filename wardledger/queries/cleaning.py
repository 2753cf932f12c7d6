"""Queries for the individual cleaning steps and for each extract's full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.money import cents
from wardledger.operators import dates, duplicates, imputation, missing, outliers
from wardledger.operators.audit import Audited, union_with_label
from wardledger.operators.cleaning import normalize_and_deduplicate
from wardledger.operators.missing import normalize_missing
from wardledger.plans import cleaning
from wardledger.queries import shared_sql as sql
from wardledger.queries.shared_sql import (
    PATIENT_STRING_COLUMNS,
    expand_template,
    union_all_sql,
)
from wardledger.queries.support import resolve_output_dir, read_raw_tables
from wardledger.schemas import AMOUNT_COLUMNS, BILLING, DATE_COLUMNS, PATIENTS
from wardledger.sources.csv_files import write_csv
from wardledger.sources.tables import read_table


def _save_report_and_get_rows(result: Audited, output_dir: str | None) -> DataFrame:
    """Write a step's audit report as JSON to `<output_dir>/report` and return its rows."""
    base_dir = resolve_output_dir(result.rows.sparkSession, output_dir)
    result.report.write.mode("overwrite").json(f"{base_dir}/report")
    return result.rows


def _read_raw_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_billing").select("bill_id", *AMOUNT_COLUMNS)


def _read_raw_patient_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_missing(read_table(spark, data_dir, "raw_patients").drop("age"))


_RAW_AMOUNTS_SQL = f"SELECT bill_id, {expand_template(sql.NAN_TO_NULL_TEMPLATE + ' AS @', AMOUNT_COLUMNS)} FROM raw_billing"


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bills with all missing-value markers normalized to null."""
    return normalize_missing(read_table(spark, data_dir, "raw_billing"))


NULL_TOKENS_SQL = f"WITH {sql.NULL_HANDLING_CTES} SELECT * FROM raw_bills"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in both raw extracts."""
    patients, billing = map(missing.null_profile, read_raw_tables(spark, data_dir))
    return union_with_label("dataset", {"patients": patients, "billing": billing})


_GAP_COUNT_SQL = """
SELECT '{}' AS dataset, '@' AS column_name, count(*) AS row_count,
    count(*) - count(@) AS missing_count FROM {}
"""
NULL_PROFILE_SQL = f"""
WITH {sql.NULL_HANDLING_CTES}
{union_all_sql(_GAP_COUNT_SQL.format("patients", "raw_cases"), PATIENTS.columns)}
UNION ALL {union_all_sql(_GAP_COUNT_SQL.format("billing", "raw_bills"), BILLING.columns)}
"""


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw bills, adding the number of duplicates removed for each."""
    return duplicates.remove_duplicates(null_tokens(spark, data_dir))


REMOVE_DUPLICATES_SQL = f"""
WITH {sql.NULL_HANDLING_CTES} SELECT *, count(*) - 1 AS copies_removed FROM raw_bills GROUP BY ALL
"""


def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing raw amounts with the column median and save imputation counts per column."""
    imputed = imputation.impute_median(
        _read_raw_amounts(spark, data_dir), AMOUNT_COLUMNS, tally="filled_count"
    )
    return _save_report_and_get_rows(imputed, output_dir)


IMPUTE_MEDIAN_SQL = f"""
WITH amounts AS ({_RAW_AMOUNTS_SQL})
SELECT bill_id, {expand_template("coalesce(amounts.@, medians.@) AS @", AMOUNT_COLUMNS)},
    {expand_template("(amounts.@ IS NULL AND medians.@ IS NOT NULL)::INTEGER", AMOUNT_COLUMNS, " + ")} AS filled_count
FROM amounts, (SELECT {expand_template("median(@) AS @", AMOUNT_COLUMNS)} FROM amounts) AS medians
"""


def impute_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing raw patient strings with 'Unknown' and save imputation counts per column."""
    imputed = imputation.impute_flag(
        _read_raw_patient_texts(spark, data_dir), tally="filled_count"
    )
    return _save_report_and_get_rows(imputed, output_dir)


IMPUTE_FLAG_SQL = f"""
WITH {sql.NULL_HANDLING_CTES}
SELECT {expand_template("coalesce(raw_cases.@, 'Unknown') AS @", PATIENT_STRING_COLUMNS)},
    {expand_template("(raw_cases.@ IS NULL)::INTEGER", PATIENT_STRING_COLUMNS, " + ")} AS filled_count
FROM raw_cases
"""


def impute_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing raw patient strings with the mode and save imputation counts per column."""
    imputed = imputation.impute_mode(
        _read_raw_patient_texts(spark, data_dir), tally="filled_count"
    )
    return _save_report_and_get_rows(imputed, output_dir)


_MODE_SQL = """(
    SELECT @ FROM raw_cases WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1
) AS @"""
IMPUTE_MODE_SQL = f"""
WITH {sql.NULL_HANDLING_CTES}
SELECT {expand_template("coalesce(raw_cases.@, modes.@) AS @", PATIENT_STRING_COLUMNS)},
    {expand_template("(raw_cases.@ IS NULL AND modes.@ IS NOT NULL)::INTEGER", PATIENT_STRING_COLUMNS, " + ")}
        AS filled_count
FROM raw_cases, (SELECT {expand_template(_MODE_SQL, PATIENT_STRING_COLUMNS)}) AS modes
"""


def impute_age_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw patients and impute missing ages with the median for the diagnosis."""
    columns = ["patient_id", "diagnosis", "age"]
    ages = normalize_and_deduplicate(
        read_table(spark, data_dir, "raw_patients"), columns
    ).select(*columns)
    return imputation.impute_median_by_group(
        ages, "age", "diagnosis", source="age_source"
    )


IMPUTE_AGE_BY_DIAGNOSIS_SQL = f"""
WITH {sql.CLEANING_CTES}, ages AS (
    SELECT patient_id, diagnosis, age AS given, median(age) OVER () AS overall,
        CASE WHEN diagnosis IS NOT NULL THEN median(age) OVER (PARTITION BY diagnosis) END AS own
    FROM distinct_cases
)
SELECT patient_id, diagnosis, coalesce(given, own, overall) AS age,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN own IS NOT NULL THEN 'diagnosis'
        WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source
FROM ages
"""


def standardize_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the raw and parsed dates, and save the count of rows dropped for having no date."""
    raw_dates = read_table(spark, data_dir, "raw_patients").select(
        "patient_id",
        F.col("admission_date").alias("admission_text"),
        F.col("discharge_date").alias("discharge_text"),
        *DATE_COLUMNS,
    )
    return _save_report_and_get_rows(
        dates.standardize_dates(raw_dates, DATE_COLUMNS), output_dir
    )


STANDARDIZE_DATES_SQL = f"""
SELECT * FROM (
    SELECT patient_id, admission_date AS admission_text, discharge_date AS discharge_text,
        {expand_template(sql.DATE + " AS @", DATE_COLUMNS)}
    FROM raw_patients
) WHERE admission_date IS NOT NULL OR discharge_date IS NOT NULL
"""


def drop_undated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the staged patients with at least one date, and save the count of dropped rows."""
    patients = read_table(spark, data_dir, "staged_patients")
    return _save_report_and_get_rows(
        dates.drop_undated(patients, DATE_COLUMNS), output_dir
    )


DROP_UNDATED_SQL = """
SELECT * FROM staged_patients WHERE admission_date IS NOT NULL OR discharge_date IS NOT NULL
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each raw amount column."""
    return outliers.outlier_summary(
        read_table(spark, data_dir, "raw_billing"), AMOUNT_COLUMNS
    )


_OUTLIER_COUNTS_SQL = f"""
SELECT *, (SELECT count(*) FROM amounts WHERE @ < lower_fence) AS below_count,
    (SELECT count(*) FROM amounts WHERE @ > upper_fence) AS above_count
FROM (
    SELECT '@' AS column_name, count(@) AS value_count, {sql.Q1} AS q1, {sql.Q3} AS q3,
        {sql.LOWER_FENCE} AS lower_fence, {sql.UPPER_FENCE} AS upper_fence
    FROM amounts
)
"""
IQR_OUTLIERS_SQL = f"WITH amounts AS ({_RAW_AMOUNTS_SQL}) {union_all_sql(_OUTLIER_COUNTS_SQL, AMOUNT_COLUMNS)}"


def cap_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap the raw amounts at their column's IQR fences and save the capped count per column."""
    capped = outliers.cap_outliers(
        _read_raw_amounts(spark, data_dir), AMOUNT_COLUMNS, tally="capped_count"
    )
    return _save_report_and_get_rows(capped, output_dir)


CAP_OUTLIERS_SQL = f"""
WITH amounts AS ({_RAW_AMOUNTS_SQL})
SELECT bill_id, {expand_template(sql.CLAMP_TEMPLATE + " AS @", AMOUNT_COLUMNS)},
    {expand_template(sql.IS_OUTLIER_TEMPLATE + "::INTEGER", AMOUNT_COLUMNS, " + ")} AS capped_count
FROM amounts, (SELECT {sql.AMOUNT_FENCES_SQL} FROM amounts)
"""


def iterated_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers from the bill totals and return each iteration's IQR fences."""
    billing = read_table(spark, data_dir, "billing")
    iterations = outliers.trim_until_stable(billing, cents(F.col("total_amount")))
    return iterations.withColumns(
        {name: F.col(name) / 100 for name in ("lower_fence", "upper_fence")}
    )


def clean_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw patients, save them as CSV and return them."""
    cleaned = cleaning.clean_patients(read_table(spark, data_dir, "raw_patients")).rows
    write_csv(
        cleaned, cleaning.cleaned_path(resolve_output_dir(spark, output_dir), PATIENTS)
    )
    return cleaned


CLEAN_PATIENTS_SQL = f"WITH {sql.CLEANING_CTES} SELECT * FROM cleaned_cases"


def clean_billing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw bills, save them as CSV and return them."""
    cleaned = cleaning.clean_billing(read_table(spark, data_dir, "raw_billing")).rows
    write_csv(
        cleaned, cleaning.cleaned_path(resolve_output_dir(spark, output_dir), BILLING)
    )
    return cleaned


CLEAN_BILLING_SQL = f"WITH {sql.CLEANING_CTES} SELECT * FROM cleaned_bills"
