"""Data quality audits: raw extract profiles, the impact of cleaning, and remaining issues."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import audits
from wardledger.operators import dates, labels
from wardledger.operators.audit import union_with_label
from wardledger.queries import shared_sql as sql
from wardledger.queries.shared_sql import expand_template, union_all_sql
from wardledger.queries.support import read_raw_tables, read_stored_tables
from wardledger.schemas import (
    AMOUNT_COLUMNS,
    BILL_CATEGORICAL_COLUMNS,
    PATIENT_CATEGORICAL_COLUMNS,
    DATE_COLUMNS,
)
from wardledger.sources.tables import read_table

_LOOSE_FORM_SQL = f"translate(trim(@, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw dates by format, showing how many would be lost by parsing only one format."""
    return dates.date_format_profile(
        read_table(spark, data_dir, "raw_patients"), DATE_COLUMNS
    )


_DATE_FORMS_SQL = f"""
SELECT '@' AS column_name,
    CASE WHEN @ IS NULL THEN 'missing' WHEN {sql.ISO_DATE_TEMPLATE} IS NOT NULL THEN 'iso'
        WHEN {sql.US_DATE_TEMPLATE} IS NOT NULL THEN 'us' WHEN {sql.SHORT_DATE_TEMPLATE} IS NOT NULL THEN 'short'
        ELSE 'unparsed' END AS date_form,
    count(*) AS cell_count, min({sql.DATE}) AS earliest, max({sql.DATE}) AS latest
FROM raw_cases GROUP BY date_form
"""
DATE_FORMAT_PROFILE_SQL = (
    f"WITH {sql.NULL_HANDLING_CTES} {union_all_sql(_DATE_FORMS_SQL, DATE_COLUMNS)}"
)


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw bill counts and amounts by the reason they do or do not match a patient."""
    return audits.summarize_orphan_causes(*read_raw_tables(spark, data_dir))


ORPHAN_CAUSES_SQL = f"""
WITH {sql.CLEANING_CTES}, kept AS (
    SELECT patient_id FROM raw_cases WHERE {expand_template(sql.DATE + " IS NOT NULL", DATE_COLUMNS, " OR ")}
)
SELECT CASE WHEN patient_id IS NULL THEN 'missing_id'
        WHEN patient_id IN (SELECT patient_id FROM kept) THEN 'matched'
        WHEN patient_id IN (SELECT patient_id FROM raw_cases) THEN 'patient_undated'
        WHEN {expand_template(f"{_LOOSE_FORM_SQL} IN (SELECT {_LOOSE_FORM_SQL} FROM kept)", ["patient_id"])}
            THEN 'id_mistyped'
        ELSE 'no_such_patient' END AS cause,
    count(*) AS bill_count, count(DISTINCT patient_id) AS id_count,
    sum(total_amount) AS total_amount
FROM distinct_bills GROUP BY cause
"""


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned bills whose costs do not sum to the total, flagging imputed or capped ones."""
    return audits.find_amount_mismatches(read_table(spark, data_dir, "raw_billing"))


AMOUNT_RECONCILIATION_SQL = f"""
WITH {sql.CLEANING_CTES}, traced AS (
    SELECT bill_id, {expand_template(sql.CLAMP_TEMPLATE + " AS @", AMOUNT_COLUMNS)},
        {expand_template("(@_given IS NULL AND @ IS NOT NULL)", AMOUNT_COLUMNS, " OR ")} AS was_filled,
        {expand_template(sql.IS_OUTLIER_TEMPLATE, AMOUNT_COLUMNS, " OR ")} AS was_capped
    FROM fenced_bills
)
SELECT bill_id, treatment_cost, medication_cost, total_amount,
    round(total_amount - treatment_cost - medication_cost, 6) AS gap, was_filled, was_capped
FROM traced WHERE abs(gap) >= 0.01
"""


def cleaning_impact_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of each cleaning step on claimed revenue per provider."""
    return audits.measure_cleaning_impact_on_revenue(
        read_table(spark, data_dir, "raw_billing")
    )


CLEANING_IMPACT_ON_REVENUE_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT insurance_provider, sum(occurrences)::BIGINT AS raw_bills, count(*) AS cleaned_bills,
    sum(total_amount_given * occurrences) AS raw_revenue,
    sum(total_amount_given) AS deduplicated_revenue,
    sum(total_amount) AS filled_revenue,
    sum({expand_template(sql.CLAMP_TEMPLATE, ["total_amount"])}) AS capped_revenue
FROM fenced_bills WHERE payment_status = 'Insurance Claimed' GROUP BY insurance_provider
"""


_LABEL_COLUMNS = {
    "patients": PATIENT_CATEGORICAL_COLUMNS,
    "billing": BILL_CATEGORICAL_COLUMNS,
}


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of more frequent stored labels, which split report groups."""
    variants = {
        name: labels.label_variants(df, columns)
        for (name, columns), df in zip(
            _LABEL_COLUMNS.items(), read_stored_tables(spark, data_dir)
        )
    }
    return union_with_label("table_name", variants)


_LABELS_SQL = "\nUNION ALL\n".join(
    union_all_sql(
        f"SELECT '{name}' AS table_name, '@' AS column_name, @ AS label FROM {name}",
        columns,
    )
    for name, columns in _LABEL_COLUMNS.items()
)
LABEL_VARIANTS_SQL = f"""
SELECT *, first(label) OVER family AS usual_label, first(row_count) OVER family AS usual_row_count
FROM (SELECT *, count(*) AS row_count FROM ({_LABELS_SQL}) WHERE label IS NOT NULL GROUP BY ALL)
WINDOW family AS (
    PARTITION BY column_name, {expand_template(_LOOSE_FORM_SQL, ["label"])} ORDER BY row_count DESC, label
)
QUALIFY label <> usual_label
"""


def repeat_registration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw patient ID to the group of IDs that refer to the same stay."""
    return audits.group_duplicate_registrations(
        read_table(spark, data_dir, "raw_patients")
    )
