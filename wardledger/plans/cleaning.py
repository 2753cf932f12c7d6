"""Clean two raw extracts and write cleaned CSV, an orphan record audit and JSON reports.

<output>/patients_cleaned/               <output>/patients_cleaning_report.json
<output>/billing_cleaned/                <output>/billing_cleaning_report.json
<output>/invalid_patient_ids/            <output>/malformed_records/
"""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from wardledger.operators.audit import WHOLE_ROW, Audited, union_with_label
from wardledger.operators.cleaning import (
    DUPLICATES_REMOVED,
    ORIGINAL_ROWS,
    CleaningResult,
    clean_table,
    prepare_cleaning,
)
from wardledger.operators.dates import UNDATED_DROPPED
from wardledger.operators.imputation import LABELS_FILLED, NUMBERS_FILLED
from wardledger.operators.integrity import audit_references
from wardledger.operators.outliers import OUTLIERS_CAPPED
from wardledger.schemas import (
    AMOUNT_COLUMNS,
    BILLING,
    DATE_COLUMNS,
    PATIENTS,
    TABLES,
    Table,
)
from wardledger.session import run_concurrently
from wardledger.sources.csv_files import scan_csv, write_csv
from wardledger.sources.files import Location
from wardledger.sources.scratch import save_parquet
from wardledger.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

Report = dict[str, Any]

MALFORMED_RECORDS = "malformed_records"


def cleaned_path(output_dir: str, table: Table) -> str:
    return f"{output_dir}/{table.name}_cleaned"


def report_path(output_dir: str, table: Table) -> str:
    return f"{output_dir}/{table.name}_cleaning_report.json"


def invalid_ids_path(output_dir: str) -> str:
    return f"{output_dir}/invalid_patient_ids"


def clean_patients(raw_patients: DataFrame, text_strategy: str = "flag") -> Audited:
    """Deduplicate, impute missing values, parse both dates and drop rows with neither date."""
    return clean_table(raw_patients, dates=DATE_COLUMNS, text_strategy=text_strategy)


def clean_billing(raw_billing: DataFrame, text_strategy: str = "flag") -> Audited:
    """Deduplicate, impute and cap outliers per amount column. The total is not recomputed."""
    return clean_table(raw_billing, capped=AMOUNT_COLUMNS, text_strategy=text_strategy)


def run_cleaning(
    spark: SparkSession,
    patients_csv: str,
    billing_csv: str,
    output_dir: str,
    text_strategy: str = "flag",
) -> DataFrame:
    """Clean two CSV extracts, overwrite the job's outputs and return the reports in long format.

    Raises before writing anything if an extract is missing. Any malformed records are counted and
    quarantined with their source file and line. Bills with no matching cleaned patient are counted
    and their patient IDs saved, but they remain in the output.
    """
    scans = {}

    def scan_and_clean(
        table: Table, path: str, **options: Sequence[str]
    ) -> CleaningResult:
        scans[table.name] = scan_csv(spark, path, table.raw_schema)
        return prepare_cleaning(
            scans[table.name].rows, text_strategy=text_strategy, **options
        )

    patients, billing = run_concurrently(
        spark,
        [
            partial(scan_and_clean, PATIENTS, patients_csv, dates=DATE_COLUMNS),
            partial(scan_and_clean, BILLING, billing_csv, capped=AMOUNT_COLUMNS),
        ],
    )
    malformed_df = union_with_label(
        "dataset", {name: scan.malformed for name, scan in scans.items()}
    )

    def write_cleaned(
        table: Table, result: CleaningResult
    ) -> list[tuple[str, str, int]]:
        return result.save(partial(write_csv, folder=cleaned_path(output_dir, table)))

    def audit_orphans() -> Row:
        audit_path = invalid_ids_path(output_dir)
        return audit_references(
            billing.rows, patients.rows, "patient_id", audit_path
        ).first()

    patient_counts, billing_counts, orphan_audit, _ = run_concurrently(
        spark,
        [
            partial(write_cleaned, PATIENTS, patients),
            partial(write_cleaned, BILLING, billing),
            audit_orphans,
            partial(save_parquet, malformed_df, f"{output_dir}/{MALFORMED_RECORDS}"),
        ],
    )
    if not orphan_audit.passed:
        logger.warning(
            "%d cleaned bills name no cleaned patient", orphan_audit.orphan_rows
        )
    integrity = {
        "total_billing_records": orphan_audit.child_rows,
        "records_without_valid_patient": orphan_audit.orphan_rows,
        "invalid_patient_ids": orphan_audit.orphan_keys,
    }
    for table, report in (
        (
            PATIENTS,
            _build_nested_report(
                PATIENTS, patient_counts, dates_standardized=list(DATE_COLUMNS)
            ),
        ),
        (
            BILLING,
            _build_nested_report(
                BILLING, billing_counts, referential_integrity=integrity
            ),
        ),
    ):
        if count := scans[table.name].malformed_count:
            logger.warning("%d malformed %s records were set aside", count, table.name)
            report[MALFORMED_RECORDS] = count
        Location(spark, report_path(output_dir, table)).write_text(
            json.dumps(report, indent=2)
        )
    logger.info("Saved the cleaned extracts and their reports in %s", output_dir)
    return read_cleaning_reports(spark, output_dir)


def read_cleaning_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the saved reports as rows of dataset, measure, column name ('*' if none) and value."""
    rows = []
    for table in TABLES:
        report = json.loads(Location(spark, report_path(output_dir, table)).read_text())
        rows += [(table.name, *metric) for metric in _flatten_report(report)]
    schema = "dataset string, measure string, column_name string, value long"
    return create_local_dataframe(spark, rows, schema)


def _build_nested_report(
    table: Table, counts: Iterable[tuple[str, str, int]], **extra_actions: Any
) -> Report:
    metrics = defaultdict(dict)
    for measure, column_name, value in counts:
        metrics[measure][column_name] = value
    drop_counts = {
        name: metrics[name][WHOLE_ROW] for name in (DUPLICATES_REMOVED, UNDATED_DROPPED)
    }
    original_count = metrics[ORIGINAL_ROWS][WHOLE_ROW]
    removed_count = sum(drop_counts.values())
    imputed_counts = {
        fill_type: {name: count for name, count in metrics[fill_type].items() if count}
        for fill_type in (NUMBERS_FILLED, LABELS_FILLED)
    }
    return {
        "dataset": table.name,
        "original_rows": original_count,
        "cleaned_rows": original_count - removed_count,
        "removed_rows": removed_count,
        "actions": {
            **drop_counts,
            "missing_values_handled": imputed_counts,
            **{
                f"{OUTLIERS_CAPPED}_{name}": n
                for name, n in metrics[OUTLIERS_CAPPED].items()
            },
            **extra_actions,
        },
    }


def _flatten_report(report: Report) -> list[tuple[str, str, int]]:
    actions = report["actions"]
    table_metrics = {
        name: value for name, value in report.items() if isinstance(value, int)
    }
    table_metrics[DUPLICATES_REMOVED] = actions[DUPLICATES_REMOVED]
    if integrity := actions.get("referential_integrity"):
        for name in ("records_without_valid_patient", "invalid_patient_ids"):
            table_metrics[name] = integrity[name]

    metrics = [(measure, WHOLE_ROW, value) for measure, value in table_metrics.items()]
    for measure, column_counts in actions["missing_values_handled"].items():
        metrics += [(measure, name, value) for name, value in column_counts.items()]
    prefix = f"{OUTLIERS_CAPPED}_"
    return metrics + [
        (OUTLIERS_CAPPED, name.removeprefix(prefix), value)
        for name, value in actions.items()
        if name.startswith(prefix)
    ]
