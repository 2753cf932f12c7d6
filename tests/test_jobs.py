"""End-to-end tests for the batch jobs on CSV input. Both extracts are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from wardledger.analytics.reports import build_standard_reports
from wardledger.cli import main
from wardledger.plans.cleaning import cleaned_path, run_cleaning
from wardledger.plans.end_to_end import run_end_to_end
from wardledger.plans.loading import load_summary, run_loader
from wardledger.plans.reporting import run_reports
from wardledger.plans.screening import LoadError
from wardledger.queries.shared_sql import (
    CLEANING_CTES,
    AMOUNTS_AS_DOUBLE_SQL,
    LOADING_CTES,
)
from wardledger.queries.support import read_raw_tables, read_stored_tables, with_doubles
from wardledger.schemas import TABLES
from wardledger.sources.csv_files import read_csv, write_csv
from wardledger.sources.store import TableStore

PATIENTS_CSV = """\
patient_id,name,age,gender,diagnosis,admission_date,discharge_date,ward
P1,"Voss, Ada",70,Female,Flu,2024-01-05,01/09/2024,North
P1,"Voss, Ada",70.0,Female,Flu,2024-01-05,01/09/2024,North
P2,Eli Ek,N/A,,Gout,05-Feb-24,,North
P3,Undated,40,Male,Flu,soon,,South
"""
BILLING_CSV = """\
bill_id,patient_id,treatment_cost,medication_cost,total_amount,payment_status,insurance_provider
B1,P1,100,10,110,Pending,Acme
B2,P1,200,20,220,Insurance Claimed,None
B3,P3,300,,330,Paid,Acme
B4,,400,40,440,Paid,Acme
B5,P1,5000,50,5050,Paid,Acme
"""


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Return the header followed by the data rows of all CSV files, in file name order."""
    rows_per_file = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return [rows_per_file[0][0], *[row for _, *rows in rows_per_file for row in rows]]


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> list[str]:
    folder = tmp_path_factory.mktemp("raw extracts")
    (folder / "patients.csv").write_text(PATIENTS_CSV)
    (folder / "billing.csv").write_text(BILLING_CSV)
    return [str(folder / "patients.csv"), str(folder / "billing.csv")]


@pytest.fixture(scope="module")
def output(spark, extracts, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("all output")
    main(["run", *extracts, str(folder)])
    return folder


def test_pipeline_writes_cleaned_csv_files(output):
    assert sorted(read_csv_rows(output / "cleaned/patients_cleaned")[1:]) == [
        [
            "P1",
            "Voss, Ada",
            "70.0",
            "Female",
            "Flu",
            "2024-01-05",
            "2024-01-09",
            "North",
        ],
        ["P2", "Eli Ek", "55.0", "Unknown", "Gout", "2024-02-05", "", "North"],
    ]
    bills = sorted(read_csv_rows(output / "cleaned/billing_cleaned")[1:])
    assert bills[4] == ["B5", "P1", "700.0", "50.0", "770.0", "Paid", "Acme"]


def test_pipeline_writes_cleaning_report_and_orphan_audit(spark, output):
    assert json.loads(
        (output / "cleaned/billing_cleaning_report.json").read_text()
    ) == {
        "dataset": "billing",
        "original_rows": 5,
        "cleaned_rows": 5,
        "removed_rows": 0,
        "actions": {
            "duplicates_removed": 0,
            "undated_rows_dropped": 0,
            "missing_values_handled": {
                "numeric_filled_median": {"medication_cost": 1},
                "categorical_filled": {"patient_id": 1, "insurance_provider": 1},
            },
            "outliers_capped_treatment_cost": 1,
            "outliers_capped_medication_cost": 0,
            "outliers_capped_total_amount": 1,
            "referential_integrity": {
                "total_billing_records": 5,
                "records_without_valid_patient": 2,
                "invalid_patient_ids": 2,
            },
        },
    }
    invalid_ids_df = spark.read.parquet(str(output / "cleaned/invalid_patient_ids"))
    assert sorted(collect_rows(invalid_ids_df)) == [("P3", 1), ("Unknown", 1)]


def test_pipeline_writes_reports_and_charts(output):
    assert read_csv_rows(output / "reports/avg_cost_by_diagnosis")[1:] == [
        ["Flu", "333.33", "366.67"]
    ]
    assert len(list((output / "reports").iterdir())) == 8
    assert len(list((output / "charts").iterdir())) == 5


def test_pipeline_resumes_from_saved_output(spark, output):
    store = run_end_to_end(spark, "absent", "absent", str(output), first_stage="load")
    assert store.read("billing").count() == 3


def test_cli_runs_individual_jobs(spark, output, table, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    input_paths = [
        f"{output}/cleaned/patients_cleaned",
        f"{output}/cleaned/billing_cleaned",
    ]
    with pytest.raises(LoadError, match="'billing': 2"):
        main(["load-strictly", *input_paths, store_path])
    main(["append", *input_paths, store_path])
    assert "|billing   |3 " in capsys.readouterr().out
    main(["load", *input_paths, store_path])
    assert "orphan" in capsys.readouterr().out

    main(["export", store_path, "jdbc:derby:memory:exported;create=true"])
    assert "1100.00" in capsys.readouterr().out

    table("patient_id string", ("P1",)).write.parquet(f"{tmp_path}/requests")
    main(["erase", store_path, f"{tmp_path}/requests"])
    main(
        [
            "sql",
            store_path,
            "SELECT name FROM patients",
            "--save-to",
            f"{tmp_path}/names",
        ]
    )
    assert read_csv_rows(tmp_path / "names") == [["name"], ["Eli Ek"]]

    capsys.readouterr()
    main(["retired", store_path])
    assert "/data/patients-" in capsys.readouterr().out


def test_missing_input_fails_job_before_writing(spark, extracts, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run_cleaning(
            spark, extracts[0], str(tmp_path / "absent.csv"), str(tmp_path / "output")
        )
    assert list(tmp_path.iterdir()) == []


def test_failed_stage_stops_downstream_stages(spark, extracts, tmp_path):
    with pytest.raises(FileNotFoundError, match="patients_cleaned"):
        run_end_to_end(spark, *extracts, str(tmp_path), first_stage="load")
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_saved_reports_preserve_header_and_row_order(
    spark, data_dir, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = read_stored_tables(spark, data_dir)
    run_reports(*tables, str(tmp_path))
    for name, report_df in build_standard_reports(*tables).items():
        rows = [
            ["" if value is None else str(value) for value in row]
            for row in collect_rows(report_df)
        ]
        assert read_csv_rows(tmp_path / name) == [report_df.columns, *rows]


def test_end_to_end_output_matches_reference_sql(spark, small_dir, tmp_path):
    paths = [f"{tmp_path}/{table.name}" for table in TABLES]
    for df, path in zip(read_raw_tables(spark, small_dir), paths):
        write_csv(df, path)
    store = run_end_to_end(spark, *paths, str(tmp_path))
    folder = f"{tmp_path}/cleaned"
    cleaned_dfs = [
        read_csv(spark, cleaned_path(folder, table), table.staged_schema)
        for table in TABLES
    ]
    outcome_counts_sql = (
        "SELECT outcome, count(*) AS row_count FROM judged_{} GROUP BY ALL"
    )
    results = {
        "FROM cleaned_cases": cleaned_dfs[0],
        "FROM cleaned_bills": cleaned_dfs[1],
        "FROM loaded_patients": store.read("patients"),
        f"SELECT * REPLACE ({AMOUNTS_AS_DOUBLE_SQL}) FROM loaded_bills": store.read(
            "billing"
        ),
        " UNION ALL ".join(map(outcome_counts_sql.format, ["patients", "bills"])): (
            load_summary(store).select("outcome", "row_count")
        ),
    }
    staging_ctes = "staged_patients AS (FROM cleaned_cases), staged_billing AS (FROM cleaned_bills)"
    for statement, df in results.items():
        with_clause = f"WITH {CLEANING_CTES}, {staging_ctes}, {LOADING_CTES}"
        assert_matches_sql(with_doubles(df), f"{with_clause} {statement}", small_dir)


def test_cleaning_and_loading_accept_short_rows_and_quarantine_malformed_rows(
    spark, tmp_path
):
    patients_path = tmp_path / "patients.csv"
    billing_path = tmp_path / "billing.csv"
    header = "admission_date,patient_id,age,name,gender,diagnosis,discharge_date,ward"
    lines = [
        header,
        "2024-01-05,P1",
        "2024-01-05,P2,old",
        ',P3,1,"Cut',
        "2024-01-06,P4,4",
    ]
    patients_path.write_text("\n".join(lines))
    billing_path.write_text(BILLING_CSV)
    expected_malformed = [(f"file:{patients_path}", 3), (f"file:{patients_path}", 4)]

    report_df = run_cleaning(
        spark, str(patients_path), str(billing_path), str(tmp_path / "cleaned")
    )
    expected_metrics = {
        ("patients", "cleaned_rows", "*", 2),
        ("patients", "malformed_records", "*", 2),
    }
    assert expected_metrics < set(collect_rows(report_df))
    malformed_df = spark.read.parquet(str(tmp_path / "cleaned/malformed_records"))
    assert_rows(malformed_df.select("file_name", "line_no"), expected_malformed)

    summary_df = run_loader(
        spark, str(patients_path), str(billing_path), str(tmp_path / "store")
    )
    outcomes_df = summary_df.where("table_name = 'patients'").select(
        "outcome", "row_count"
    )
    assert_rows(outcomes_df, [("loaded", 2), ("malformed", 2)])
    malformed_df = TableStore(spark, str(tmp_path / "store")).read("malformed_records")
    assert_rows(malformed_df.select("file_name", "line_no"), expected_malformed)
