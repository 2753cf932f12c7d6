"""End-to-end pipeline, from raw extracts to saved reports and chart data."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardledger.plans.cleaning import cleaned_path, run_cleaning
from wardledger.plans.loading import run_loader
from wardledger.plans.reporting import run_insights, run_reports
from wardledger.schemas import BILLING, PATIENTS, TABLES
from wardledger.sources.store import TableStore

STAGES = ("clean", "load", "report", "insights")


@dataclass(frozen=True)
class Workspace:
    """Output paths for each pipeline stage."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def charts(self) -> str:
        return f"{self.root}/charts"


def run_end_to_end(
    spark: SparkSession,
    patients_csv: str,
    billing_csv: str,
    output_dir: str,
    first_stage: str = "clean",
) -> TableStore:
    """Run the pipeline from `first_stage` and return the store. Stop at the first failure.

    Stages exchange data only through their saved outputs, so a run can resume from any stage.
    """
    if first_stage not in STAGES:
        raise ValueError(f"Unknown stage {first_stage!r}; choose from {list(STAGES)}")
    stages_to_run = STAGES[STAGES.index(first_stage) :]
    workspace = Workspace(output_dir)

    if "clean" in stages_to_run:
        run_cleaning(spark, patients_csv, billing_csv, workspace.cleaned)
    if "load" in stages_to_run:
        cleaned_paths = [cleaned_path(workspace.cleaned, table) for table in TABLES]
        run_loader(spark, *cleaned_paths, workspace.store)

    store = TableStore(spark, workspace.store)
    patients = store.read(PATIENTS.name)
    billing = store.read(BILLING.name)
    if "report" in stages_to_run:
        run_reports(patients, billing, workspace.reports)
    run_insights(patients, billing, workspace.charts)
    return store
