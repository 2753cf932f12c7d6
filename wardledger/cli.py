"""Command-line interface: `python -m wardledger <job> ...`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import wardledger
from wardledger.operators.cleaning import TEXT_STRATEGIES
from wardledger.plans import loading, maintenance
from wardledger.plans.cleaning import run_cleaning
from wardledger.plans.end_to_end import STAGES, run_end_to_end
from wardledger.plans.reporting import run_insights, run_reports
from wardledger.plans.screening import LoadError
from wardledger.schemas import TABLES
from wardledger.session import build_session
from wardledger.sources.csv_files import read_csv, write_csv
from wardledger.sources.jdbc import Database
from wardledger.sources.sql import run_sql
from wardledger.sources.store import TableStore

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 200
_PATH_ARG_HELP = {
    "patients": "CSV file or folder of patients",
    "billing": "CSV file or folder of bills",
    "store": "folder of the stored tables",
    "requests": "Parquet table with a column patient_id",
    "output": "folder for the results",
}


def _read_stored_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    store = TableStore(spark, store_dir)
    return {table.name: store.read(table.name) for table in TABLES}


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean two raw extracts, and report what was changed."""
    paths = args.patients, args.billing, args.output
    return run_cleaning(spark, *paths, text_strategy=args.fill_text)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the stored tables with a cleaned batch, or resume an interrupted load."""
    return loading.run_loader(spark, args.patients, args.billing, args.store)


def _load_strictly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Like load, but fail and change nothing if any row can't be loaded."""
    paths = zip(TABLES, (args.patients, args.billing))
    batch = [read_csv(spark, path, table.staged_schema) for table, path in paths]
    results = loading.replace_strictly(TableStore(spark, args.store), *batch)
    if violations := {
        row.table_name: row.violations for row in results.collect() if row.violations
    }:
        raise LoadError(
            f"Nothing was loaded, because of these numbers of faulty rows: {violations}"
        )
    return results


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new patients and bills from a cleaned batch to the stored tables."""
    store = TableStore(spark, args.store)
    loading.append_delivery(
        store, *loading.csv_delivery(spark, args.patients, args.billing)
    )
    return loading.stored_row_counts(store)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the eight standard reports as CSV."""
    return run_reports(**_read_stored_tables(spark, args.store), output_dir=args.output)


def _insights(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the chart data for the executive report."""
    return run_insights(
        **_read_stored_tables(spark, args.store), output_dir=args.output
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, load, report and compute the insights, in that order."""
    paths = args.patients, args.billing, args.output
    store = run_end_to_end(spark, *paths, first_stage=args.start_at)
    return loading.load_summary(store)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a Spark SQL statement against the patients and billing tables."""
    result = run_sql(spark, args.statement, _read_stored_tables(spark, args.store))
    return (
        write_csv(result, args.save_to, mode="errorifexists")
        if args.save_to
        else result
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the stored tables to a relational database, replacing its rows."""
    options = json.loads(args.options.read_text()) if args.options else {}
    database = Database(spark, args.url, options)
    tables = _read_stored_tables(spark, args.store)
    database.create_tables()
    database.replace_contents(**tables)
    return database.totals()


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove the requested patients and their bills from the stored tables."""
    store = TableStore(spark, args.store)
    maintenance.erase_patients(store, spark.read.parquet(args.requests))
    return loading.stored_row_counts(store)


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the store's folders that are no longer needed."""
    for folder in TableStore(spark, args.store).retired_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wardledger", description=wardledger.__doc__)
    parser.add_argument("--master", help="Spark master; by default the configured one")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return command

    clean = add_command("clean", _clean, "patients", "billing", "output")
    clean.add_argument(
        "--fill-text",
        choices=list(TEXT_STRATEGIES),
        default="flag",
        help="fill gaps in text with 'Unknown' or with the most frequent value",
    )
    add_command("load", _load, "patients", "billing", "store")
    add_command("load-strictly", _load_strictly, "patients", "billing", "store")
    add_command("append", _append, "patients", "billing", "store")
    add_command("report", _report, "store", "output")
    add_command("insights", _insights, "store", "output")
    run = add_command("run", _run, "patients", "billing", "output")
    run.add_argument(
        "--start-at", choices=STAGES, default=STAGES[0], help="skip earlier stages"
    )
    sql = add_command("sql", _sql, "store")
    sql.add_argument("statement")
    sql.add_argument("--save-to", help="a new folder for the whole result, as CSV")
    export = add_command("export", _export, "store")
    export.add_argument("url", help="JDBC URL")
    export.add_argument(
        "--options", type=Path, help="JSON file with user, password and the like"
    )
    add_command("erase", _erase, "store", "requests")
    add_command("retired", _retired, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its summary. Exceptions propagate, giving a non-zero exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(wardledger.__name__).setLevel(logging.INFO)
    summary = args.job(build_session(args.master), args)
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)
