"""Streaming ingestion of raw bills: CSV parsing and data cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.cleaning import get_fences, get_medians
from wardledger.operators.imputation import fill_numbers, impute_flag
from wardledger.operators.missing import normalize_missing
from wardledger.operators.outliers import clamp_columns, column_quartiles
from wardledger.schemas import AMOUNT_COLUMNS, BILLING
from wardledger.sources.csv_lines import parse_lines
from wardledger.sources.store import Append, TableUpdates, TableStore
from wardledger.streaming.job import StreamJob
from wardledger.streaming.state import deduplicate_stream

INGESTED_BILLS = "ingested_bills"
MALFORMED_LINES = "malformed_lines"
CLEANED_BILLS = "cleaned_bills"


def csv_ingest_job(lines: DataFrame) -> StreamJob:
    """Append parsed billing rows to `ingested_bills` and raw invalid lines to `malformed_lines`."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> TableUpdates:
        valid, malformed = store.write_apart(
            INGESTED_BILLS, batch_df, ~F.col("malformed")
        )
        return {
            INGESTED_BILLS: Append(
                valid.showing("file_name", "line_no", *BILLING.columns)
            ),
            MALFORMED_LINES: Append(malformed.showing("file_name", "line_no", "line")),
        }

    return StreamJob("csv_ingest", parse_lines(lines, BILLING), process_batch)


def ingest_summary(store: TableStore) -> DataFrame:
    """Return the stored row count, malformed row count and total stored amount for each file."""
    stored = store.read(INGESTED_BILLS).select(
        "file_name", "total_amount", F.lit(True).alias("ok")
    )
    malformed = store.read(MALFORMED_LINES).select(
        "file_name", F.lit(False).alias("ok")
    )
    return (
        stored.unionByName(malformed, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("ok").alias("stored_rows"),
            F.count_if(~F.col("ok")).alias("malformed_rows"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def clean_billing_job(raw_billing: DataFrame, stored_billing: DataFrame) -> StreamJob:
    """Deduplicate raw bills, impute missing values, cap outliers and append to `cleaned_bills`.

    Quartiles are precomputed from the stored bills because the stream is unbounded.
    """
    quartiles = column_quartiles(stored_billing, AMOUNT_COLUMNS)

    def process_batch(store: TableStore, batch_df: DataFrame) -> TableUpdates:
        imputed_df = fill_numbers(
            impute_flag(batch_df).rows, get_medians(quartiles)
        ).rows
        return {
            CLEANED_BILLS: Append(clamp_columns(imputed_df, get_fences(quartiles)).rows)
        }

    return StreamJob(
        "clean_billing",
        deduplicate_stream(normalize_missing(raw_billing)),
        process_batch,
    )
