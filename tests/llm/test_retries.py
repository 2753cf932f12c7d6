"""Retrying tasks that fail midway must not change results or output files."""

import multiprocessing
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.texts import replace_random_words, prose, to_multiset
from wardledger.llm import queries
from wardledger.llm.chunk_table import resolve_tokenizer_path
from wardledger.llm.near_duplicates import group_near_duplicates
from wardledger.llm.search import build_index, search
from wardledger.llm.token_files import read_token_files, write_token_files
from wardledger.llm.warc import read_warc, write_warc
from wardledger.session import build_session
from wardledger.sources.scratch import materialize
from wardledger.sources.shipping import ship_library
from wardledger.sources.tables import create_local_dataframe

Job = Callable[[DataFrame, str], DataFrame]


def archives(documents: DataFrame, folder: str) -> DataFrame:
    write_warc(
        documents.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"), folder
    )
    records_df = read_warc(documents.sparkSession, folder)
    return records_df.select("page_id", "refers_to", "payload_digest")


def token_files(documents: DataFrame, folder: str) -> DataFrame:
    write_token_files(
        documents, folder, resolve_tokenizer_path(queries.BYTE_BPE_TOKENIZER), end_id=2
    )
    return read_token_files(documents.sparkSession, folder)


def groups(documents: DataFrame, folder: str) -> DataFrame:
    return group_near_duplicates(documents)


def hits(documents: DataFrame, folder: str) -> DataFrame:
    return search(build_index(documents), documents.toDF("query_id", "text"), k=3)


def run_with_and_without_losses(job: Job, folder: str) -> list:
    """Return baseline and fault-injected results. Each killed task leaves a `.lost` file in `folder`."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[2,4]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    ship_library(spark)

    def crash_on_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and task_context.attemptNumber() == 0:
                open(f"{folder}/{task_context.taskAttemptId()}.lost", "x").close()
                os._exit(1)
            yield batch

    rows = [(n, replace_random_words(prose(n % 10, 200), n, n % 3)) for n in range(60)]
    baseline_df = materialize(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(2)
    )
    inputs = {
        "steady": baseline_df,
        "shaky": baseline_df.mapInArrow(crash_on_first_attempt, baseline_df.schema),
    }
    return [
        to_multiset(job(df, f"{folder}/{name}").collect())
        for name, df in inputs.items()
    ]


@pytest.fixture(scope="module")
def other_process():
    """Provide a process for a separate Spark session, since the shared one does not retry tasks."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize("job", [archives, token_files, groups, hits])
def test_task_retries_are_idempotent(other_process, tokenizer_dir, tmp_path, job):
    baseline_rows, retried_rows = other_process.submit(
        run_with_and_without_losses, job, str(tmp_path)
    ).result()
    assert list(tmp_path.glob("*.lost"))
    assert baseline_rows.total() >= 60
    assert retried_rows == baseline_rows
