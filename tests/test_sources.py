"""Test rejected-row output, SQL execution and scratch storage. All test data is synthetic."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_rows, collect_rows
from wardledger.queries import integrity
from wardledger.schemas import BILLING, PATIENTS
from wardledger.sources.files import Location
from wardledger.sources.scratch import (
    IterationCheckpoint,
    materialize,
    get_shared_dir,
    temporary,
)
from wardledger.sources.sql import run_sql


def test_rejected_bills_and_invalid_ids_are_saved(spark, awkward_dir, tmp_path):
    validated_df = integrity.foreign_key_enforce(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/billing/verdict=rejected")
    assert_rows(
        rejected_df, collect_rows(validated_df.where("NOT accepted").drop("accepted"))
    )

    integrity.integrity_report(spark, awkward_dir, str(tmp_path))
    saved_ids = spark.read.parquet(f"{tmp_path}/invalid_patient_ids").select(
        "patient_id"
    )
    assert_rows(
        saved_ids, [(None,), *collect_rows(rejected_df.select("patient_id").distinct())]
    )


def test_sql_binds_parameters_and_raises_on_invalid_query(spark, table):
    tables = {"wards": table("name string", ("North",), ("South",))}
    result_df = run_sql(
        spark, "SELECT * FROM wards WHERE name = :name", tables, {"name": "South"}
    )
    assert_rows(result_df, [("South",)])
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT beds FROM wards", tables)


@pytest.fixture
def contents(table):
    """Return a factory for one named patient and bills from (bill_id, patient_id) pairs."""

    def build(name: str, *id_pairs: tuple) -> list:
        patient = ("P1", name, 70, None, "", date(2024, 3, 5), None, "North ")
        bills = [
            (*id_pair, Decimal("-0.01"), None, None, "Paid", None)
            for id_pair in id_pairs
        ]
        return [table(PATIENTS.schema, patient), table(BILLING.schema, *bills)]

    return build


def test_iteration_checkpoint_deletes_previous_files(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.save(spark.range(3))
    assert checkpoint.save(first_df.where("id > 0")).count() == 2
    assert not Location(spark, first_df.inputFiles()[0]).exists()


def test_intermediate_tables_use_shared_dir(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert str(Location(spark, file)).startswith(
        str(Location(spark, get_shared_dir(spark)))
    )
    with temporary(spark, spark.range(3)) as df:
        [file, *_] = df.inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
