import os

import pyarrow.parquet as pq
import pytest

from wardledger.llm import batches
from wardledger.sources.shipping import ship_library


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_library(spark)


@pytest.fixture(scope="session")
def corpus(medium_dir) -> list[dict]:
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(table):
    """Build documents from (ID, text) rows, adding columns that collide with internal names."""
    extra_cols = "result row ids spans score variant group kept text_hash leaks _salt _key0".split()
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} int" for name in extra_cols)]
    )
    return lambda *rows: table(
        schema, *[(*row, *[7] * len(extra_cols)) for row in rows]
    ).coalesce(3)


@pytest.fixture
def tiny_batches(settings, monkeypatch):
    """Shrink Arrow batches, and sub-batches split in this process, to test batch boundaries."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    monkeypatch.setattr(batches, "PORTION_BYTES", 64)
