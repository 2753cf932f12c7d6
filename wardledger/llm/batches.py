"""Helpers for running vectorized code on Spark's Arrow batches in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.arrays import Ragged, iter_chunk_slices

# Text is processed in chunks of this many bytes to keep intermediate arrays small.
PORTION_BYTES = 2 << 20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield each chunk's row slice and texts. Texts are never split, and nulls become empty."""
    texts = column.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    for row_slice in iter_chunk_slices(Ragged.of_bytes(texts).bounds, PORTION_BYTES):
        yield row_slice, texts[row_slice]


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield a task's rows in chunks, each with its `text` column from `iter_text_chunks`."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            yield batch[row_slice], texts


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF, returning one value per row."""

    @F.arrow_udf(return_type)
    def map_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for _, texts in iter_text_chunks(column)])

    return map_chunks(F.col("text").cast("string"))


def map_documents(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Select `doc_id` and the flattened fields of a struct column."""
    return documents.select("doc_id", struct_col.alias("result")).select(
        "doc_id", "result.*"
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or buffered and buffered[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)
