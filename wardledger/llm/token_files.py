"""Corpus storage as a single stream of bit-packed token ids, split into files in `doc_id` order."""

import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardledger.llm import task_files
from wardledger.llm.arrays import Ragged, iter_chunk_slices
from wardledger.llm.batches import iter_document_chunks, select_id_and_text
from wardledger.llm.bit_packing import (
    INDEX_BYTES_PER_DOCUMENT,
    PackedFile,
    width_for,
    write_packed,
)
from wardledger.llm.byte_bpe import shared_encoder

EXTENSION = ".ids"
MANIFEST = "manifest.parquet"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    bytes_per_file: int = 512 << 20,
) -> None:
    """Tokenize each text, append the EOS token `end_id`, and write to a new or empty directory.

    Every row is a document, including duplicates; a null or empty text yields only the EOS token.
    Rows are sorted by `doc_id` (nulls last), then by text hash. Each task writes one file in the
    `bit_packing` format, covering at most `bytes_per_file` of text on average. `manifest.parquet`
    is written last and lists each `file` with its `n_tokens` and its `start` offset in the full
    stream. The manifest is empty if the input is empty.
    """
    spark = documents.sparkSession
    output_dir = task_files.ensure_empty_dir(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    bit_width = width_for(
        max(shared_encoder(tokenizer_bc.value).vocabulary_size, end_id + 1)
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (
                rows["doc_id"],
                _append_eos(shared_encoder(tokenizer_bc.value).encode(texts), end_id),
            )
            for rows, texts in iter_document_chunks(batches)
        )
        if first_chunk := next(chunks, None):
            file_name = task_files.partition_file_name(EXTENSION)
            with task_files.publish(output_dir, file_name) as out:
                token_count = write_packed(out, chain([first_chunk], chunks), bit_width)
            yield pa.record_batch({"file": [file_name], "n_tokens": [token_count]})

    sorted_documents = _partition_for_output(
        select_id_and_text(documents), bytes_per_file
    )
    manifest = sorted_documents.mapInArrow(write_file, "file string, n_tokens long")
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{output_dir}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the full stream, `n_tokens` and `ids`.

    `ids` is an array or, if `as_bytes` is set, a binary column of little-endian uint32 values.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    input_dir = task_files.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(f"{input_dir}/{entry['file']}") as stream:
                file = PackedFile(stream)
                if file.bounds[-1] != entry["n_tokens"]:
                    raise ValueError(
                        f"{entry['file']} doesn't match the manifest of {input_dir}"
                    )
                for rows in iter_chunk_slices(file.bounds, _IDS_PER_BATCH):
                    yield _documents(file, rows, entry["start"], as_bytes)

    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_files, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _partition_for_output(texts: DataFrame, bytes_per_file: int) -> DataFrame:
    """Range-partition into one sorted partition per file, beyond the shuffle default if needed.

    A task holds its file's entire index in memory, so file size must not grow with the corpus.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + INDEX_BYTES_PER_DOCUMENT
    file_count = math.ceil(
        (texts.agg(F.sum(row_bytes)).first()[0] or 0) / bytes_per_file
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    if file_count > int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return texts.repartitionByRange(file_count, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _append_eos(ids: Ragged, end_id: int) -> Ragged:
    return Ragged.of_sizes(np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1)


def _documents(
    file: PackedFile, rows: slice, file_start: int, as_bytes: bool
) -> pa.RecordBatch:
    ids = file.documents(rows)
    ids = ids.with_values(ids.values.astype("<i4"))
    return pa.record_batch(
        {
            "doc_id": file.doc_ids[rows],
            "start": file_start + file.bounds[rows],
            "n_tokens": ids.sizes,
            "ids": ids.binaries.cast(pa.binary()) if as_bytes else ids.lists(),
        }
    )
