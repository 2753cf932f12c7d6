"""SentencePiece encoding and decoding, with encodings cached per normalized word."""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardledger.llm.arrays import Ragged
from wardledger.llm.batches import iter_document_chunks, select_id_and_text
from wardledger.llm.chunk_table import ChunkCache
from wardledger.llm.words import split_at_offsets

# SentencePiece's whitespace marker.
MARKER = "▁"
_CROSSES_MARKER = re.compile(f"[^{MARKER}]{MARKER}")
# Protobuf for `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }`.
# Appending it to a serialized model overrides only these two settings.
_KEEP_MARKERS = b"\x1a\x04\x18\x00\x20\x00"
_TABLE_BYTES = 40 << 20


def encode_pieces(
    documents: DataFrame, model_path: str, decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates and null ids.

    The ids match the sentencepiece library's encoding of the full text, without BOS/EOS tokens or
    sampling. Null or empty texts have no tokens. If `decoded` is set, the same pass adds the `text`
    column that `decode_pieces` would produce. Models with pieces that span multiple words are
    rejected. The model file is read on the driver and broadcast to the executors.
    """
    model = Path(model_path).read_bytes()
    processor = _load_processor(model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if multiword_piece := next(filter(_CROSSES_MARKER.search, pieces), None):
        raise ValueError(
            f"The piece {multiword_piece!r} of {model_path} crosses white space"
        )
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = _load_processor(model_bc.value).normalize
        cache = _get_word_cache(model_bc.value)
        for rows, texts in iter_document_chunks(batches):
            normalized = Ragged.of_bytes(
                pa.array(map(normalize, texts.to_pylist()), pa.large_string())
            )
            ids = cache.encode(
                split_at_offsets(normalized, _find_word_starts(normalized.values))
            )
            result = pa.record_batch({"doc_id": rows["doc_id"], "ids": ids.lists()})
            yield (
                result.append_column("text", _decode(model_bc.value, ids))
                if decoded
                else result
            )

    schema = "doc_id long, ids array<int>" + (", text string" if decoded else "")
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into the `text` column. Null or empty `ids` decode to an empty string."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(model_bc.value, Ragged.of_lists(ids))

    return encoded.withColumn("text", decode("ids"))


def _decode(model: bytes, ids: Ragged) -> pa.Array:
    decode = _load_processor(model).decode
    return pa.array(
        [decode(row.tolist()) if len(row) else "" for row in ids], pa.string()
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of markers. A run may be one piece, so it is not split."""
    first, second, third = MARKER.encode()
    offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return offsets[np.diff(offsets, prepend=-len(data)) != len(MARKER.encode())]


@lru_cache(maxsize=2)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _get_word_cache(model: bytes) -> ChunkCache:
    """Create an encoding cache for normalized words, preserving their whitespace markers."""
    processor = _load_processor(model + _KEEP_MARKERS)

    def encode_words(words: list[str]) -> Ragged:
        ids = processor.encode(words, num_threads=1)
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))

    return ChunkCache(encode_words, _TABLE_BYTES)
