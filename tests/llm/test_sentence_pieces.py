import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_ROWS, to_multiset
from wardledger.llm import queries
from wardledger.llm.arrays import Ragged
from wardledger.llm.chunk_table import ChunkCache, resolve_tokenizer_path
from wardledger.llm.sentence_pieces import decode_pieces, encode_pieces
from wardledger.llm.words import tokenize_whitespace


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> str:
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL, tokenizer_dir)


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    documents, model, tiny_batches
):
    fragments = [
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "word",
        "é",
        "日本",
        "🙂",
        "12",
        "</s>",
        "�",
    ]
    fuzz_rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n % 17)))
        for n in range(100, 500)
    ]
    reference = SentencePieceProcessor(model_file=model)
    ids = [(n, reference.encode(text or "")) for n, text in EDGE_CASE_ROWS + fuzz_rows]
    decoded_df = decode_pieces(
        encode_pieces(documents(*EDGE_CASE_ROWS, *fuzz_rows), model), model
    )
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (n, x, reference.decode(x) if x else "") for n, x in ids
    )


def test_decode_handles_null_ids_and_empty_input(table, documents, model):
    assert decode_pieces(table("ids array<int>", (None,), ([],)), model).collect() == [
        (None, ""),
        ([], ""),
    ]
    assert decode_pieces(encode_pieces(documents(), model), model).isEmpty()


def test_rejects_model_with_piece_spanning_whitespace(documents, model, tmp_path):
    piece = "of▁the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    with open(model, "rb") as original:
        (tmp_path / "phrases.model").write_bytes(original.read() + entry)
    with pytest.raises(ValueError, match="crosses white space"):
        encode_pieces(documents(), str(tmp_path / "phrases.model"))


def test_each_chunk_is_segmented_once_until_cache_is_full():
    segmented = []

    def segment(words: list[str]) -> Ragged:
        segmented.extend(words)
        return Ragged(
            np.array([len(x) for x in words], np.int32), np.arange(len(words) + 1)
        )

    cache = ChunkCache(segment, max_bytes=400)

    def encode(*texts: str) -> list:
        words = tokenize_whitespace(pa.array(texts, pa.large_string()))
        return cache.encode(words).lists().to_pylist()

    assert encode("a bb a", "", "bb") + encode("ccc a") == [[1, 2, 1], [], [2], [3, 1]]
    assert segmented == ["a", "bb", "ccc"]
    assert encode("a") == [[1]]
    assert segmented == ["a", "bb", "ccc", "a"]


def test_piece_round_trip_digests_match_sentencepiece(spark, medium_dir, corpus, model):
    reference = SentencePieceProcessor(model_file=model)

    def build_expected_row(document: dict) -> tuple:
        ids = reference.encode(document["text"])
        texts = ",".join(map(str, ids)), reference.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        return document["doc_id"], len(ids), *digests

    actual = queries.piece_round_trip(spark, medium_dir).collect()
    assert to_multiset(actual) == to_multiset(map(build_expected_row, corpus))
