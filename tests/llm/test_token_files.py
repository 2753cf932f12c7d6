import io
import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_ROWS, prose, to_multiset
from wardledger.llm import queries, task_files
from wardledger.llm.arrays import Ragged
from wardledger.llm.bit_packing import (
    BLOCK_IDS,
    PackedFile,
    pack,
    unpack,
    width_for,
    write_packed,
)
from wardledger.llm.byte_bpe import Encoder
from wardledger.llm.chunk_table import resolve_tokenizer_path
from wardledger.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> str:
    return resolve_tokenizer_path(queries.BYTE_BPE_TOKENIZER, tokenizer_dir)


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    reference = Tokenizer.from_file(path)
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


def test_bit_width_is_minimal_for_vocabulary_size():
    vocab_sizes = 1, 2, 3, 32_000, 50_257, 65_536, 65_537
    assert list(map(width_for, vocab_sizes)) == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="15 bits"):
        pack(np.array([1 << 15]), 15)


@pytest.mark.parametrize("width", range(1, 33))
def test_packed_bytes_match_little_endian_integer(width):
    ids = [(1 << width) - 1, *(random.Random(n).getrandbits(width) for n in range(20))]
    packed = pack(np.array(ids), width)
    assert len(packed) == 3 * width
    assert int.from_bytes(packed, "little") == sum(
        x << n * width for n, x in enumerate(ids)
    )
    assert unpack(packed, width)[: len(ids)].tolist() == ids


@pytest.mark.parametrize("total", [0, 5, 3 * BLOCK_IDS, 20 * BLOCK_IDS + 3])
def test_random_access_reads_only_required_blocks(total):
    class ReadTrackingStream(io.BytesIO):
        last_read = 0

        def read(self, size):
            self.last_read = size
            return super().read(size)

    ids = np.random.default_rng(0).integers(0, 1 << 13, total, np.int32)
    stream = ReadTrackingStream()
    doc_ids = pa.array([4, None])
    halves = np.array_split(ids, 2)
    batches = [
        (doc_ids[n : n + 1], Ragged.of_sizes(x, [len(x)])) for n, x in enumerate(halves)
    ]
    assert write_packed(stream, batches, 13) == total
    file = PackedFile(stream)
    assert file.doc_ids.to_pylist() == [4, None]
    assert file.documents(slice(1, 2)).values.tolist() == halves[1].tolist()
    for start in range(0, total + 1, 1024):
        stop = min(start + 1500, total)
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
        assert stream.last_read <= 2 * BLOCK_IDS * 13 // 8
    with pytest.raises(IndexError):
        file.ids(0, total + 1)
    with pytest.raises(ValueError, match="Not a whole file"):
        PackedFile(io.BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize("name", [queries.BYTE_BPE_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(tokenizer_dir, name):
    fragments = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "'s",
        "'",
    ]
    fragments += [
        ",",
        ".",
        "...",
        "word",
        "Z",
        "é",
        "à",
        "日本",
        "42",
        "!",
        "-(",
        "$$",
        "<|endoftext|>",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 12)) for n in range(5000)
    ]
    path = resolve_tokenizer_path(name, tokenizer_dir)
    encoded = Encoder(Path(path).read_text("utf-8")).encode(
        pa.array(texts, pa.large_string())
    )
    assert encoded.lists().to_pylist() == reference_token_ids(path, texts)


def test_encoding_is_exact_when_vocabulary_is_missing_a_byte(tokenizer):
    config = json.loads(Path(tokenizer).read_text("utf-8"))
    config["added_tokens"] = []
    config["model"] |= {"vocab": {"a": 0, "Ġ": 1, "Ġa": 2}, "merges": [["Ġ", "a"]]}
    texts = pa.array(["a b ab", " ba bb", "", " aa"], pa.large_string())
    encoded = Encoder(json.dumps(config)).encode(texts)
    assert encoded.lists().to_pylist() == [[0, 1, 2], [2, 1], [], [2, 0]]


def test_file_count_scales_with_corpus_size(spark, documents, tokenizer, tmp_path):
    rows = [(n, prose(n, 100)) for n in range(200)]
    write_token_files(
        documents(*rows), str(tmp_path), tokenizer, end_id=2, bytes_per_file=15_000
    )
    assert len(list(tmp_path.glob("*.ids"))) == 10
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [x.ids[:-1] for x in actual] == reference_token_ids(
        tokenizer, [text for _, text in rows]
    )
    assert [x.start for x in actual] == [
        0,
        *accumulate(x.n_tokens for x in actual[:-1]),
    ]


def test_edge_cases_form_sorted_contiguous_stream(
    spark, documents, tokenizer, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = EDGE_CASE_ROWS + [(n, prose(n, n % 9)) for n in range(200, 100, -1)]
    write_token_files(documents(*rows), str(tmp_path), tokenizer, end_id=2)
    assert len(list(tmp_path.glob("*.ids"))) == 4

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected_ids = reference_token_ids(tokenizer, [text or "" for _, text in rows])
    assert to_multiset((x.doc_id, x.ids) for x in actual) == to_multiset(
        (row[0], [*token_ids, 2]) for row, token_ids in zip(rows, expected_ids)
    )
    assert [x.doc_id for x in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [x.start for x in actual] == [
        0,
        *accumulate(x.n_tokens for x in actual[:-1]),
    ]


def test_empty_input_produces_empty_stream(spark, documents, tokenizer, tmp_path):
    write_token_files(documents(), str(tmp_path), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_publish_is_atomic_and_idempotent_on_retry(spark, tmp_path):
    output_dir = task_files.ensure_empty_dir(spark, str(tmp_path))
    with pytest.raises(InterruptedError), task_files.publish(
        output_dir, "part.ids"
    ) as out:
        out.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*.ids"))
    for _ in range(2):
        with task_files.publish(output_dir, "part.ids") as out:
            out.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.ids")] == [b"whole"]


def test_token_file_round_trip_matches_reference_tokenizer(
    spark, medium_dir, corpus, tokenizer
):
    corpus = sorted(corpus, key=lambda row: row["doc_id"])
    texts = [row["text"] for row in corpus]
    ids = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(tokenizer, texts)
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row["doc_id"], n, len(x), zlib.crc32(x))
        for row, n, x in zip(corpus, starts, ids)
    ]
    assert to_multiset(
        queries.token_file_round_trip(spark, medium_dir).collect()
    ) == to_multiset(expected)
