"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import io
import struct

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS, prose, to_multiset
from wardledger.llm import queries
from wardledger.llm.warc import read_warc, write_warc
from wardledger.llm.warc_format import (
    MAX_DICTIONARY_BYTES,
    FrameReader,
    WarcError,
    parse_record,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
SAMPLE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date:\r\n"
    b" 2024-01-02T03:04:05Z\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def expected_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    records = []
    for page_id, payload in payloads:
        matching_ids = [n for n, other in payloads if other == payload]
        earlier_ids = [
            n for n in matching_ids if None not in (n, page_id) and n < page_id
        ]
        original_id = (
            min(earlier_ids) if earlier_ids and len(payload) >= min_bytes else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if original_id is None else "revisit"
        records.append((page_id, len(payload), digest, record_type, original_id))
    return records


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_round_trip_preserves_edge_case_pages(
    spark, table, tmp_path, as_if_large, min_bytes
):
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: forged",
        "http://example.com/é",
    ]
    html_rows = EDGE_CASE_ROWS + [(n, "one") for n in range(100, 160)] + [(None, "one")]
    pages = [(n, urls[i % 4], html) for i, (n, html) in enumerate(html_rows)]
    pages += [(70, None, SAMPLE_RECORD.decode())]
    df = table(PAGES_SCHEMA, *pages).withColumns(
        dict.fromkeys(["payload", "original"], F.lit(7))
    )
    output_dir = str(tmp_path / "a b%20c")
    assert write_warc(df, output_dir, min_bytes).agg(F.sum("records")).first()[
        0
    ] == len(pages)

    records = read_warc(spark, output_dir).collect()
    assert to_multiset(
        [x[name] for name in SUMMARY_COLUMNS] for x in records
    ) == to_multiset(expected_records(pages, min_bytes))
    payloads = {x.record_id: bytes(x.payload).decode() for x in records}
    restored = [
        (x.page_id, payloads[x.refers_to_record or x.record_id]) for x in records
    ]
    assert to_multiset(restored) == to_multiset((n, html or "") for n, _, html in pages)
    with pytest.raises(FileExistsError):
        write_warc(df, output_dir)


def test_archive_has_dictionary_followed_by_one_frame_per_record(
    spark, table, tmp_path
):
    pages = [
        (n, f"http://example.com/{n}", f"<p>{prose(n, 200)}</p>") for n in range(100)
    ]
    write_warc(table(PAGES_SCHEMA, *pages).coalesce(1), str(tmp_path))
    (archive,) = (file.read_bytes() for file in tmp_path.iterdir())
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    for record in read_warc(spark, str(tmp_path)).collect():
        frame = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[record.offset :]
        )
        assert frame.startswith(b"WARC/1.1\r\n")
        assert frame.endswith(pages[record.page_id][2].encode() + b"\r\n\r\n")


def test_corruption_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    compress = zstandard.compress
    bad_digest = b"WARC-Payload-Digest: sha1:AAAA\r\nContent"
    corrupt_frames = {
        "version": compress(SAMPLE_RECORD.replace(b"1.0", b"9.9")),
        "no name": compress(SAMPLE_RECORD.replace(b"warc-type:", b"warc-type")),
        "missing header": compress(SAMPLE_RECORD.replace(b"WARC-Record-ID", b"Other")),
        "malformed date": compress(SAMPLE_RECORD.replace(b"2024-", b"24-")),
        "length is not 6": compress(SAMPLE_RECORD.replace(b"Length: 5", b"Length: 6")),
        "length is not 5": compress(SAMPLE_RECORD + SAMPLE_RECORD),
        "digest": compress(SAMPLE_RECORD.replace(b"Content", bad_digest)),
        "broken frame": b"not a frame at all",
    }
    for error, content in corrupt_frames.items():
        archive = (
            compress(SAMPLE_RECORD)
            + make_skippable_frame(0x184D2A50, b"note")
            + content
            + compress(SAMPLE_RECORD)
        )
        (tmp_path / f"{error}.warc.zst").write_bytes(archive)
    (tmp_path / "inside a frame.warc.zst").write_bytes(compress(SAMPLE_RECORD)[:-3])
    (tmp_path / "inside a skippable.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, b"cut short")[:-1]
    )

    records = read_warc(spark, str(tmp_path), strict=False).collect()
    errors = {
        x.file.split("/")[-1].split(".")[0]: x.problem for x in records if x.problem
    }
    assert len(errors) == len(corrupt_frames) + 2
    assert all(name in error for name, error in errors.items())
    assert [x.payload for x in records if not x.problem] == [b"hello"] * (
        2 * len(corrupt_frames) - 1
    )
    with pytest.raises(PythonException, match="WarcError"):
        read_warc(spark, str(tmp_path)).collect()


def test_rejects_duplicate_length_or_type_headers():
    for header in (b"content-length: 99", b"WARC-Type: revisit"):
        with pytest.raises(WarcError, match="repeated header"):
            parse_record(SAMPLE_RECORD.replace(b"warc-type", header + b"\r\nwarc-type"))
    repeatable = (
        b"WARC-Concurrent-To: <urn:x:2>\r\nWARC-Concurrent-To: <urn:x:3>\r\nwarc-type"
    )
    assert (
        parse_record(SAMPLE_RECORD.replace(b"warc-type", repeatable)).block == b"hello"
    )


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
@pytest.mark.parametrize(
    "media_type", ["application/http", "Application/HTTP; msgtype=response"]
)
def test_http_payload_starts_after_first_blank_line(line_end, media_type):
    payload = b"one\r\n\r\ntwo\n\nthree"
    block = line_end.join([b"HTTP/1.0 200 OK", b"Server: old", b"", payload])
    digest = hashlib.sha1(payload).hexdigest()
    headers = f"{len(block)}\r\nContent-Type: {media_type}\r\nWARC-Payload-Digest: sha1:{digest}"
    record = SAMPLE_RECORD.replace(b"Length: 5", f"Length: {headers}".encode()).replace(
        b"hello", block
    )
    assert parse_record(record).http_parts()[1] == payload


def test_rejects_dictionary_exceeding_max_decompressed_size():
    oversized_frame = make_skippable_frame(
        0x184D2A5D, zstandard.compress(bytes(MAX_DICTIONARY_BYTES + 1))
    )
    with pytest.raises(WarcError, match="dictionary is larger"):
        list(
            FrameReader(io.BytesIO(oversized_frame + zstandard.compress(SAMPLE_RECORD)))
        )


def test_empty_input_produces_no_records(spark, table, tmp_path):
    assert write_warc(table(PAGES_SCHEMA), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()


def test_warc_round_trip_returns_every_page(spark, medium_dir):
    pages = pq.read_table(
        f"{medium_dir}/pages.parquet", columns=["page_id", "url", "html"]
    )
    expected = expected_records([tuple(page.values()) for page in pages.to_pylist()])
    assert to_multiset(
        queries.warc_round_trip(spark, medium_dir).collect()
    ) == to_multiset(expected)
