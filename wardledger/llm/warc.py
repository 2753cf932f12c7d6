"""Write web pages to Zstandard-compressed WARC archives and read archives into a DataFrame."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardledger.llm import task_files
from wardledger.llm.warc_format import (
    FrameReader,
    Record,
    WarcError,
    parse_record,
    serialize_record,
    sha1_base32,
    write_frames,
)
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize

EXTENSION = ".warc.zst"
# The WARC standard's profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record per (`page_id`, `url`, `html`) row and return `records` per `file`.

    The folder must be empty or new; each task writes one archive. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records. Rows that share that id or have a null id are also
    responses. Null html becomes an empty payload, a null or empty url becomes `about:blank`, and
    control characters and spaces in a url are percent-encoded. Other columns are ignored, and empty
    input writes no files.
    """
    output_dir = task_files.ensure_empty_dir(pages.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first := next(records, None):
            name = task_files.partition_file_name(EXTENSION)
            with task_files.publish(output_dir, name) as out:
                count = write_frames(out, chain([first], records))
            yield pa.record_batch(
                {"file": [f"{output_dir}/{name}"], "records": [count]}
            )

    records_df = _with_revisit_targets(pages, min_revisit_bytes)
    return materialize(
        records_df.mapInArrow(write_archive, "file string, records long")
    )


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.zst` files at `path`, one row per record. Each file is streamed by one task.

    `payload_bytes` and `payload_digest` (an unprefixed base32 SHA-1) describe the full payload even
    for revisit records, whose `payload` is empty. `page_id` and `refers_to` are null unless
    `write_warc` wrote the archive. An invalid record fails the job in `strict` mode; otherwise it
    yields a row with only `file`, `offset` and `problem`. A corrupt frame makes the rest of its
    file unreadable.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch["path"].to_pylist())
        return _to_record_batches(row for file in files for row in _rows(file, strict))

    records_df = files_df.select("path").mapInArrow(
        read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumns(
        {x: F.col(x).try_cast("long") for x in ("page_id", "refers_to")}
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` struct with the id and url of the page each row duplicates, if any."""
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        payloads_df.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    revisit_target = F.when(
        F.col("page_id") > F.col("original.page_id"), F.col("original")
    )
    joined_df = lookup_join(payloads_df, materialize(originals_df), "content", "left")
    return joined_df.select(
        "page_id", "url", "payload", revisit_target.alias("original")
    )


def _serialize_page(page: dict, date: str) -> bytes:
    digest = sha1_base32(page["payload"])
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if not original:
        return serialize_record(headers, http_header + page["payload"])
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(headers, http_header)


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a record in another file."""
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _rows(file: str, strict: bool) -> Iterator[dict]:
    with task_files.open_file(file) as stream:
        frames = FrameReader(stream)
        for row in _parse_frames(frames):
            if strict and "problem" in row:
                raise WarcError(f"{file}, byte {frames.offset}: {row['problem']}")
            yield row | {"file": file, "offset": frames.offset}


def _parse_frames(frames: FrameReader) -> Iterator[dict]:
    try:
        for frame in frames:
            try:
                yield _record_to_row(parse_record(frame))
            except WarcError as record_error:
                yield {"problem": str(record_error)}
    except WarcError as frame_error:
        yield {"problem": str(frame_error)}


def _record_to_row(record: Record) -> dict:
    headers, (http_header, payload) = record.headers, record.http_parts()
    if headers["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        algorithm, _, header_digest = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        size = int(length_match[1]) if length_match else None
        digest = header_digest if algorithm == "SHA1" else None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": headers.get("page-id"),
        "refers_to": headers.get("refers-to-page-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
