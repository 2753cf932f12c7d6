"""WARC records (ISO 28500) and their framing in Zstandard archives.

A `.warc.zst` file may start with a skippable frame containing an optionally compressed dictionary,
followed by one frame per record. Other skippable frames may appear between records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
BLANK_LINE = b"\r\n\r\n"
# Archives store responses verbatim, and some servers use LF line endings instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_READ_BYTES = 16 << 10
# A frame that decompresses to more than this raises an error instead of exhausting task memory.
MAX_RECORD_BYTES = 1 << 30
MAX_DICTIONARY_BYTES = 64 << 20


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty if absent) and payload."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        match = _HTTP_HEADER_END.search(self.block)
        return (
            (self.block[: match.start()], self.block[match.end() :])
            if match
            else (self.block, b"")
        )


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and adding `Content-Length`."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSIONS[-1], lines.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(frame: bytes) -> Record:
    """Parse a frame's single record and validate its version, headers, length and digests."""
    raw_headers, _, body = frame.partition(BLANK_LINE)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    fields = [line.decode(errors="replace").partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcError("a header line has no name")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {missing[0]}")
    names = [name.lower() for name, _, _ in fields]
    if duplicates := [name for name in _REQUIRED_HEADERS if names.count(name) > 1]:
        raise WarcError(f"repeated header {duplicates[0]}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError(f"malformed date {headers['warc-date']!r}")
    block = body.removesuffix(BLANK_LINE)
    length = headers["content-length"]
    if not body.endswith(BLANK_LINE) or str(len(block)).zfill(len(length)) != length:
        raise WarcError(f"the block's length is not {length}")
    record = Record(headers, block)
    _check_digest(record, "warc-block-digest", block)
    # Truncated, segmented and revisit records lack the full payload that their digest covers.
    is_complete = headers.keys().isdisjoint({"warc-truncated", "warc-segment-number"})
    if is_complete and headers["warc-type"] != "revisit":
        _check_digest(record, "warc-payload-digest", record.http_parts()[1])
    return record


def _check_digest(record: Record, header: str, data: bytes) -> None:
    algorithm, _, header_digest = record.headers.get(header, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if header_digest.rstrip("=") not in encoded_digests:
            raise WarcError(f"{header} doesn't match")


def write_frames(out: BinaryIO, records: Iterable[bytes]) -> int:
    """Write an archive and return its record count.

    A compression dictionary is trained on the first records if they provide enough data.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        out.write(
            _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), 1):
        out.write(compressor.compress(record))
    return count


class FrameReader:
    """Iterate over a stream's decompressed record frames. `offset` is the current frame's start."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        while header := self._peek(_FRAME_HEADER.size):
            self.offset = self._stream.tell() - len(self._unread)
            magic, size = _FRAME_HEADER.unpack(header.ljust(_FRAME_HEADER.size, b"\0"))
            try:
                if magic not in _SKIPPABLE_MAGICS:
                    yield self._unpack_frame()
                elif magic == _DICTIONARY_MAGIC:
                    self._load_dictionary(self._skippable_content(size))
                else:
                    self._skippable_content(size)
            except zstandard.ZstdError as error:
                raise WarcError(f"broken frame: {error}") from error

    def _peek(self, size: int) -> bytes:
        if len(self._unread) < size:
            self._unread += self._stream.read(
                max(size - len(self._unread), _READ_BYTES)
            )
        return self._unread[:size]

    def _skippable_content(self, size: int) -> bytes:
        frame = self._peek(_FRAME_HEADER.size + min(size, MAX_RECORD_BYTES))
        if len(frame) < _FRAME_HEADER.size + size:
            raise WarcError("the file ends inside a skippable frame")
        self._unread = self._unread[len(frame) :]
        return frame[_FRAME_HEADER.size :]

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(zstandard.FRAME_HEADER):
            reader = zstandard.ZstdDecompressor().stream_reader(content)
            content = reader.read(MAX_DICTIONARY_BYTES + 1)
        if len(content) > MAX_DICTIONARY_BYTES:
            raise WarcError(
                f"the dictionary is larger than {MAX_DICTIONARY_BYTES} bytes"
            )
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _unpack_frame(self) -> bytes:
        decompressor = self._decompressor.decompressobj()
        decompressed = bytearray()
        while not decompressor.eof:
            if not self._peek(1):
                raise WarcError("the file ends inside a frame")
            decompressed += decompressor.decompress(self._unread)
            self._unread = decompressor.unused_data
            if len(decompressed) > MAX_RECORD_BYTES:
                raise WarcError(f"a record is larger than {MAX_RECORD_BYTES} bytes")
        return bytes(decompressed)
