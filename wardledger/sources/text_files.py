"""Split CSV files of any size into records in parallel, with support for multiline quoted fields.

A record is one line, unless that line ends inside a quoted field, in which case it extends to the
line that completes it. If invalid quoting or end of file comes first, or the record would exceed
`MAX_RECORD_BYTES`, the opening line becomes its own record, so an unclosed quote doesn't corrupt
other lines.

A task that starts mid-file can't always determine the record boundaries at the start and end of
its block. It flags these unresolved lines as `is_loose` for `merge_multiline_records` to resolve.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardledger.sources.shipping import ship_library

MAX_RECORD_BYTES = 1 << 20

# Columns that locate a record: its file, the byte offset of its block, and its zero-based line
# index within that block.
PLACE = ["file_name", "block", "index"]
_RECORD_SCHEMA = "file_name string, block long, index long, lines long, text binary, is_loose boolean"

_INSIDE = r'(?:[^"]|"")*'
_FIELD = rf'(?:"{_INSIDE}"|[^",][^,]*|)'
_OPEN_ENDED = rf'(?:{_FIELD},)*"{_INSIDE}'
# `_OPENS` applies to lines that start a record; the others to lines that start in a quoted field.
_OPENS = rf"^{_OPEN_ENDED}$"
_CLOSES = rf'^{_INSIDE}"(?:,{_FIELD})*\r?$'
_STAYS_OPEN = rf'^{_INSIDE}(?:",{_OPEN_ENDED})?$'


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as `text`, along with its `file_name` and `block` offset."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split `read_blocks` output into records and unresolved lines (`PLACE`, `lines`, `text`)."""
    ship_library(lines.sparkSession)
    return _split_records_with_arrow(lines, is_whole=False)


def merge_multiline_records(unresolved_lines: DataFrame) -> DataFrame:
    """Merge unresolved lines into records by `line_no`, indexed as if each file were one block."""
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    is_consecutive = F.lag("line_no").over(file_window).eqNullSafe(F.col("line_no") - 1)
    runs = unresolved_lines.withColumn(
        "start", F.when(~is_consecutive, F.col("line_no") - 1)
    ).withColumn("block", F.max("start").over(file_window))
    records = _split_records_with_arrow(
        runs.sortWithinPartitions("file_name", "line_no"), is_whole=True
    )
    return records.withColumns(
        {"index": F.expr("block + index"), "block": F.lit(0).cast("long")}
    )


def with_line_numbers(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to rows with `PLACE` columns, given all `split_records` output."""
    blocks = records.groupBy("file_name", "block").agg(F.sum("lines").alias("lines"))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_starts = blocks.select(
        "file_name", "block", (cumulative_lines - F.col("lines") + 1).alias("line_no")
    )
    numbered = rows.join(block_starts, ["file_name", "block"])
    return numbered.withColumn("line_no", F.col("line_no") + F.col("index"))


def _split_records_with_arrow(lines: DataFrame, is_whole: bool) -> DataFrame:
    binary_lines = lines.select("file_name", "block", F.col("text").cast("binary"))
    split_fn = partial(_iter_record_batches, is_whole=is_whole, limit=MAX_RECORD_BYTES)
    return binary_lines.mapInArrow(split_fn, _RECORD_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


class _LineBuffer:
    """An index over consecutive lines, tracking which could open or close a multiline record."""

    def __init__(self, lines: pa.Array, limit: int):
        self._count, self._limit = len(lines), limit
        self._offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        opens, closes, stays_open = (
            np.array(
                pc.match_substring_regex(lines.take(quoted_indices), pattern), bool
            )
            for pattern in (_OPENS, _CLOSES, _STAYS_OPEN)
        )
        self._openers = set(quoted_indices[opens])
        self._closers = set(quoted_indices[closes])
        self._stops = np.append(quoted_indices[~stays_open], len(lines))

    def _closer(self, start: int) -> int | None:
        """Return the index of the line that closes the record opened at `start`.

        Return the line count if the record continues past the buffer, or None if it has invalid
        quoting or exceeds the size limit.
        """
        end = self._stops[np.searchsorted(self._stops, start, "right")]
        size = self._offsets[min(end + 1, self._count)] - self._offsets[max(start, 0)]
        can_close = end == self._count or end in self._closers
        return end if can_close and size <= self._limit else None

    def first_certain(self) -> int | None:
        """Return the first record start that is independent of prior input, or None if unknown."""
        start = -1
        while (end := self._closer(start)) is not None:
            if end not in self._openers:
                return None if end == self._count else end + 1
            start = end
        return start + 1

    def record_bounds(self, first_line: int, is_final: bool) -> np.ndarray:
        """Return record starts from `first_line` on, plus the end of the last resolved record."""
        is_boundary = np.arange(self._count + 1) >= first_line
        for start in sorted(self._openers):
            end = self._closer(start)
            if is_boundary[start] and end and not (is_final and end == self._count):
                is_boundary[start + 1 : end + 1] = False
        return np.flatnonzero(is_boundary)


def _iter_record_batches(
    batches: Iterator[pa.RecordBatch], is_whole: bool, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of records for each block. `is_whole` means that no record spans blocks."""
    for block, chunks in groupby(_group_by_block(batches), key=itemgetter(0)):
        pending = pa.array([], pa.binary())
        line_offset = 0
        is_aligned = is_whole or block[1] == 0
        for _, chunk in chunks:
            pending = pa.concat_arrays([pending, chunk])
            buffer = _LineBuffer(pending, limit)
            if (first_line := 0 if is_aligned else buffer.first_certain()) is not None:
                bounds = buffer.record_bounds(first_line, is_final=False)
                yield _build_record_batch(
                    block,
                    line_offset,
                    pending,
                    np.arange(first_line + 1),
                    is_loose=True,
                )
                yield _build_record_batch(
                    block, line_offset, pending, bounds, is_loose=False
                )
                pending = pending[bounds[-1] :]
                line_offset = line_offset + bounds[-1]
                is_aligned = True
        tail_bounds = np.arange(len(pending) + 1)
        tail_bounds = (
            _LineBuffer(pending, limit).record_bounds(0, is_final=True)
            if is_whole
            else tail_bounds
        )
        yield _build_record_batch(
            block, line_offset, pending, tail_bounds, is_loose=not is_whole
        )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for file_names, blocks, lines in (batch.columns for batch in batches):
        is_new_block = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(blocks[1:], blocks[:-1]),
        )
        for start, end in pairwise([0, *np.flatnonzero(is_new_block) + 1, len(lines)]):
            yield (file_names[start].as_py(), blocks[start].as_py()), lines[
                start:end
            ].cast(pa.binary())


def _build_record_batch(
    block: tuple[str, int],
    line_offset: int,
    lines: pa.Array,
    bounds: np.ndarray,
    is_loose: bool,
) -> pa.RecordBatch:
    count = len(bounds) - 1
    return pa.record_batch(
        {
            "file_name": pa.repeat(block[0], count),
            "block": pa.repeat(block[1], count),
            "index": line_offset + bounds[:-1],
            "lines": np.diff(bounds),
            "text": pc.binary_join(pa.ListArray.from_arrays(bounds, lines), b"\n"),
            "is_loose": pa.repeat(is_loose, count),
        }
    )
