"""A file format that bit-packs token ids at the minimum bit width for the vocabulary.

All integers are little-endian. The file layout is:

1. data blocks of `BLOCK_IDS` ids each, LSB first, with the last padded to a multiple of 8 ids;
2. the byte offset of each block, followed by the end offset, as 64-bit integers;
3. the token offset of each document, followed by the total token count, as 64-bit integers;
4. the document ids as 64-bit integers, then a null mask of one byte per document (1 if null);
5. a footer: token count, document count, ids per block, bit width and magic bytes.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from wardledger.llm.arrays import Ragged, sizes_to_offsets

BLOCK_IDS = 4096
INDEX_BYTES_PER_DOCUMENT = 8 + 8 + 1
_FOOTER = struct.Struct("<qqii8s")
_MAGIC = b"PACKIDS1"
_INT64 = np.dtype("<i8")


def width_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_byte_overlaps(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield `(lane, byte, shift)` for each overlapping id and byte in a group of eight ids.

    A group fills `bit_width` bytes. `shift` is the byte's bit offset from the start of the id.
    """
    for lane in range(8):
        for byte in range(lane * bit_width // 8, -(-(lane + 1) * bit_width // 8)):
            yield lane, byte, byte * 8 - lane * bit_width


def pack(ids: np.ndarray, width: int) -> bytes:
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"A token id doesn't fit in {width} bits")
    lanes = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8).T.copy()
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(width):
        bits = lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        packed[byte] |= bits.astype(np.uint8)
    return packed.T.copy().tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8).reshape(-1, width).T.copy()
    lanes = np.zeros((8, packed.shape[1]), np.uint32)
    for lane, byte, shift in _iter_byte_overlaps(width):
        bits = packed[byte].astype(np.uint32)
        lanes[lane] |= bits << shift if shift >= 0 else bits >> -shift
    return (lanes & (1 << width) - 1).T.ravel()


def write_packed(
    out: BinaryIO, chunks: Iterable[tuple[pa.Array, Ragged]], width: int
) -> int:
    """Write chunks of (document ids, token ids) to one file and return the token count."""
    id_arrays = [pa.array([], pa.int64())]
    sizes = [np.empty(0, int)]
    pending = np.empty(0, np.int32)
    for doc_ids, token_ids in chunks:
        id_arrays.append(pa.concat_arrays([doc_ids]))
        sizes.append(token_ids.sizes)
        pending = np.concatenate([pending, token_ids.values])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_IDS]
        )
        out.write(pack(full_blocks, width))
    out.write(pack(pending, width))

    doc_ids = pa.concat_arrays(id_arrays)
    doc_offsets = sizes_to_offsets(np.concatenate(sizes))
    total = int(doc_offsets[-1])
    block_offsets = (
        np.append(np.arange(0, total, BLOCK_IDS), total + -total % 8) * width // 8
    )
    for section in (block_offsets, doc_offsets, doc_ids.fill_null(0).to_numpy()):
        out.write(section.astype(_INT64).tobytes())
    out.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    out.write(_FOOTER.pack(total, len(doc_ids), BLOCK_IDS, width, _MAGIC))
    return total


class PackedFile:
    """Random-access reader. Document `i` has id `doc_ids[i]` and spans `bounds[i]:bounds[i+1]`."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(0, 2) - _FOOTER.size
        footer = self._read(max(footer_start, 0), _FOOTER.size)
        if footer_start < 0 or not footer.endswith(_MAGIC):
            raise ValueError("Not a whole file of packed token ids")
        token_count, doc_count, self._block_ids, self.width, _ = _FOOTER.unpack(footer)
        section_ends = np.cumsum(
            [-(-token_count // self._block_ids) + 1, doc_count + 1, doc_count]
        )
        index_bytes = int(section_ends[-1]) * _INT64.itemsize + doc_count
        index = self._read(footer_start - index_bytes, index_bytes)
        entries = np.frombuffer(index, _INT64, section_ends[-1])
        self._offsets, self.bounds, doc_ids = np.split(entries, section_ends[:-1])
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=entries.nbytes)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the required blocks."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        low, high = self._offsets[[first_block, -(-stop // self._block_ids)]].tolist()
        return unpack(self._read(low, high - low), self.width)[
            offset : offset + stop - start
        ]

    def documents(self, row_slice: slice) -> Ragged:
        """Return the token ids of a contiguous range of documents."""
        offsets = self.bounds[row_slice.start : row_slice.stop + 1]
        return Ragged(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
