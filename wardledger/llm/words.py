"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardledger.llm.arrays import Ragged

ASCII_WHITESPACE = b" \t\n\v\f\r"
_ASCII_ALPHANUMERICS = bytes(code for code in range(128) if chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: one row of codes per text, and the vocabulary they index."""

    codes: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), bounds), encoded.dictionary)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary word, stable across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def spread(self, vocabulary_values: np.ndarray) -> Ragged:
        """Map each word in each text to the value for its vocabulary entry."""
        return self.codes.with_values(vocabulary_values[self.codes.values])

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (word codes, text indices, counts), sorted in that order."""
        pairs = self.codes.values.astype(np.int64) << 32 | self.codes.owners()
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `byte_values`."""
    table = bytes(code in byte_values for code in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def find_runs(data: Ragged, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal true runs in `mask`. No run spans two texts."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[data.bounds] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def _extract_masked_words(
    data: Ragged, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the byte runs selected by `mask` as strings, and each text's offset into them."""
    starts, ends = find_runs(data, mask)
    words = Ragged.of_sizes(data.values[mask], ends - starts)
    return words.strings(), np.searchsorted(starts, data.bounds)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    return Words.of(
        *_extract_masked_words(data, ~byte_mask(data.values, ASCII_WHITESPACE))
    )


def _term_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter, digit or combining mark."""
    mask = byte_mask(data, _ASCII_ALPHANUMERICS)
    non_ascii = np.flatnonzero(data >= 0x80)
    chars = Ragged(
        data[non_ascii],
        np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)),
    )
    encoded = chars.strings().dictionary_encode()
    categories = [
        unicodedata.category(char)[0] for char in encoded.dictionary.to_pylist()
    ]
    is_term = np.array([category in "LMN" for category in categories], bool)
    mask[non_ascii] = np.repeat(is_term[encoded.indices.to_numpy()], chars.sizes)
    return mask


def terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    words = Words.of(*_extract_masked_words(data, _term_byte_mask(data.values)))
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return Words(words.spread(lowercased.indices.to_numpy()), lowercased.dictionary)


def lookup_term_indices(texts: pa.Array, vocabulary: pa.Array) -> Ragged:
    """Return the index in `vocabulary` of each word from `terms`, or -1 if out of vocabulary."""
    data = Ragged.of_bytes(texts)
    words, bounds = _extract_masked_words(data, _term_byte_mask(data.values))
    return Ragged(
        pc.index_in(pc.utf8_lower(words), vocabulary).fill_null(-1).to_numpy(), bounds
    )


def term_byte_offsets(data: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word from `terms`."""
    return find_runs(data, _term_byte_mask(data.values))


def to_code_point_offsets(
    data: Ragged, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert batch-wide byte offsets to code point offsets within the texts indexed by `rows`."""
    continuation_bytes = np.flatnonzero(data.values & 0xC0 == 0x80)
    starts = data.bounds[rows]
    return (
        offsets
        - starts
        - np.searchsorted(continuation_bytes, offsets)
        + np.searchsorted(continuation_bytes, starts)
    )


def split_at_offsets(data: Ragged, offsets: np.ndarray) -> Words:
    """Split texts into tokens, starting a new token at each of the given byte offsets."""
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[offsets] = is_boundary[data.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return Words.of(
        Ragged(data.values, bounds).strings(), np.searchsorted(bounds, data.bounds)
    )
