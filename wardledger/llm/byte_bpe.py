"""Encoding with the tokenizers library, using a chunk cache when it gives identical results."""

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardledger.llm.arrays import Ragged, sizes_to_offsets, find_sorted
from wardledger.llm.chunk_table import ChunkCache
from wardledger.llm.words import ASCII_WHITESPACE, byte_mask, split_at_offsets

_WHITESPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_SINGLE_BYTE_WHITESPACE = b"".join(space for space in _WHITESPACE if len(space) == 1)
_MULTIBYTE_WHITESPACE_SUFFIXES = [
    int.from_bytes(space[-2:]) for space in _WHITESPACE if len(space) > 1
]
# Brackets, pipes and underscores are excluded because special tokens often contain them.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'
_TABLE_BYTES = 256 << 20
_CHUNKS_PER_TEXT = 32


class Encoder:
    """Encodes full texts using a tokenizer's JSON definition, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        can_chunk = _supports_chunking(json.loads(definition))
        self._table = (
            ChunkCache(self._segment_chunks, _TABLE_BYTES) if can_chunk else None
        )
        self._token_bytes = _token_bytes(self._tokenizer)
        self.vocabulary_size = len(self._token_bytes)

    def encode(self, texts: pa.Array) -> Ragged:
        if self._table is None:
            return self._segment(texts.to_pylist())
        data = Ragged.of_bytes(texts)
        return self._table.encode(
            split_at_offsets(data, _find_split_points(data.values))
        )

    def _segment(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return Ragged.of_lists(
            pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
        )

    def _segment_chunks(self, new_chunks: list[str]) -> Ragged:
        """Tokenize like `_segment`, but concatenate chunks to amortize the per-text overhead.

        Adjacent chunks are concatenated if their boundary is a split point, and the ids are split
        back by token byte length. Falls back to `_segment` if the lengths don't line up, which
        happens when the vocabulary is missing a byte or adds markers to its tokens.
        """
        data = Ragged.of_bytes(pa.array(new_chunks, pa.large_string()))
        is_break = ~np.isin(data.bounds, _find_split_points(data.values))
        is_break[::_CHUNKS_PER_TEXT] = True
        ids = self._segment(
            Ragged(data.values, data.bounds[is_break]).strings().to_pylist()
        ).values
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        chunk_offsets = find_sorted(token_offsets, data.bounds)
        if chunk_offsets[-1] != len(ids) or chunk_offsets.min() < 0:
            return self._segment(new_chunks)
        return Ragged(ids, chunk_offsets)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, whose cache is reused across tasks."""
    return Encoder(definition)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths by id. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex always splits, regardless of wider context.

    These are ASCII whitespace after non-whitespace, and punctuation after a letter.
    """
    prev, curr = data[:-1], data[1:]
    starts_space = byte_mask(curr, ASCII_WHITESPACE) & ~byte_mask(
        prev, _SINGLE_BYTE_WHITESPACE
    )
    ends_word = byte_mask(curr, _PUNCTUATION) & byte_mask(
        prev, string.ascii_letters.encode()
    )
    offsets = np.flatnonzero(starts_space | ends_word) + 1
    prev_two_bytes = data[offsets - 2].astype(np.uint16) << 8 | data[offsets - 1]
    return offsets[
        ~np.isin(prev_two_bytes, _MULTIBYTE_WHITESPACE_SUFFIXES, kind="table")
    ]


def _supports_chunking(definition: dict) -> bool:
    """Check that the tokenizer uses the plain byte-level regex and no added token gets split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            len(_find_split_points(np.frombuffer(x["content"].encode(), np.uint8)))
            for x in added
        )
    )
