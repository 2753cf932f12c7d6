"""Tokenization backed by a cache of distinct chunks.

If a text is split at boundaries that no token can cross, its token ids are the concatenated ids of
its chunks. Most chunks are repeated words, so each is tokenized once and the ids are reassembled by
position. The cache is local to the worker reading the texts, which avoids shuffling every word.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from wardledger.llm.arrays import Ragged
from wardledger.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_ENTRY_OVERHEAD_BYTES = 130


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


class ChunkCache:
    """Caches token ids by chunk. `tokenize` handles cache misses and must return int32 ids.

    The cache is cleared once it exceeds `max_bytes`. This affects performance but not results.
    """

    def __init__(self, tokenize: Callable[[list[str]], Ragged], max_bytes: int):
        self._segment = tokenize
        self._max_bytes = max_bytes
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, chunks: Words) -> Ragged:
        """Return the token ids of each text, given its chunks."""
        if self._bytes > self._max_bytes:
            self._ids, self._bytes = {}, 0
        distinct_chunks = chunks.vocabulary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._ids.get, distinct_chunks), object, len(distinct_chunks)
        )
        is_miss = np.equal(ids, None)
        if is_miss.any():
            ids[is_miss] = self._add(distinct_chunks[is_miss].tolist())
        return Ragged.of_bytes(pa.array(ids, pa.large_binary()), np.int32).expand(
            chunks.codes
        )

    def _add(self, chunks: list[str]) -> np.ndarray:
        tokenized = self._segment(chunks)
        ids = tokenized.binaries.to_numpy(zero_copy_only=False)
        self._ids.update(zip(chunks, ids, strict=True))
        self._bytes += tokenized.values.nbytes + sum(map(len, chunks))
        self._bytes += _ENTRY_OVERHEAD_BYTES * len(chunks)
        return ids
