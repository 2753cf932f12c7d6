"""NumPy helpers for vectorized operations on many short, variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype=np.uint8) -> Self:
        """View the data buffer of an Arrow large string or large binary array as `dtype`."""
        _, offsets, data = strings.buffers()
        width = np.dtype(dtype).itemsize
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        values = np.frombuffer(
            data or b"", dtype, (bounds[-1] - bounds[0]) // width, bounds[0]
        )
        return cls(values, (bounds - bounds[0]) // width)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.sizes)

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into `values` to row indices."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.of_bytes(self.binaries.take(rows), self.values.dtype)

    def expand(self, codes: "Ragged") -> "Ragged":
        """Look up each code as a row index and concatenate the results per row of `codes`."""
        gathered = self.take(codes.values)
        return Ragged(gathered.values, gathered.bounds[codes.bounds])

    @cached_property
    def binaries(self) -> pa.Array:
        """The rows as Arrow binary values, so that Arrow can copy or hash whole rows."""
        buffers = (
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def strings(self) -> pa.Array:
        return self.binaries.view(pa.large_string())

    def lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.bounds)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most `limit` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
