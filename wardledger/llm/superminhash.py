"""Word shingles and their SuperMinHash signatures (Ertl, arXiv:1706.05698, 2017).

Each element generates its own permutation of the signature slots and a hash value of
`rank + fraction` for each; every slot keeps the minimum. Since an element uses each rank only once,
the number of matching slots has lower variance than with independent hash functions. Processing of
a set stops once every slot is filled, because later ranks cannot produce a smaller value.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from wardledger.llm.arrays import Ragged, mix64
from wardledger.llm.words import tokenize_whitespace

SIGNATURE_LENGTH = 160
# Only the lowest bits of each slot are stored. Collisions only add extra candidates.
SIGNATURE_DTYPE = np.dtype("<u2")
# Maximum false negative rates at the threshold, from no shared band or too few matching slots.
_BAND_MISS, _SLOT_MISS = 1e-5, 1e-7
_FRACTION_BITS = 40
_EMPTY_SLOT = np.iinfo(np.uint64).max
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if the Jaccard similarity of their shingle sets is at least `percent`."""

    shingle_words: int
    percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold 10 to 100 percent"
            )

    @cached_property
    def band_slots(self) -> int:
        """The largest LSH band width at which similar texts share a band with high probability."""
        p = self.percent / 100
        widths = range(1, SIGNATURE_LENGTH + 1)
        return max(
            n for n in widths if (1 - p**n) ** (SIGNATURE_LENGTH // n) <= _BAND_MISS
        )

    @property
    def bands(self) -> int:
        return SIGNATURE_LENGTH // self.band_slots

    @cached_property
    def min_equal_slots(self) -> int:
        """The minimum number of slots in which similar texts match with high probability."""
        p = self.percent / 100
        pmf = (
            math.comb(SIGNATURE_LENGTH, n) * p**n * (1 - p) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH)
        )
        return sum(cdf <= _SLOT_MISS for cdf in accumulate(pmf))

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact similarity of two sorted, non-empty sets against the threshold."""
        indices = np.searchsorted(left, right)
        intersection = np.count_nonzero(left.take(indices, mode="clip") == right)
        return 100 * intersection >= self.percent * (
            len(left) + len(right) - intersection
        )


def build_shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return sorted, distinct `size`-word shingle hashes per text. Fewer words form one shingle."""
    words = tokenize_whitespace(texts)
    hashes = words.spread(words.vocabulary_hashes())
    positions = hashes.positions()
    remaining = np.repeat(hashes.sizes, hashes.sizes) - positions
    shingle_hashes = hashes.values.copy()
    for step in range(1, size):
        shingle_hashes *= np.uint64(_GOLDEN_GAMMA)
        shingle_hashes[:-step] += hashes.values[step:] * (remaining[:-step] > step)
    shingles = hashes.with_values(shingle_hashes).where(
        (remaining >= size) | (positions == 0)
    )
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.where(is_first[:-1])


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute a signature of `SIGNATURE_LENGTH` values for each set.

    The Fisher-Yates shuffles are vectorized across all elements, one rank at a time.
    """
    signatures = np.full((len(sets), SIGNATURE_LENGTH), _EMPTY_SLOT)
    seeds, set_indices = sets.values, sets.owners()
    # Position `p` of an element's permutation holds slot `p ^ swaps[p, element]`. Large sets finish
    # after the first rank, so only small sets need this table.
    elements = swaps = None
    for rank in range(SIGNATURE_LENGTH):
        draws = mix64(seeds + np.uint64((rank + 1) * _GOLDEN_GAMMA % 2**64))
        scaled = (draws >> _FRACTION_BITS).astype(np.int64) * (SIGNATURE_LENGTH - rank)
        positions = rank + (scaled >> 64 - _FRACTION_BITS)
        slots = positions ^ swaps[positions, elements] if rank else positions
        hashes = draws & np.uint64(2**_FRACTION_BITS - 1) | np.uint64(
            rank << _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * SIGNATURE_LENGTH + slots, hashes
        )

        active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
        if not active.any():
            break
        seeds = seeds[active]
        set_indices = set_indices[active]
        positions = positions[active]
        elements = elements[active] if rank else np.arange(len(seeds))
        swaps = swaps if rank else np.zeros((SIGNATURE_LENGTH, len(seeds)), np.uint8)
        swaps[positions, elements] = positions ^ rank ^ swaps[rank, elements]
    return signatures.astype(SIGNATURE_DTYPE)
