"""Find every candidate window where an item may have leaked into a text, without word alignment.

The weight of a common subsequence is bounded by the weight of the item's words in a window. Each
item therefore has lookup keys whose scores sum to an upper bound on its matched share: its rarer
words, the rarest word of its answer, and its n-grams. Its most common words aren't looked up and
are assumed to be present everywhere.
"""

from collections.abc import Iterator

import numpy as np

from wardledger.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    find_sorted,
    mix64,
    iter_chunk_slices,
)

_HIT_BATCH_SIZE = 1 << 18
_ROUNDING_TOLERANCE = 1e-6


class LeakBounds:
    """An index of item lookup keys. Key ids cover words first, then n-grams of `ngram_size` words.

    A window of an item's `spans` words is a leak candidate if it contains one of the item's
    n-grams, or `min_share` of its weight, or `min_share_with_answer` of its weight plus its answer.
    An item with no words has no candidates.
    """

    def __init__(
        self,
        items: Ragged,
        answers: list[np.ndarray],
        spans: np.ndarray,
        weights: np.ndarray,
        ngram_size: int,
        min_share: float,
        min_share_with_answer: float,
    ):
        self._spans = spans
        self._min_run = ngram_size
        self._word_count = len(weights)
        ngram_starts, hashes = _hash_ngrams(items, ngram_size)
        self._run_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        ngram_keys = Ragged(
            ngram_ids + len(weights), np.searchsorted(ngram_starts, items.bounds)
        )

        min_threshold = min(min_share, min_share_with_answer)
        keys, scores, thresholds = [], [], []
        for words, answer, item_ngrams in zip(
            items, answers, map(np.unique, ngram_keys), strict=True
        ):
            distinct_words, counts = np.unique(words, return_counts=True)
            order = np.argsort(weights[distinct_words], kind="stable")
            shares = (counts * weights[distinct_words])[order] / weights[words].sum()
            is_common = np.cumsum(shares) < min_threshold / 2
            rare_words = distinct_words[order][~is_common]
            answer_key = (
                answer[np.argsort(weights[answer])[-1:]] if len(words) else words
            )
            keys.append(np.concatenate([rare_words, answer_key, item_ngrams]))
            scores.append(weights[rare_words] / weights[words].sum())
            scores.append(
                np.repeat(
                    [min_share - min_threshold, min_share],
                    [len(answer_key), len(item_ngrams)],
                )
            )
            thresholds.append(min_share - shares[is_common].sum() - _ROUNDING_TOLERANCE)
        self._keys = Ragged.of_sizes(
            np.concatenate(keys), np.array([len(x) for x in keys])
        )
        self._gains = np.concatenate(scores)
        self._needs = np.array(thresholds)
        self._is_key = np.zeros(len(weights) + len(self._run_hashes), bool)
        self._is_key[self._keys.values] = True

    def stretches(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, first start, last start) per candidate window range."""
        postings = self._postings(texts)
        text_by_position = texts.owners()
        item_by_key = self._keys.owners()
        hit_counts = postings.sizes[self._keys.values]
        for item_slice in iter_chunk_slices(
            sizes_to_offsets(hit_counts)[self._keys.bounds], _HIT_BATCH_SIZE
        ):
            key_slice = slice(*self._keys.bounds[[item_slice.start, item_slice.stop]])
            hits = postings.take(self._keys.values[key_slice])
            packed_hits = (
                np.repeat(item_by_key[key_slice], hits.sizes) << 32 | hits.values
            )
            order = np.argsort(packed_hits, kind="stable")
            packed_hits = packed_hits[order]
            scores = np.repeat(self._gains[key_slice], hits.sizes)[order]
            item_ids = packed_hits >> 32
            positions = packed_hits & 0xFFFFFFFF

            # A window's score is bounded by that of the window starting at its first hit.
            ends = np.minimum(
                positions + self._spans[item_ids],
                texts.bounds[text_by_position[positions] + 1],
            )
            prefix_sums = np.append(0, np.cumsum(scores))
            window_scores = (
                prefix_sums[np.searchsorted(packed_hits, item_ids << 32 | ends)]
                - prefix_sums[:-1]
            )
            is_candidate = window_scores >= self._needs[item_ids]
            yield from self._around(
                texts, item_ids[is_candidate], positions[is_candidate]
            )

    def _postings(self, texts: Ragged) -> Ragged:
        """Build each key's posting list of word positions across all texts."""
        word_positions = np.flatnonzero(self._is_key[texts.values])
        ngram_starts, hashes = _hash_ngrams(texts, self._min_run)
        ngram_ids = find_sorted(self._run_hashes, hashes)
        keys = np.append(
            texts.values[word_positions], ngram_ids[ngram_ids >= 0] + self._word_count
        )
        positions = np.append(word_positions, ngram_starts[ngram_ids >= 0])
        sorted_positions = np.sort(keys << 32 | positions) & 0xFFFFFFFF
        return Ragged.of_sizes(
            sorted_positions, np.bincount(keys, minlength=len(self._is_key))
        )

    def _around(
        self, texts: Ragged, item_ids: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return start ranges of windows containing these sorted hits, merging adjacent ranges."""
        text_ids = texts.row_of(positions)
        spans = self._spans[item_ids]
        offsets = positions - texts.bounds[text_ids]
        first_starts = (offsets - spans + 1).clip(min=0)
        last_starts = np.minimum(offsets, texts.sizes[text_ids] - spans).clip(min=0)
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(item_ids) != 0)
            | (np.diff(text_ids) != 0)
            | (first_starts[1:] > last_starts[:-1] + 1)
        )
        start_fields = (
            values[is_boundary[:-1]].tolist()
            for values in (text_ids, item_ids, first_starts)
        )
        return zip(*start_fields, last_starts[is_boundary[1:]].tolist(), strict=True)


def _hash_ngrams(texts: Ragged, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram of known words within a single text."""
    unknown_counts = sizes_to_offsets(texts.values == 0)
    starts = np.flatnonzero(unknown_counts[ngram_size:] == unknown_counts[:-ngram_size])
    starts = starts[starts + ngram_size <= texts.bounds[texts.row_of(starts) + 1]]
    words = texts.values.astype(np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes + words[starts + offset])
    return starts, hashes
