"""Vectorized block-max WAND over the posting lists of one shard (Ding and Suel, SIGIR 2011).

The lists with the smallest upper bounds, which together can't reach the threshold, are
non-essential and never scanned. The remaining, essential lists are scanned in full. A document
becomes a pivot if its partial score plus the upper bounds of the non-essential lists reaches the
threshold. Their maxima for the pivot's block then tighten that bound, and the document is looked
up in them only if it still qualifies. Each scored pivot batch raises the threshold for the next.
"""

import numpy as np

from wardledger.llm.arrays import Ragged, sizes_to_offsets

# Each block of a list covers this many consecutive documents, with one bit each in a uint64 bitmap.
_BLOCK_DOCUMENTS = 64
# Fraction of the threshold allotted to non-essential (lagging) lists. Any value below 1 gives exact
# results; a larger one scans fewer postings but leaves more pivots.
_LAGGING_SHARE = 0.3
_INITIAL_BATCH_SIZE = 32


class PostingLists:
    """Lists of ascending document indices, with a positive integer impact for each posting.

    `doc_ids` maps the indices to document ids. Ties go to the smaller id.
    """

    def __init__(self, documents: Ragged, impacts: np.ndarray, doc_ids: np.ndarray):
        self._documents = documents
        self._impacts = documents.with_values(impacts)
        self._doc_ids = doc_ids
        self.postings_walked = 0

        # Skipping is only worthwhile for lists that average at least one posting per block.
        block_count = -(-len(doc_ids) // _BLOCK_DOCUMENTS)
        self._is_long = documents.sizes >= block_count
        self._table_row = np.cumsum(self._is_long) - 1
        long_lists = np.flatnonzero(self._is_long)
        postings = documents.take(long_lists)
        blocks, bits = np.divmod(postings.values, _BLOCK_DOCUMENTS)
        flat_indices = postings.owners() * block_count + blocks
        shape = len(long_lists), block_count

        self._block_max = np.zeros(shape, impacts.dtype)
        np.maximum.at(
            self._block_max.reshape(-1),
            flat_indices,
            self._impacts.take(long_lists).values,
        )
        self._list_max = self._block_max.max(axis=1).astype(np.int64)
        self._present = np.zeros(shape, np.uint64)
        np.add.at(
            self._present.reshape(-1),
            flat_indices,
            np.uint64(1) << bits.astype(np.uint64),
        )
        self._block_start = sizes_to_offsets(np.bitwise_count(self._present).ravel())[
            :-1
        ].reshape(shape)
        self._block_start += (documents.bounds[long_lists] - postings.bounds[:-1])[
            :, None
        ]

    def top(
        self, list_ids: np.ndarray, k: int, min_score: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top `k` documents in these lists that reach `min_score`."""
        is_long = self._is_long[list_ids]
        partial_scores = self._walk(list_ids[~is_long])
        long_lists = list_ids[is_long]
        long_lists = long_lists[np.argsort(self._list_max[self._table_row[long_lists]])]
        table_rows = self._table_row[long_lists]
        threshold = max(
            min_score or self._first_threshold(partial_scores, table_rows, k), 1
        )

        cumulative_bounds = np.cumsum(self._list_max[table_rows])
        n_nonessential = np.searchsorted(cumulative_bounds, _LAGGING_SHARE * threshold)
        partial_scores += self._walk(long_lists[n_nonessential:])
        pivots = np.flatnonzero(
            partial_scores
            >= threshold
            - (cumulative_bounds[n_nonessential - 1] if n_nonessential else 0)
        )
        block_bounds = self._block_max[table_rows[:n_nonessential]].sum(axis=0)
        upper_bounds = partial_scores[pivots] + block_bounds[pivots // _BLOCK_DOCUMENTS]

        ids = scores = np.empty(0, np.int64)
        pending = np.argsort(-upper_bounds)
        batch_size = max(_INITIAL_BATCH_SIZE, k)
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            batch = pivots[pending[:batch_size]]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            ids = np.concatenate([ids, self._doc_ids[batch]])
            scores = np.concatenate(
                [
                    scores,
                    partial_scores[batch]
                    + self._skip_to(table_rows[:n_nonessential], batch),
                ]
            )
            top_k = np.lexsort((ids, -scores))[:k]
            top_k = top_k[scores[top_k] >= threshold]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores

    def _first_threshold(
        self, partial_scores: np.ndarray, table_rows: np.ndarray, k: int
    ) -> int:
        """Return the lowest full score among the `k` documents with the best short-list scores."""
        if len(partial_scores) < k:
            return 0
        candidates = np.argpartition(-partial_scores, k - 1)[:k]
        return (
            partial_scores[candidates] + self._skip_to(table_rows, candidates)
        ).min()

    def _walk(self, list_ids: np.ndarray) -> np.ndarray:
        """Scan the given lists in full and sum the impacts per document."""
        documents = self._documents.take(list_ids).values
        impacts = self._impacts.take(list_ids).values
        self.postings_walked += len(documents)
        return np.bincount(documents, impacts, len(self._doc_ids)).astype(np.int64)

    def _skip_to(self, table_rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Sum each given document's impacts over the given long lists, reading one block of each."""
        blocks, bits = np.divmod(documents, _BLOCK_DOCUMENTS)
        flat_indices = table_rows[:, None] * self._present.shape[1] + blocks
        bitmaps = self._present.take(flat_indices)
        masks = np.uint64(1) << bits.astype(np.uint64)
        offsets = self._block_start.take(flat_indices) + np.bitwise_count(
            bitmaps & masks - np.uint64(1)
        )
        return (
            self._impacts.values.take(offsets, mode="clip") * (bitmaps & masks != 0)
        ).sum(axis=0)
