"""A latent semantic space of TF-IDF passages, fitted by a distributed randomised SVD.

Uses subspace iteration as in Halko, Martinsson and Tropp, "Finding structure with randomness"
(2011). The passage matrix `A` stays partitioned. Each pass broadcasts a thin basis `Q` and sums
the tasks' partial products `A'AQ`, so only matrices with one row per term are ever collected.
Texts are tokenized once, and each pass reads the materialized term ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.arrays import Ragged, sizes_to_offsets
from wardledger.llm.batches import iter_document_chunks
from wardledger.llm.words import lookup_term_indices
from wardledger.sources.scratch import temporary

PASSAGE_WORDS = 32
_OVERSAMPLING = 8
_POWER_PASSES = 2
_PASSAGE_BATCH_SIZE = 256
_PASSAGES_PER_PRODUCT = 16_384
_STRIPE_TERMS = 256
# Each task emits a full-size partial product, so scale the task count with cores, not corpus size.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Lexicon:
    """Terms with ids from 1 and a weight per id. Id 0 means out-of-vocabulary and has weight 0."""

    terms: pa.Array
    weights: np.ndarray
    # Number of passages in the documents used to compute the weights.
    passage_count: int = 0

    @property
    def number_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.terms))

    def number(self, texts: pa.Array) -> Ragged:
        indices = lookup_term_indices(texts, self.terms)
        return indices.with_values(indices.values + 1)


def compute_idf_weights(documents: DataFrame, vocabulary: pa.Array) -> Lexicon:
    """Return a lexicon weighted by inverse document frequency over all documents."""
    size = len(vocabulary) + 1
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(
        Lexicon(vocabulary, np.ones(size))
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count all documents (index 0), documents per term, and passages (last index)."""
        counts = np.zeros(size + 1, np.int64)
        for _, texts in iter_document_chunks(batches):
            term_ids = lexicon_bc.value.number(texts)
            known_ids = term_ids.where(term_ids.values > 0)
            doc_term_pairs = np.sort(known_ids.owners() << 32 | known_ids.values)
            distinct_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0]
            counts += np.bincount(distinct_pairs & 0xFFFFFFFF, minlength=size + 1)
            counts[0] += len(texts)
            counts[size] += _count_passages(term_ids).sum()
        nonzero_ids = np.flatnonzero(counts)
        yield pa.record_batch({"term": nonzero_ids, "count": counts[nonzero_ids]})

    partial_counts = documents.select("text").mapInArrow(
        count_frequencies, "term long, count long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size + 1)
    counts[totals["term"].to_numpy()] = totals["count"].to_numpy()
    weights = np.append(0, np.log((counts[0] + 2) / (counts[1:size] + 1)))
    return Lexicon(vocabulary, weights, int(counts[size]))


def _count_passages(term_ids: Ragged) -> np.ndarray:
    return -(-term_ids.sizes // PASSAGE_WORDS)


def split_passages(term_ids: Ragged) -> Ragged:
    """Split each text into rows of `PASSAGE_WORDS` term ids, with 0 for duplicates and padding."""
    offsets = sizes_to_offsets(_count_passages(term_ids))
    passages = np.zeros((offsets[-1], PASSAGE_WORDS), np.int32)
    shifts = np.repeat(
        offsets[:-1] * PASSAGE_WORDS - term_ids.bounds[:-1], term_ids.sizes
    )
    passages.reshape(-1)[np.arange(len(shifts)) + shifts] = term_ids.values
    passages.sort(axis=1)
    passages[:, 1:] *= passages[:, 1:] != passages[:, :-1]
    return Ragged(passages, offsets)


def embed(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Project each passage's TF-IDF vector into the latent space by summing its term vectors."""
    vectors = np.zeros((len(passages), term_vectors.shape[1]), np.float32)
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        rows = slice(start, start + _PASSAGE_BATCH_SIZE)
        for term_ids in passages[rows].T:
            vectors[rows] += term_vectors.take(term_ids, axis=0)
    return vectors


def fit_term_vectors(texts: DataFrame, lexicon: Lexicon, rank: int) -> np.ndarray:
    """Fit each term's contribution to a passage embedding of at most `rank` dimensions.

    The matrix has a row for each passage of each `text`, scaled to the L2 norm in column `scale`.
    A component whose singular value exceeds 1 is divided by it, so that broad signals such as the
    language don't dominate passage-specific ones.
    """
    random_basis = np.random.default_rng(0).standard_normal(
        (len(lexicon.weights), rank + _OVERSAMPLING)
    )
    with temporary(texts.sparkSession, _encode_passages(texts, lexicon)) as passages:
        product = _gram_product(passages, lexicon, random_basis)
        for _ in range(_POWER_PASSES):
            eigenvalues, eigenvectors = _compute_principal_axes(product.T @ product)
            basis = product @ eigenvectors / np.sqrt(eigenvalues)
            product = _gram_product(passages, lexicon, basis)
    eigenvalues, eigenvectors = _compute_principal_axes(basis.T @ product)
    projection = basis @ (eigenvectors / np.sqrt(eigenvalues).clip(min=1))[:, :rank]
    return (lexicon.weights[:, None] * projection).astype(np.float32)


def _compute_principal_axes(
    symmetric_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above rounding error, in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    significant = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[::-1]
    return eigenvalues[significant], eigenvectors[:, significant]


def _encode_passages(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each text's `scale`, with its `split_passages` rows serialized in `numbers`."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_chunk in iter_document_chunks(batches):
            passages = split_passages(lexicon_bc.value.number(text_chunk))
            term_ids = passages.values.astype(lexicon_bc.value.number_type).ravel()
            encoded = Ragged(term_ids, passages.bounds * PASSAGE_WORDS).binaries.cast(
                pa.binary()
            )
            yield pa.record_batch({"numbers": encoded, "scale": rows["scale"]})

    return texts.mapInArrow(encode_batches, "numbers binary, scale double")


def _gram_product(
    passages: DataFrame, lexicon: Lexicon, basis: np.ndarray
) -> np.ndarray:
    """Multiply `A'A` by the basis, summing the tasks' partial products by stripe (term range)."""
    sc = passages.sparkSession.sparkContext
    model_bc = sc.broadcast(
        (lexicon, (lexicon.weights[:, None] * basis).astype(np.float32))
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon, term_vectors = model_bc.value
        product = np.zeros(term_vectors.shape)
        squared_weights = lexicon.weights**2
        for rows, scales in _iter_passage_chunks(batches, lexicon.number_type):
            factors = scales**2 / squared_weights.take(rows).sum(axis=1).clip(min=1e-24)
            vectors = embed(rows, term_vectors) * factors.astype(np.float32)[:, None]
            term_ids, sums = _sum_vectors_by_term(rows, vectors)
            product[term_ids] += sums
        starts = range(0, len(product), _STRIPE_TERMS)
        stripes = [product[start : start + _STRIPE_TERMS].tobytes() for start in starts]
        yield pa.record_batch({"stripe": starts, "part": stripes})

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(partial.as_buffer()) for partial in partials["part"])
        return pa.table({"stripe": partials["stripe"][:1], "part": [total.tobytes()]})

    schema = "stripe long, part binary"
    coalesced = passages.coalesce(_TASKS_PER_CORE * sc.defaultParallelism)
    stripes = (
        coalesced.mapInArrow(multiply_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_partials, schema)
    )
    buffers = stripes.toArrow().sort_by("stripe")["part"].to_pylist()
    model_bc.destroy()
    return lexicon.weights[:, None] * np.frombuffer(b"".join(buffers)).reshape(
        basis.shape
    )


def _iter_passage_chunks(
    batches: Iterator[pa.RecordBatch], term_id_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode `_encode_passages` output and yield chunks of passages with their scales."""
    for batch in batches:
        term_ids = Ragged.of_bytes(
            batch["numbers"].cast(pa.large_binary()), term_id_dtype
        )
        rows = term_ids.values.reshape(-1, PASSAGE_WORDS)
        scales = np.repeat(batch["scale"].to_numpy(), term_ids.sizes // PASSAGE_WORDS)
        for start in range(0, len(rows), _PASSAGES_PER_PRODUCT):
            chunk = slice(start, start + _PASSAGES_PER_PRODUCT)
            yield rows[chunk], scales[chunk]


def _sum_vectors_by_term(
    passages: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term ids and, for each, the vector sum of the passages containing it.

    Reuses `embed` on the inverted index: each term acts as a text whose words are its passages.
    """
    flat_indices = np.flatnonzero(passages)
    term_ids = passages.take(flat_indices)
    term_counts = np.bincount(term_ids)
    distinct_ids = np.flatnonzero(term_counts)
    passage_ids = flat_indices[np.argsort(term_ids, kind="stable")] // PASSAGE_WORDS + 1
    postings = split_passages(Ragged.of_sizes(passage_ids, term_counts[distinct_ids]))
    partial_sums = postings.with_values(
        embed(postings.values, np.pad(vectors, [(1, 0), (0, 0)]))
    )
    sums = partial_sums.values[partial_sums.bounds[:-1]]
    for term_index in np.flatnonzero(partial_sums.sizes > 1).tolist():
        sums[term_index] = partial_sums[term_index].sum(axis=0)
    return distinct_ids, sums
