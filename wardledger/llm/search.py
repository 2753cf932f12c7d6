"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so postings are never shuffled. Every shard uses corpus-wide
statistics and fixed-point scores (integer millionths), so merging the per-shard top hits gives the
same result regardless of partitioning.

Queries are broadcast in blocks of bounded size. Shards are searched in tiers, each eight times the
size of the previous one, and each tier prunes against the k-th best hit found so far. A query
therefore yields a small multiple of `k` hits per tier rather than per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.arrays import Ragged, find_sorted
from wardledger.llm.batches import iter_document_chunks, select_id_and_text, map_texts
from wardledger.llm.posting_lists import PostingLists
from wardledger.llm.words import terms
from wardledger.sources.scratch import IterationCheckpoint, materialize

SHARD_POSTINGS = 4_000_000
QUERY_BLOCK_TERMS = 2_000_000
_WAVE_GROWTH = 8
_SCORE_UNITS = 1_000_000
# Sentinel for a null id inside tasks. As the largest long, it sorts last in ties.
_NO_ID = 2**63 - 1
_SHARD_SCHEMA = """tier int, doc_ids array<long>, lengths array<long>, total_length long,
    terms array<long>, sizes array<long>, documents binary, counts binary"""
# Each shard is a single multi-megabyte row, so write one row group per shard.
_SHARD_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": "1024",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SearchIndex:
    """Index shards (one per row), the document `frequency` per `term`, and corpus statistics."""

    shards: DataFrame
    frequencies: DataFrame
    shard_count: int
    document_count: int
    mean_length: float


@dataclass(frozen=True)
class _QueryBlock:
    """Queries sorted by their hashes (`numbers`), stored as indices into a sorted term array."""

    numbers: np.ndarray
    queries: Ragged
    terms: np.ndarray
    weights: np.ndarray


def build_index(documents: DataFrame) -> SearchIndex:
    """Index every row, including duplicates and null ids. Terms are lowercase alphanumeric."""
    shards = select_id_and_text(documents).mapInArrow(_index_partition, _SHARD_SCHEMA)
    shards = materialize(shards, _SHARD_OPTIONS)
    posting_sizes = shards.select(
        F.inline(F.arrays_zip("terms", "sizes")).alias("term", "size")
    )
    frequencies = materialize(
        posting_sizes.groupBy("term").agg(F.sum("size").alias("frequency"))
    )
    totals = shards.agg(
        F.count("*"), F.sum(F.size("lengths")), F.sum("total_length")
    ).first()
    shard_count, document_count, total_length = (total or 0 for total in totals)
    mean_length = total_length / document_count if total_length else 1.0
    return SearchIndex(shards, frequencies, shard_count, document_count, mean_length)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return `query_id`, `rank`, `doc_id` and `score` for the top `k` documents per query.

    Each row of `query_id` and `text` is a query, in which each distinct term counts once. A term's
    IDF weight is `ln(1 + (N - df + 0.5) / (df + 0.5))`. Ties are broken by ascending `doc_id`,
    nulls last. A document must share a term with the query to match, so null or empty queries and
    documents never match.
    """
    if k < 1 or not 0 <= k1 <= 10 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 from 0 to 10, and b from 0 to 1")
    parsed = queries.select(
        "query_id", map_texts(_hash_distinct_terms, "array<long>").alias("terms")
    )
    parsed = materialize(parsed.withColumn("number", F.xxhash64("query_id", "terms")))
    distinct = parsed.dropDuplicates(["number"])
    term_count = parsed.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    block_count = math.ceil(term_count / QUERY_BLOCK_TERMS)
    blocks = (
        distinct.where(F.pmod("number", F.lit(block_count)) == n)
        for n in range(block_count)
    )
    hits = [
        _search_block(index, _load_block(index, block), k, k1, b) for block in blocks
    ]
    return (
        reduce(DataFrame.union, hits)
        .join(parsed.select("number", "query_id"), "number")
        .select(
            "query_id",
            "rank",
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            (F.col("units") / _SCORE_UNITS).alias("score"),
        )
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard_number = TaskContext.get().partitionId()
    buffer = []
    doc_count = 0
    buffer_size = 0
    for rows, texts in iter_document_chunks(batches):
        words = terms(texts)
        codes, doc_indices, counts = words.counts()
        buffer.append(
            (
                rows["doc_id"].fill_null(_NO_ID).to_numpy().copy(),
                words.codes.sizes,
                words.vocabulary_hashes().view(np.int64)[codes],
                (doc_count + doc_indices).astype("<i4"),
                counts.astype("<i4"),
            )
        )
        doc_count = doc_count + len(texts)
        buffer_size = buffer_size + len(texts) + len(codes)
        if buffer_size >= SHARD_POSTINGS:
            yield _build_shard(shard_number, *map(np.concatenate, zip(*buffer)))
            shard_number = shard_number + 1
            buffer = []
            doc_count = 0
            buffer_size = 0
    if buffer:
        yield _build_shard(shard_number, *map(np.concatenate, zip(*buffer)))


def _build_shard(
    shard_number: int,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    term_hashes: np.ndarray,
    documents: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Group postings by term into a shard. Every 8th shard has tier >= 1, every 64th tier >= 2."""
    order = np.argsort(term_hashes, kind="stable")
    distinct_terms, sizes = np.unique(term_hashes[order], return_counts=True)
    tier = sum(shard_number % _WAVE_GROWTH**power == 0 for power in range(1, 12))
    return pa.record_batch(
        {
            "tier": pa.array([tier], pa.int32()),
            "doc_ids": [doc_ids],
            "lengths": [lengths],
            "total_length": [lengths.sum()],
            "terms": [distinct_terms],
            "sizes": [sizes],
            "documents": [documents[order].tobytes()],
            "counts": [counts[order].tobytes()],
        }
    )


def _hash_distinct_terms(texts: pa.Array) -> pa.Array:
    words = terms(texts)
    hashes = words.spread(words.vocabulary_hashes().view(np.int64))
    return pa.array(map(np.unique, hashes), pa.list_(pa.int64()))


def _load_block(index: SearchIndex, queries: DataFrame) -> _QueryBlock:
    """Collect a block of queries with their IDF weights, dropping terms that are not indexed."""
    query_terms = queries.select(F.explode("terms").alias("term")).distinct()
    term_stats = (
        index.frequencies.join(query_terms, "term", "left_semi")
        .toArrow()
        .sort_by("term")
    )
    known_terms = term_stats["term"].to_numpy()
    frequencies = term_stats["frequency"].to_numpy()
    rows = queries.select("number", "terms").toArrow().sort_by("number")
    hashes = Ragged.of_lists(rows["terms"].combine_chunks())
    term_indices = find_sorted(known_terms, hashes.values).astype(np.int32)
    return _QueryBlock(
        rows["number"].to_numpy(),
        hashes.with_values(term_indices).where(term_indices >= 0),
        known_terms,
        np.log1p((index.document_count - frequencies + 0.5) / (frequencies + 0.5)),
    )


def _iter_shard_tiers(index: SearchIndex) -> Iterator[DataFrame]:
    top_tier = 0
    while index.shard_count > _WAVE_GROWTH ** (top_tier + 1):
        top_tier += 1
    yield index.shards.where(F.col("tier") >= top_tier)
    yield from (
        index.shards.where(F.col("tier") == tier) for tier in reversed(range(top_tier))
    )


def _search_block(
    index: SearchIndex, block: _QueryBlock, k: int, k1: float, b: float
) -> DataFrame:
    sc = index.shards.sparkSession.sparkContext
    mean_length = index.mean_length
    block_bc = sc.broadcast(block)
    checkpoint = IterationCheckpoint()
    top_hits = None
    rank_window = Window.partitionBy("number").orderBy(F.desc("units"), "doc_id")
    for shards in _iter_shard_tiers(index):
        kth_hits = top_hits.where(F.col("rank") == k).collect() if top_hits else []
        thresholds_bc = sc.broadcast(
            {hit.number: (hit.units, hit.doc_id) for hit in kth_hits}
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_struct_array()):
                postings, queries = _open_shard(
                    shard, block_bc.value, mean_length, k1, b
                )
                yield _hits(
                    postings, block_bc.value.numbers, queries, thresholds_bc.value, k
                )

        hits = shards.mapInArrow(search_shards, "number long, doc_id long, units long")
        hits = hits.union(top_hits.drop("rank")) if top_hits else hits
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        top_hits = checkpoint.save(ranked.where(F.col("rank") <= k))
        thresholds_bc.destroy()
    block_bc.destroy()
    return top_hits


def _open_shard(
    shard: pa.StructScalar, block: _QueryBlock, mean_length: float, k1: float, b: float
) -> tuple[PostingLists, Ragged]:
    """Return BM25-scored posting lists for the block's terms and each query's indices into them."""
    doc_ids, lengths, shard_terms, sizes = (
        shard[name].values.to_numpy()
        for name in ("doc_ids", "lengths", "terms", "sizes")
    )
    indices = find_sorted(shard_terms, block.terms)
    in_shard = indices >= 0
    documents, counts = (
        Ragged.of_sizes(np.frombuffer(shard[name].as_buffer(), "<i4"), sizes).take(
            indices[in_shard]
        )
        for name in ("documents", "counts")
    )
    impacts = np.repeat(block.weights[in_shard] * (k1 + 1) * _SCORE_UNITS, counts.sizes)
    impacts *= counts.values
    impacts /= (
        counts.values + (k1 * (1 - b + b * lengths / mean_length))[documents.values]
    )
    postings = PostingLists(documents, np.ceil(impacts).astype(np.int32), doc_ids)
    queries = block.queries.where(in_shard[block.queries.values])
    return postings, queries.with_values((np.cumsum(in_shard) - 1)[queries.values])


def _hits(
    postings: PostingLists,
    numbers: np.ndarray,
    queries: Ragged,
    thresholds: dict,
    k: int,
) -> pa.RecordBatch:
    """Return the shard's hits that outrank each query's current k-th best hit."""
    results = [np.empty((3, 0), np.int64)]
    for query_hash, query in zip(numbers.tolist(), queries, strict=True):
        kth_score, kth_doc_id = thresholds.get(query_hash, (0, 0))
        doc_ids, scores = postings.top(query, k, kth_score)
        hits = np.stack([np.full(len(doc_ids), query_hash), doc_ids, scores])
        results.append(hits[:, (scores > kth_score) | (doc_ids < kth_doc_id)])
    return pa.record_batch(list(np.hstack(results)), ["number", "doc_id", "units"])
