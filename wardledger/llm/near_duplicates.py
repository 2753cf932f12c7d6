"""Group near-duplicate documents with SuperMinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Signatures are split into bands. Documents that match on a band share a bucket.
3. Each bucket is partitioned into tiles of bounded size. Within a tile, pairs with similar
   signatures are verified on their full shingle sets, skipping pairs that are already connected.
   A task only emits links that merge two groups.
4. If a bucket with multiple tiles still contains multiple groups, its tiles are compared with each
   other so that no candidate is missed. Two pruning rules limit the cost: members of the bucket's
   largest group aren't compared with each other, and a document is skipped if too many of its
   shingles appear in no other group for it to gain a link.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardledger.llm import union_find
from wardledger.llm.arrays import Ragged, to_struct_array
from wardledger.llm.batches import (
    select_id_and_text,
    map_texts,
    iter_text_chunks,
    rebatch_by_key,
)
from wardledger.llm.superminhash import (
    SIGNATURE_DTYPE,
    SIGNATURE_LENGTH,
    JaccardSimilarity,
    build_shingle_sets,
    compute_signatures,
)
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize

# Buckets are partitioned into blocks of about this many shingles. A tile is one or two blocks.
BLOCK_WEIGHT = 1_000_000
# Fixed overhead added to each document's shingle count, to bound the documents per block.
DOCUMENT_WEIGHT = 1_000
# Composite key: the id plus a hash of the text, which distinguishes rows that share an id.
_KEY = ["doc_id", "variant"]
_TILE_COLUMNS = ["tile", "band", "group", *_KEY]


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Two documents are linked if
    their shingle sets have a Jaccard similarity of at least `percent` percent; a pair exactly at
    the threshold is missed about three times in a million. `component_id` is the smallest id in
    the connected component, and only the document with that id is `kept`.

    A text shorter than `shingle_words` is one shingle. A null or blank text has no shingles or
    links. Rows that share an id count as one document, with the links of all its texts. A row with
    a null id has no links or component, and is kept.
    """
    similarity = JaccardSimilarity(shingle_words, percent)
    texts = select_id_and_text(documents).withColumn("variant", F.hash("text"))
    sketches = materialize(_sketch(texts, similarity))
    distinct_sketches, exact_links = _deduplicate_sketches(sketches)
    members = materialize(_assign_lsh_buckets(distinct_sketches, similarity))
    candidates = materialize(
        _load_candidates(texts, sketches, distinct_sketches, members)
    )

    near_links = _verify_candidate_links(
        _build_intra_block_tiles(members), candidates, similarity
    )
    links = union_find.flatten(materialize(exact_links).union(materialize(near_links)))
    links = _link_across_blocks(
        links, members.where(F.col("blocks") > 1), candidates, similarity
    )
    return _with_groups(sketches.select("doc_id", "n_shingles"), links).select(
        "doc_id",
        "n_shingles",
        F.col("group").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("group")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(documents, shingle_words, percent)
    flagged_ids = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unique_rows = lookup_join(
        rows, flagged_ids, "doc_id", "left_anti", match_nulls=True
    ).select("row.*")
    duplicate_ids = flagged_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = lookup_join(
        rows, duplicate_ids, "doc_id", "left_semi", match_nulls=True
    )
    deduplicated = duplicate_rows.groupBy("doc_id", "row.text").agg(
        F.first("row").alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _sketch(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def compute_sketches(text_chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(text_chunk, similarity.shingle_words)
        return to_struct_array(
            n_shingles=shingle_sets.sizes,
            fingerprint=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            signature=pa.array(
                map(bytes, compute_signatures(shingle_sets)), pa.binary()
            ),
        )

    sketch_col = map_texts(
        compute_sketches, "n_shingles long, fingerprint binary, signature binary"
    )
    return texts.select(*_KEY, sketch_col.alias("sketch")).select(*_KEY, "sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch with the smallest key per shingle set, and its duplicates' links to it."""
    linkable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representative = F.min(F.struct(*_KEY, "n_shingles", "signature"))
    distinct_sketches = materialize(
        linkable.groupBy("fingerprint")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("fingerprint", "copies", "first.*")
    )
    parents = distinct_sketches.where("copies > 1").select(
        "fingerprint", F.col("doc_id").alias("parent")
    )
    nodes = linkable.select("fingerprint", F.col("doc_id").alias("node"))
    links = lookup_join(nodes, parents, "fingerprint").select("node", "parent")
    return distinct_sketches, links.where("node != parent")


def _assign_lsh_buckets(
    distinct_sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per document and LSH bucket, excluding single-document buckets."""
    band_bytes = similarity.band_slots * SIGNATURE_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    banded = distinct_sketches.select(
        *_KEY,
        (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("leader"),
            _block_count(F.sum("weight")).alias("blocks"),
        )
        .where("size > 1")
        .drop("size")
    )
    return lookup_join(banded, shared_buckets, "bucket")


def _load_candidates(
    texts: DataFrame,
    sketches: DataFrame,
    distinct_sketches: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Load the signature and text of documents that share a bucket. No others are read again."""
    signatures = distinct_sketches.select(*_KEY, "signature").join(
        members, _KEY, "left_semi"
    )
    return lookup_join(texts, signatures, _KEY, sample_from=sketches).dropDuplicates(
        _KEY
    )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("bucket", *_KEY), F.col(count))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the bucket's lowest-id document to each to connect them."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_leader = F.col("doc_id") == F.col("leader")
    blocks = F.when(is_leader, all_blocks).otherwise(F.array(_block_id("blocks")))
    return (
        members.withColumn("block", F.explode(blocks))
        .withColumns({"tile": F.xxhash64("bucket", "block"), "group": F.col("doc_id")})
        .select(_TILE_COLUMNS)
    )


def _with_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    joined = rows.join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("group", F.coalesce("parent", "doc_id")).drop("parent")


def _link_across_blocks(
    links: DataFrame,
    multi_block_members: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Add the links between members of a bucket that didn't share a tile."""
    if multi_block_members.isEmpty():
        return links
    unresolved = _find_multi_group_buckets(
        materialize(_with_groups(multi_block_members, links))
    )
    if unresolved.isEmpty():
        return links
    isolated = _find_isolated_documents(unresolved, candidates, similarity)
    tiles = _build_cross_block_tiles(
        _find_multi_group_buckets(
            materialize(unresolved.join(isolated, _KEY, "left_anti"))
        )
    )
    new_links = materialize(_verify_candidate_links(tiles, candidates, similarity))
    return links if new_links.isEmpty() else union_find.flatten(links.union(new_links))


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return multi-group bucket members, with block counts for the largest group and the rest."""
    members = members.select("bucket", "band", "group", "weight", *_KEY)
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    buckets = group_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "group"))["group"].alias("main_group"),
        _block_count(F.max("weight")).alias("main_blocks"),
        _block_count(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    joined = lookup_join(
        members, materialize(buckets.where("other_blocks > 0")), "bucket"
    )
    return joined.withColumn("is_main", F.col("group") == F.col("main_group"))


def _find_isolated_documents(
    members: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find documents that share too few shingles with all other groups combined to match any."""

    def compute_shingles(text_chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(text_chunk, similarity.shingle_words)
        return shingle_sets.with_values(shingle_sets.values.view(np.int64)).lists()

    doc_groups = members.groupBy(_KEY).agg(
        F.min("group").alias("group"), F.every("is_main").alias("is_main")
    )
    docs = candidates.drop("signature").join(doc_groups, _KEY)
    docs = materialize(
        docs.withColumn("set", map_texts(compute_shingles, "array<long>")).drop("text")
    )
    exploded = docs.select(
        "*", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    is_shared = F.min("group") != F.max("group")
    shared_shingles = (
        exploded.groupBy("shingle").agg(is_shared.alias("is_shared")).where("is_shared")
    )
    non_main_shingles = exploded.where("NOT is_main").select(*_KEY, "size", "shingle")
    unshared_counts = (
        lookup_join(non_main_shingles, shared_shingles, "shingle", "left_anti")
        .groupBy(*_KEY, "size")
        .count()
    )
    max_overlap = F.col("size") - F.col("count")
    scaled_min_overlap = F.col("size").cast("long") * similarity.percent
    return unshared_counts.where(100 * max_overlap < scaled_min_overlap).select(*_KEY)


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, unless both belong to its largest group."""
    is_main = F.col("is_main")
    other_blocks = F.col("other_blocks")
    block_id = F.when(is_main, other_blocks + _block_id("main_blocks")).otherwise(
        _block_id("other_blocks")
    )
    partner_count = F.when(is_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    return (
        members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), partner_count - 1))
        )
        .withColumn(
            "tile", F.xxhash64("bucket", F.sort_array(F.array(block_id, "partner")))
        )
        .select(_TILE_COLUMNS)
    )


def _verify_candidate_links(
    tiles: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return links between groups in each tile, joining text only where signatures are similar."""

    def filter_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            groups, has_match = batch["group"].to_numpy(), np.zeros(
                batch.num_rows, bool
            )

            def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                return (groups[left] != groups[right]) & ~(
                    has_match[left] & has_match[right]
                )

            for left, right in _iter_candidate_pairs(batch, similarity, should_compare):
                has_match[left] = has_match[right] = True
            yield batch.filter(has_match)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            chunks = (texts for _, texts in iter_text_chunks(batch["text"]))
            shingle_sets = [
                x
                for texts in chunks
                for x in build_shingle_sets(texts, similarity.shingle_words)
            ]
            forest = union_find.UnionFind(batch["group"].to_numpy())
            for left, right in _iter_candidate_pairs(batch, similarity, forest.apart):
                is_similar = [
                    similarity.holds(shingle_sets[i], shingle_sets[j])
                    for i, j in zip(left, right)
                ]
                forest.unite(left[is_similar], right[is_similar])
            yield forest.links()

    def join_and_partition(rows: DataFrame, column_name: str) -> DataFrame:
        # Each document appears in only a few tiles per band, so this join has no hot key.
        joined = rows.join(candidates.select(*_KEY, column_name), _KEY)
        return joined.repartition("tile").sortWithinPartitions("tile")

    with_signatures = join_and_partition(tiles, "signature")
    signature_matches = with_signatures.mapInArrow(
        filter_by_signature, with_signatures.schema
    )
    return join_and_partition(signature_matches, "text").mapInArrow(
        verify_pairs, union_find.LINK_SCHEMA
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    similarity: JaccardSimilarity,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same tile with similar signatures, one row offset at a time.

    A pair may match on many bands, but is only emitted for the first of them.
    """
    tile_ids = tiles["tile"].to_numpy()
    band_ids = tiles["band"].to_numpy()
    signatures = Ragged.of_bytes(
        tiles["signature"].cast(pa.large_binary()), SIGNATURE_DTYPE
    )
    signatures = signatures.values.reshape(-1, SIGNATURE_LENGTH)
    banded_shape = similarity.bands, similarity.band_slots
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    rows, offset = np.arange(len(tile_ids)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        left = rows[should_compare(rows, rows + offset)]
        slot_matches = signatures[left] == signatures[left + offset]
        is_similar = (
            np.count_nonzero(slot_matches, axis=1) >= similarity.min_equal_slots
        )
        if is_similar.any():
            left = left[is_similar]
            slot_matches = slot_matches[is_similar, : np.prod(banded_shape)]
            left = left[
                slot_matches.reshape(-1, *banded_shape).all(axis=2).argmax(axis=1)
                == band_ids[left]
            ]
            yield left, left + offset
        offset += 1
