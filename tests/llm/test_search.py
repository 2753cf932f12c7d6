import math
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.texts import EDGE_CASE_ROWS, prose
from wardledger.llm import queries, search
from wardledger.llm.arrays import Ragged
from wardledger.llm.posting_lists import PostingLists


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    term_freqs = [(doc_id, Counter(tokenize(text))) for doc_id, text in rows]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        x: math.log1p((len(rows) - n + 0.5) / (n + 0.5)) for x, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(rows)

    def bm25_score(terms: set, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[x] * 2.2 * tf[x] / (tf[x] + length_norm) for x in terms & tf.keys()
        )

    hits = []
    for query_id, text in query_rows:
        terms = set(tokenize(text))
        scored = [
            (doc_id, bm25_score(terms, tf))
            for doc_id, tf in term_freqs
            if terms & tf.keys()
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1)]
    return hits


def assert_same_hits(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(hits, key=lambda hit: str(hit[:3])) for hits in (actual, expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-4
    )


@pytest.mark.parametrize("k", [1, 10, 100])
def test_pruning_skips_postings_without_changing_results(k):
    rng = np.random.default_rng(k)
    term_probs = np.geomspace(0.9, 0.001, 200)[:, None]
    impacts = rng.integers(1, 6, (200, 3000)) * np.ceil(-5 * np.log(term_probs)).astype(
        int
    )
    impacts = (impacts * (rng.random(impacts.shape) < term_probs)).astype(np.int32)
    postings = Ragged.of_sizes(
        np.nonzero(impacts)[1], np.count_nonzero(impacts, axis=1)
    )
    doc_ids = rng.permutation(3000)
    index = PostingLists(postings, impacts[impacts > 0], doc_ids)
    total_postings = 0
    for size in [0, 1, 2, 5, 20, 80] * 10:
        query = rng.choice(200, size, replace=False)
        scores = impacts[query].sum(axis=0)
        top_k = np.lexsort((doc_ids, -scores))[:k]
        for min_score in (0, int(scores[top_k[k // 2]])):
            hits = top_k[scores[top_k] >= max(min_score, 1)]
            ids, top_scores = index.top(query, k, min_score)
            assert (ids.tolist(), top_scores.tolist()) == (
                doc_ids[hits].tolist(),
                scores[hits].tolist(),
            )
            total_postings += postings.sizes[query].sum()
    assert index.postings_walked < 0.8 * total_postings


def test_edge_cases_and_ties_across_shards_and_query_blocks(
    documents, table, monkeypatch
):
    monkeypatch.setattr(search, "QUERY_BLOCK_TERMS", 3000)
    rows = EDGE_CASE_ROWS + [(n, prose(n % 20, 150)) for n in range(100, 220)]
    query_rows = EDGE_CASE_ROWS + [
        (50, prose(3, 150)),
        (51, prose(4, 2)),
        (52, "nowhere"),
    ]
    index = search.build_index(documents(*rows).repartition(12))
    assert index.shard_count == 12
    hits_df = search.search(
        index, table("query_id long, text string", *query_rows), k=4
    )
    assert_same_hits(hits_df.collect(), brute_force_search(rows, query_rows, 4))


def test_empty_input_returns_no_hits(documents, table):
    schema = "query_id long, text string"
    assert search.search(
        search.build_index(documents()), table(schema, (1, "word"))
    ).isEmpty()
    assert search.search(
        search.build_index(documents((1, "word"))), table(schema)
    ).isEmpty()
    assert search.search(
        search.build_index(documents((1, ""))), table(schema, (1, "a"))
    ).isEmpty()


def test_similar_documents_matches_brute_force_search(spark, medium_dir, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 50 == 0], 10)
    assert_same_hits(queries.similar_documents(spark, medium_dir).collect(), expected)
