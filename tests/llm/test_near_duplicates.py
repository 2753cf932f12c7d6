import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, replace_random_words, prose, to_multiset
from wardledger.llm import near_duplicates, queries, superminhash, union_find
from wardledger.llm.arrays import Ragged, mix64
from wardledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardledger.llm.superminhash import SIGNATURE_LENGTH, compute_signatures


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [x for x in shingle_sets if x[0] is not None and x[1]], 2
    ):
        intersection_size = len(a & b)
        if 100 * intersection_size >= threshold_pct * (
            len(a) + len(b) - intersection_size
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    ]


def reference_signature(elements: np.ndarray) -> list[int]:
    """Compute a SuperMinHash signature with a full permutation per element (no early stopping)."""
    slot_minima = [(SIGNATURE_LENGTH, 0)] * SIGNATURE_LENGTH
    for element in elements.tolist():
        slots = list(range(SIGNATURE_LENGTH))
        rng_states = [
            (element + (rank + 1) * superminhash._GOLDEN_GAMMA) % 2**64
            for rank in range(SIGNATURE_LENGTH)
        ]
        for rank, hash_value in enumerate(
            mix64(np.array(rng_states, np.uint64)).tolist()
        ):
            swap_index = rank + ((hash_value >> 40) * (SIGNATURE_LENGTH - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            slot_minima[slots[rank]] = min(
                slot_minima[slots[rank]], (rank, hash_value % 2**40)
            )
    return [fraction % 2**16 for _, fraction in slot_minima]


def test_early_stopping_preserves_signatures():
    sizes = np.array([1, 2, 0, 30, 400])
    sets = Ragged.of_sizes(mix64(np.arange(1, sizes.sum() + 1, dtype=np.uint64)), sizes)
    for elements, signature in zip(sets, compute_signatures(sets), strict=True):
        assert not len(elements) or signature.tolist() == reference_signature(elements)


def test_jaccard_estimates_have_lower_variance_than_minhash():
    elements = mix64(np.arange(1, 50 * 400 + 1, dtype=np.uint64)).reshape(400, 50)
    signatures_a, signatures_b = (
        compute_signatures(Ragged.of_sizes(subset.ravel(), np.full(400, 45)))
        for subset in (elements[:, :45], elements[:, 5:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / SIGNATURE_LENGTH


def test_handles_edge_case_rows_and_exact_similarity_threshold(documents):
    words = prose(1, 13).split()
    rows = EDGE_CASE_ROWS + [
        (20, " ".join(words)),
        (21, "\n".join(words[:11]).upper()),
        (22, " ".join(words[3:])),
        (23, "ONE"),
        (24, "a row without an id"),
        (25, "two different texts"),
        (26, "É"),
        (27, "é"),
        (28, replace_random_words(prose(9, 60_000), 1, 500)),
    ]
    actual = group_near_duplicates(documents(*rows), shingle_words=4).collect()
    assert to_multiset(actual) == to_multiset(brute_force_groups(rows, 4))
    assert {(row.doc_id, row.component_id) for row in actual if not row.kept} == {
        (21, 20),
        (23, 4),
        (25, 6),
        (28, 9),
    }


def test_skewed_buckets_match_brute_force_groups(
    documents, as_if_large, tiny_batches, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 4 * near_duplicates.DOCUMENT_WEIGHT
    )
    boilerplate = prose(1, 100)
    original = prose(2, 100)
    texts = [replace_random_words(original, n, 1 + n % 3) for n in range(60)] + [
        original
    ] * 60
    texts += [f"{boilerplate} {prose(n, 8 + n % 30)}" for n in range(100, 160)]
    texts += [replace_random_words(text, 5, 2) for text in texts[-30:]]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert to_multiset(
        group_near_duplicates(documents(*rows)).collect()
    ) == to_multiset(brute_force_groups(rows, 5))


def test_flatten_maps_long_chain_to_component_root(table, tiny_batches, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 10)
    nodes = random.Random(0).sample(range(1, 200), 199)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(1001, 1000)]
    components_df = union_find.flatten(table(union_find.LINK_SCHEMA, *edges))
    assert to_multiset(components_df.collect()) == to_multiset(
        [*((n, 1) for n in range(2, 200)), (1001, 1000)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    text = prose(3, 200)
    deduplicated_df = drop_near_duplicates(
        documents(*EDGE_CASE_ROWS, (31, text), (30, replace_random_words(text, 1, 2)))
    )
    expected_df = documents(
        *dict.fromkeys(EDGE_CASE_ROWS), (30, replace_random_words(text, 1, 2))
    )
    assert deduplicated_df.columns == expected_df.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(expected_df.collect())


def test_empty_input_yields_no_groups(documents):
    assert group_near_duplicates(documents()).isEmpty()


def test_query_matches_brute_force_groups(spark, medium_dir, corpus):
    expected = brute_force_groups([(row["doc_id"], row["text"]) for row in corpus], 4)
    assert to_multiset(
        queries.near_duplicate_groups(spark, medium_dir).collect()
    ) == to_multiset(expected)
