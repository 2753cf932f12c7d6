import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, replace_random_words, prose, to_multiset
from wardledger.llm import decontamination, latent_space, queries
from wardledger.llm.decontamination import (
    align,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wardledger.llm.words import terms

BENCHMARK_SCHEMA = "item_id long, text string"


def test_alignment_matches_recursive_lcs():
    rng = np.random.default_rng(0)
    weights = rng.random(6)
    for _ in range(50):
        item, region = rng.integers(1, 6, 12), rng.integers(0, 6, rng.integers(30))

        @cache
        def compute_lcs(i: int, j: int, weighted: bool) -> float:
            if not i or not j:
                return 0
            match_score = (item[i - 1] == region[j - 1]) * (
                weights[item[i - 1]] if weighted else 1
            )
            skip_score = max(
                compute_lcs(i - 1, j, weighted), compute_lcs(i, j - 1, weighted)
            )
            return max(skip_score, compute_lcs(i - 1, j - 1, weighted) + match_score)

        item_str, region_str = (
            "".join(map(str, term_ids)) for term_ids in (item, region)
        )
        longest_run = max(
            j - i
            for i in range(13)
            for j in range(i, 13)
            if item_str[i:j] in region_str
        )
        expected = (
            compute_lcs(12, len(region), False),
            compute_lcs(12, len(region), True),
            longest_run,
        )
        assert align(item, region, weights) == pytest.approx(expected)


def test_contiguous_item_aligns_fully_and_truncated_item_partially():
    item = np.array([1, 2, 1])
    weights = np.array([0, 0.5, 2])
    assert align(item, np.array([1, 0, 1, 2, 1]), weights) == (3, 3.0, 3)
    assert align(item, np.array([0, 1, 2]), weights) == (2, 2.5, 2)


def test_distributed_fit_finds_top_singular_vectors(table):
    texts = [replace_random_words(prose(n % 4, 30), n, 3) for n in range(80)]
    text_array = pa.array(texts, pa.large_string())
    vocabulary = terms(text_array).vocabulary
    lexicon = latent_space.Lexicon(vocabulary, np.append(0, np.ones(len(vocabulary))))
    passages_df = table(
        "text string, scale double", *[(text, 1.0) for text in texts]
    ).repartition(3)
    vectors = latent_space.fit_term_vectors(passages_df, lexicon, rank=4)

    matrix = np.array(
        [np.isin(range(len(vectors)), row) for row in lexicon.number(text_array)], float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    expected = eigenvectors[:, -4:] / np.sqrt(eigenvalues[-4:])
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_latent_space_is_fitted_on_all_passages(documents, table, monkeypatch):
    item = prose(1, 20)
    rng = random.Random(0)
    fits = []
    texts = [
        " ".join(rng.choices([*item.split(), *["other"] * 80], k=90))
        for _ in range(2100)
    ]

    def record_fit(passages, lexicon, rank):
        fits.append((lexicon, latent_space.fit_term_vectors(passages, lexicon, rank)))
        return fits[-1][1]

    monkeypatch.setattr(decontamination, "fit_term_vectors", record_fit)
    find_leaks(
        documents(*enumerate(texts), (-1, None), (-2, "")),
        table(BENCHMARK_SCHEMA, (1, item)),
    )
    [(lexicon, vectors)] = fits

    term_ids = lexicon.number(pa.array([item, *texts], pa.large_string()))
    passages = [
        ids[start : start + 32] for ids in term_ids for start in range(0, len(ids), 32)
    ]
    matrix = (
        np.array([np.isin(range(len(vectors)), x) for x in passages]) * lexicon.weights
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)
    matrix[1:] *= np.sqrt(0.25 / (len(passages) - 1))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    expected = (
        lexicon.weights[:, None] * eigenvectors / np.sqrt(eigenvalues.clip(min=1))
    )
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-6)


def test_detects_paraphrases_partial_items_with_answers_and_excerpts(documents, table):
    short = prose(1, 6)
    medium = prose(2, 40)
    long = prose(3, 600)
    half_replaced = " ".join(
        word if n % 2 else "other" for n, word in enumerate(medium.split())
    )
    shuffled = " ".join(random.Random(0).sample(medium.split(), 40))
    snippets = {
        100: short.upper().replace(" ", ", "),
        101: replace_random_words(medium, 1, 12),
        102: f"{half_replaced} so it is forty two",
        103: " ".join(long.split()[300:360]),
        104: f"{medium} {short}",
        200: half_replaced,
        201: shuffled,
        202: "yes it is forty two",
    }
    rows = [
        (n, f"{prose(n, 77)} {text} {prose(-n, 50)}") for n, text in snippets.items()
    ]
    rows += [
        (105, f"{prose(5, 60_000)} {medium}"),
        *((n, prose(n, 200)) for n in range(300, 400)),
    ]
    items = [
        (1, short, None),
        (2, medium, "Forty-two"),
        (3, long, ""),
        (4, "yes", "yes"),
    ]
    leaks = find_leaks(
        documents(*rows), table(f"{BENCHMARK_SCHEMA}, answer string", *items)
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (100, 1),
        (101, 2),
        (102, 2),
        (103, 3),
        (104, 1),
        (104, 2),
        (105, 2),
    ]


def test_detects_13_gram_overlaps_but_not_12_gram_overlaps(documents, table):
    items = [prose(n, 64).split() for n in range(40)]
    ngram_starts = [(n, start) for n in range(len(items)) for start in range(0, 52, 3)]

    def build_texts(ngram_size: int) -> list[str]:
        ngrams = (
            " ".join(items[n][start : start + ngram_size]) for n, start in ngram_starts
        )
        return [
            f"{'before ' * (n % 70)}{x}{' after' * (n % 9)}"
            for n, x in enumerate(ngrams)
        ]

    docs_df = documents(*enumerate(build_texts(13) + build_texts(12)))
    leaks_df = find_leaks(
        docs_df, table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    )
    expected = [(doc_id, n, 13) for doc_id, (n, _) in enumerate(ngram_starts)]
    assert to_multiset(
        leaks_df.select("doc_id", "item_id", "longest_run").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "min_cosine", [decontamination.ContaminationConfig.min_cosine, 2.0]
)
def test_leaks_match_brute_force_alignment(documents, table, min_cosine):
    rng = random.Random(0)
    items = [prose(n, size).split() for n, size in enumerate([5, 7, 12, 20, 20, 36])]
    answers = ["", "", "", "", "forty two", "yes"]
    texts = []
    for n in range(72):
        words = ["other"] * rng.randrange(60)
        keep_rate = rng.uniform(0.35, 1.1)
        gap = n // 6
        for word in items[n % 6]:
            words += [word] * (rng.random() < keep_rate) + ["other"] * rng.randint(
                0, 2 * gap
            )
        texts.append(" ".join([*words, answers[n % 6] * (n % 5 > 0)]))
    docs_df = documents(*enumerate(texts))

    item_texts = [*map(" ".join, items)]
    columns = [pa.array(x, pa.large_string()) for x in (item_texts, answers, texts)]
    lexicon = latent_space.compute_idf_weights(
        docs_df, terms(pa.concat_arrays(columns[:2])).vocabulary
    )
    item_terms, answer_terms, doc_terms = map(lexicon.number, columns)
    expected = {}
    for i, (item, answer) in enumerate(zip(item_terms, answer_terms)):
        answer = answer if len(answer) else item[-5:]
        window_size = 96 + len(item) + len(item) // 2 * 2 + len(answer)
        for n, doc in enumerate(doc_terms):
            for start in range(
                max(len(doc) - window_size, 0) + 1 if np.isin(item, doc).any() else 0
            ):
                region = doc[start : start + window_size]
                lcs_length, lcs_weight, longest_run = align(
                    item, region, lexicon.weights
                )
                lcs_ratio = round(
                    min(
                        lcs_length / len(item), lcs_weight / lexicon.weights[item].sum()
                    ),
                    9,
                )
                threshold = (
                    0.4
                    if "".join(map(chr, answer)) in "".join(map(chr, region))
                    else 0.55
                )
                if (
                    longest_run >= 13
                    or lcs_ratio >= threshold
                    and (lcs_length >= 8 or longest_run == len(item))
                ):
                    expected[n, i] = max(lcs_ratio, expected.get((n, i), 0))

    benchmark_df = table(
        f"{BENCHMARK_SCHEMA}, answer string", *zip(range(6), item_texts, answers)
    )
    leaks = find_leaks(
        docs_df,
        benchmark_df,
        decontamination.ContaminationConfig(min_cosine=min_cosine),
    ).collect()
    assert 15 < len(expected) < len(texts)
    assert {(x.doc_id, x.item_id): x.lcs_share for x in leaks} == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_with_multi_block_benchmark(
    documents, table, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    item_a, item_b = prose(1, 20), prose(2, 20)
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        (3, item_a),
        (3, item_a),
        (2, item_a),
        (None, item_b),
        (5, None),
        (6, ""),
    )
    contaminated_rows = [(5, item_a), (None, item_b), (40, item_a), (40, item_a)]
    docs_df = documents(*EDGE_CASE_ROWS, *contaminated_rows)
    expected = [(n, False, 0, None, 0.0) for n, _ in EDGE_CASE_ROWS] + [
        (None, True, 1, None, 1.0)
    ]
    expected += [(n, True, 2, 2, 1.0) for n in (5, 40, 40)]
    assert to_multiset(
        flag_contaminated(docs_df, benchmark_df).collect()
    ) == to_multiset(expected)
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df).collect()
    ) == to_multiset(documents(*EDGE_CASE_ROWS).collect())


def test_item_with_two_variants_is_counted_once(documents, table):
    item_text = prose(1, 30)
    benchmark_df = table(
        BENCHMARK_SCHEMA, (7, item_text), (7, replace_random_words(item_text, 1, 3))
    )
    flags = flag_contaminated(
        documents((1, item_text), (2, prose(2, 30))), benchmark_df
    ).collect()
    assert to_multiset(flags) == to_multiset(
        [(1, True, 1, 7, 1.0), (2, False, 0, None, 0.0)]
    )


def test_empty_inputs_yield_no_contamination(documents, table):
    assert flag_contaminated(
        documents(), table(BENCHMARK_SCHEMA, (1, prose(1, 20)))
    ).isEmpty()
    assert (
        drop_contaminated(documents((1, prose(1, 20))), table(BENCHMARK_SCHEMA)).count()
        == 1
    )


def test_recall_and_precision_against_brute_force_alignment(documents, table, corpus):
    rng = random.Random(0)
    tokenized_docs = [re.findall(r"[^\W_]+", row["text"].lower()) for row in corpus]
    diverse_docs = [x for x in tokenized_docs if len(set(x[100:140])) > 30]
    items = [x[100 : 100 + rng.randint(15, 60)] for x in diverse_docs[:300]]
    perturbed_items = [
        replace_random_words(" ".join(x), n, len(x) * (n % 4) // 10)
        for n, x in enumerate(items)
    ]
    item_doc_pairs = zip(perturbed_items, reversed(diverse_docs))
    rows = list(
        enumerate(
            " ".join([*doc[:70], item, *doc[70:99]]) for item, doc in item_doc_pairs
        )
    )
    benchmark_df = table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    actual = {
        (x.doc_id, x.item_id)
        for x in find_leaks(documents(*rows), benchmark_df).collect()
    }

    def compute_lcs_ratio(item: list[str], doc: list[str]) -> float:
        if len(set(item) & set(doc)) < 0.3 * len(set(item)):
            return 0
        term_ids = np.unique(item + doc, return_inverse=True)[1]
        return align(*np.split(term_ids, [len(item)]), np.ones(len(term_ids)))[0] / len(
            item
        )

    lcs_ratios = {
        (n, i): compute_lcs_ratio(x, text.split())
        for n, text in rows
        for i, x in enumerate(items)
    }
    expected = {pair for pair, ratio in lcs_ratios.items() if ratio >= 0.7}
    assert len(expected) >= 300
    assert len(actual & expected) >= 0.98 * len(expected)
    assert sum(lcs_ratios[pair] < 0.4 for pair in actual) <= 0.02 * len(actual)


def test_query_flags_exactly_the_documents_containing_an_item(
    spark, medium_dir, corpus
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    item_pattern = re.compile("|".join(map(normalize, items)))
    expected = {
        row["doc_id"]: bool(item_pattern.search(normalize(row["text"])))
        for row in corpus
    }
    flags_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == expected
