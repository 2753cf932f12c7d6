"""Tests for toxicity scoring. The toxic terms are made-up nonsense words."""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, prose, to_multiset
from wardledger.llm import crf, queries
from wardledger.llm.arrays import Ragged
from wardledger.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for _ in range(3):
        words.insert(
            rng.randrange(80), rng.choice(["Dweeble", f"snerk{prose(seed, 1)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(documents, table):
    rows = [(n, prose(n, 80) if n % 4 else make_toxic_text(n)) for n in range(100, 400)]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 400)]
    labels += labels[:20] + [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(*EDGE_CASE_ROWS, *rows), table(LABELS_SCHEMA, *labels), 150
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 7.0])
def test_crf_marginals_match_brute_force_enumeration(coupling):
    sizes = np.array([1, 0, 9, 2, 6])
    scores = Ragged.of_sizes(
        np.random.default_rng(0).normal(-coupling, 2, sizes.sum()), sizes
    )
    unary, pairwise = crf.forward_backward(scores, coupling)
    for row, start in zip(scores, scores.bounds):
        tags = np.array(list(product([0, 1], repeat=len(row))))
        pairs = tags[:, 1:] * tags[:, :-1]
        probs = np.exp(tags @ row + coupling * pairs.sum(axis=1))
        probs /= probs.sum()
        assert unary[start : start + len(row)] == pytest.approx(probs @ tags)
        assert pairwise[start : start + pairs.shape[1]] == pytest.approx(probs @ pairs)


def test_tagger_learns_phrases_from_labelled_tokens(table, documents):
    rows = []
    for n in range(300):
        phrase = [["rotten", "gourd"], ["rotten", "wood"], ["ripe", "gourd"]][n % 3]
        tokens = [*prose(n, 5).split(), *phrase, *prose(n + 300, 5).split()]
        rows.append((tokens, [n % 3 == 0 and token in phrase for token in tokens]))
    rows += [
        (None, None),
        ([], []),
        (["odd"], [True, False]),
        ([None, "word"], [False, None]),
    ]
    tagger = fit_tagger(table("tokens array<string>, tags array<boolean>", *rows))
    text = "É ripe gourd, rotten wood 🙂 you ROTTEN  gourd! bye"
    (scored,) = score_toxicity(documents((1, text)), ToxicityModel(tagger)).collect()
    assert [text[start:end] for start, end in scored.spans] == ["ROTTEN  gourd"]


def test_model_generalizes_to_unseen_documents_and_words(
    documents, model, tiny_batches
):
    texts = {
        n: prose(n, 80) if n % 2 else make_toxic_text(n) for n in range(1000, 1060)
    }
    for row in score_toxicity(documents(*texts.items()), model).collect():
        assert row.score > 0.7 if row.doc_id % 2 == 0 else row.score < 0.3
        flagged = " ".join(
            texts[row.doc_id][start:end] for start, end in row.spans
        ).split()
        assert flagged == [
            x for x in texts[row.doc_id].split() if x.startswith(("Dwe", "snerk"))
        ]


def test_edge_cases_get_low_scores(documents, model):
    scored = score_toxicity(documents(*EDGE_CASE_ROWS), model).collect()
    assert to_multiset([row.doc_id] for row in scored) == to_multiset(
        [n] for n, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.7 and not row.spans for row in scored)
    assert {row.score for row in scored if not row.n_words} == {0}


@pytest.mark.parametrize("labels", [[], [(4, 0), (9, 0)], [(4, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(documents, table, labels):
    degenerate_model = fit_toxicity_model(
        documents(*EDGE_CASE_ROWS), table(LABELS_SCHEMA, *labels)
    )
    assert all(
        row.score < 0.7
        for row in score_toxicity(
            documents(*EDGE_CASE_ROWS), degenerate_model
        ).collect()
    )
    assert score_toxicity(documents(), degenerate_model).isEmpty()


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    confusion_matrix = to_multiset(
        (x["toxic"], scored[x["doc_id"]].predicted)
        for x in labels
        if scored[x["doc_id"]].held_out
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
