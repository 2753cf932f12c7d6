"""Tests for secret detection and redaction. All credentials are synthetic random strings."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, prose, to_multiset
from wardledger.llm import queries
from wardledger.llm.format_grammar import infer_automaton, encode_symbols
from wardledger.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets

HEX_CHARS = string.digits + "abcdef"
UPPER_ALPHANUMERIC = string.digits + string.ascii_uppercase
ALPHANUMERIC = string.digits + string.ascii_letters


def make_fake_secret(seed: int, alphabet: str, length: int, prefix: str = "") -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_rule_spans(
    text: str, assign_group: int = 2
) -> list[tuple[str, int, int]]:
    pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *x.span(assign_group)) for x in assignments if len(x[2]) >= 8]
    spans += [
        ("access", *x.span())
        for x in re.finditer("AKIA[A-Z0-9]+", text)
        if len(x[0]) >= 16
    ]
    spans += [
        ("hex", *x.span()) for x in re.finditer("[0-9a-f]+", text) if len(x[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(documents, table):
    negatives = [
        (n, f"{prose(n, 3).replace(' ', '')} and host{n}.example.com.")
        for n in range(300)
    ]
    positives = [
        (n, f"token = {make_fake_secret(n, HEX_CHARS, 40)}") for n in range(60)
    ]
    credentials = [
        ("demo", make_fake_secret(n, ALPHANUMERIC, 30, "demo_")) for n in range(200)
    ]
    credentials += [(None, "without a kind"), ("demo", None)]
    return fit_secret_model(
        documents(*negatives, *positives),
        table("kind string, secret string", *credentials),
    )


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(
        make_fake_secret(n, UPPER_ALPHANUMERIC, 16, "DEMO") for n in range(300)
    )
    assert 5 <= len(automaton.log_odds) <= 8
    assert all(
        sum(2**log_p for log_p in row) == pytest.approx(1) for row in automaton.log_odds
    )

    def log_likelihood(text: str) -> float:
        return automaton.log_likelihood(encode_symbols(text.encode()))

    unseen = make_fake_secret(999, UPPER_ALPHANUMERIC, 16)
    assert log_likelihood("DEMO" + unseen) > log_likelihood("XYZW" + unseen) + 30
    assert (
        log_likelihood("DEMO" + unseen) > log_likelihood("DEMO" + unseen.lower()) + 30
    )


def test_rules_match_reference_regexes_on_edge_cases(documents, tiny_batches):
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
        "AKIA",
        "short",
    ]
    fragments += [
        make_fake_secret(1, HEX_CHARS, 16),
        make_fake_secret(2, HEX_CHARS, 31),
        make_fake_secret(3, UPPER_ALPHANUMERIC, 11),
        "7",
        "\n",
    ]
    fuzz_rows = [
        (n, "".join(random.Random(n).choices(fragments, k=40))) for n in range(100, 300)
    ]
    df = documents(*EDGE_CASE_ROWS, *fuzz_rows)
    actual = find_secrets(df, fit_secret_model(df)).collect()
    rule_spans = [
        (x.doc_id, [s[:3] for s in x.spans if s.kind != "inferred"]) for x in actual
    ]
    assert to_multiset(rule_spans) == to_multiset(
        (n, reference_rule_spans(text or "")) for n, text in EDGE_CASE_ROWS + fuzz_rows
    )
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_learned_formats_detect_secrets_missed_by_rules(documents, model):
    secrets = {
        n: make_fake_secret(n, ALPHANUMERIC, 30, "demo_") for n in range(1000, 1020)
    }
    secrets |= {n: make_fake_secret(n, HEX_CHARS, 28) for n in range(1020, 1040)}
    texts = {n: f"é🙂 use key={secret}. Thanks" for n, secret in secrets.items()}
    texts |= {
        n: f"{prose(n, 4).replace(' ', '')} at host{n}.example.com"
        for n in range(500, 540)
    }
    for row in find_secrets(documents(*texts.items()), model).collect():
        detected = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        assert detected == ([secrets[row.doc_id]] if row.doc_id in secrets else [])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents, model):
    secret_text = f'é token = "{make_fake_secret(5, HEX_CHARS, 40)}x" and {make_fake_secret(6, ALPHANUMERIC, 30, "demo_")}'
    redacted_df = redact_secrets(documents(*EDGE_CASE_ROWS, (50, secret_text)), model)
    expected_df = documents(
        *EDGE_CASE_ROWS, (50, 'é token = "[REDACTED]" and [REDACTED]')
    )
    assert redacted_df.columns == expected_df.columns
    assert to_multiset(redacted_df.collect()) == to_multiset(expected_df.collect())


def test_empty_input_returns_no_secrets(documents):
    assert find_secrets(documents(), fit_secret_model(documents())).isEmpty()


def test_secret_spans_reports_only_rule_matches_on_corpus(spark, medium_dir, corpus):
    actual = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_dir).collect()
    }
    for document in corpus:
        spans, row = (
            reference_rule_spans(document["text"], assign_group=0),
            actual[document["doc_id"]],
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.spans == serialized


def test_secret_spans_lists_full_matches_sorted_by_start_offset(
    spark, documents, tmp_path
):
    cases = [
        (
            f'é🙂 Token = "{make_fake_secret(1, HEX_CHARS, 32)}"',
            "assign:3:44,hex:12:44",
        ),
        (
            f"AKIA{make_fake_secret(2, UPPER_ALPHANUMERIC, 12)}TOKEN={make_fake_secret(3, ALPHANUMERIC, 8)}",
            "access:0:21,assign:16:30",
        ),
        (f"password: {make_fake_secret(4, ALPHANUMERIC, 7)}", ""),
        (None, ""),
    ]
    df = documents(*enumerate(text for text, _ in cases))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for _, spans in cases
    ]
    assert [(row.spans, row.base_sha256) for row in actual] == expected
