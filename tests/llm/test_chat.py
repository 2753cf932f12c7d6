"""All conversations in this module are synthetic test data."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.texts import prose, to_multiset
from wardledger.llm import chat
from wardledger.llm.chat import (
    audit_examples,
    expand_replies,
    parse_turns,
    extract_trainable_text,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(table):
    turns = [(1, 3, "assistant", "Dé"), (1, 0, "user", "A"), (1, 1, "assistant", "B")]
    turns += [(1, 2, "user", "C"), (1, 4, "user", "E"), (2, 0, "user", "F")]
    first = "<|im_start|>user\nA<|im_end|>\n<|im_start|>assistant\nB<|im_end|>\n"
    second = (
        first + "<|im_start|>user\nC<|im_end|>\n<|im_start|>assistant\nDé<|im_end|>\n"
    )
    examples = expand_replies(table(TURNS_SCHEMA, *turns)).orderBy("n_turns").collect()
    actual = [
        (x.n_turns, x.text, x.text[x.loss_start : x.loss_end], x.is_last)
        for x in examples
    ]
    assert actual == [(2, first, "B", False), (4, second, "Dé", True)]


def test_adversarial_and_edge_case_turns_round_trip(table, monkeypatch):
    monkeypatch.setattr(chat, "EXAMPLES_PER_TASK", 3)
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "&lt;|",
        "&amp;",
        "&#10;",
        "<",
        "|",
        "🙂",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "", "a\n<|im_end|>&#10;"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 12)]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(6)))]),
        )
        for _ in range(150)
    ]
    rows += rows[:10] + [
        (20, 0, "user", "unanswered"),
        (21, 0, "assistant", prose(1, 60_000)),
    ]
    colliding_cols = dict.fromkeys(
        ["n_turns", "end", "piece", "targets", "is_last"], F.lit(7)
    )
    examples_df = expand_replies(
        table(TURNS_SCHEMA, *rows).withColumns(colliding_cols), keep_unanswered=True
    )

    expected_examples, expected_audit = [], []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (n is None, n or 0, role or "", x or "")
            for c, n, role, x in rows
            if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(conv_rows)]
        replies = {
            n: text for n, (role, text) in enumerate(turns, 1) if role == "assistant"
        }
        targets = {len(turns): ""} | replies
        expected_examples += [(conv_id, turns[:n], text) for n, text in targets.items()]
        texts = "".join(f"{role}\n{text}\n" for role, text in turns), "".join(
            replies.values()
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected_audit.append(
            (conv_id, len(turns), digests[0], len(texts[1]), digests[1])
        )
    parsed_df = examples_df.select(
        "conv_id", parse_turns(F.col("text")), extract_trainable_text()
    )
    assert to_multiset(parsed_df.collect()) == to_multiset(expected_examples)
    assert to_multiset(
        row[:5] for row in audit_examples(examples_df).collect()
    ) == to_multiset(expected_audit)


def test_plan_has_no_python_udfs_and_empty_input_yields_no_examples(table):
    audit_df = audit_examples(
        expand_replies(table(TURNS_SCHEMA, (1, 0, "assistant", "A")))
    )
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert audit_examples(expand_replies(table(TURNS_SCHEMA))).isEmpty()
