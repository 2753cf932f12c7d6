"""Synthetic text data and helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

_SYLLABLES = "ba ko mi tu re sa lo ni pe zu ga fo wi ha ju ve".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with unique new words."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and null, empty, whitespace-only,
# special-character and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "one id with"),
    (6, "two different texts"),
    (None, "a row without an id"),
    (None, None),
    (-7, "  Ünï  çödé 日本語 🙂   x\r\n\x00▁y ▁ <s> <|endoftext|> İſK "),
    (8, "12345 !!! ..."),
    (9, prose(9, 60_000)),
    (2**62, "z" * 5_000),
]


def to_multiset(rows: Iterable) -> Counter:
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )
