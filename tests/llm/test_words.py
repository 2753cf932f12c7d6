import re
import unicodedata
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from wardledger.llm.arrays import Ragged
from wardledger.llm.batches import iter_text_chunks, rebatch_by_key
from wardledger.llm.words import (
    Words,
    to_code_point_offsets,
    lookup_term_indices,
    term_byte_offsets,
    terms,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("aB 9,\n\x0b\x1céÉß́ —日🙂", max_size=20), max_size=6)


def decode_words(words: Words) -> list[list[str]]:
    return [words.vocabulary.take(codes).to_pylist() for codes in words.codes]


def reference_tokenize(text: str) -> list[str]:
    runs = groupby(text, lambda character: unicodedata.category(character)[0] in "LMN")
    return ["".join(run) for is_term, run in runs if is_term]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_python_reference(texts):
    column = pa.array(["not part of the slice", *texts], pa.large_string())[1:]
    assert decode_words(tokenize_whitespace(column)) == [
        re.findall(r"[^ \t-\r]+", text.encode().lower().decode()) for text in texts
    ]
    words = terms(column)
    assert decode_words(words) == [
        [pc.utf8_lower(x).as_py() for x in reference_tokenize(text)] for text in texts
    ]

    data = Ragged.of_bytes(column)
    rows = words.codes.owners()
    starts, ends = (
        to_code_point_offsets(data, rows, offsets)
        for offsets in term_byte_offsets(data)
    )
    actual = [
        texts[row][start:end]
        for row, start, end in zip(rows, starts, ends, strict=True)
    ]
    assert actual == [word for text in texts for word in reference_tokenize(text)]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_term_lookup_returns_vocabulary_indices(texts):
    column = pa.array(["not part of the slice", *texts], pa.large_string())[1:]
    vocabulary = terms(column).vocabulary[::2]
    term_to_index = {word: i for i, word in enumerate(vocabulary.to_pylist())}
    assert lookup_term_indices(column, vocabulary).lists().to_pylist() == [
        [term_to_index.get(word, -1) for word in words]
        for words in decode_words(terms(column))
    ]


def test_chunks_include_every_text_without_splitting(tiny_batches):
    texts = ["a" * 40, None, "b" * 40, "c" * 500, "", "d"]
    chunks = [chunk.to_pylist() for _, chunk in iter_text_chunks(pa.array(texts))]
    assert chunks == [["a" * 40, ""], ["b" * 40], ["c" * 500], ["", "d"]]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1, 1], [1, 2], [3], [3, 4, 4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1] * 5, [2], [3, 3], [4, 4]]
