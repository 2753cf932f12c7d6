"""Credential detection using regex rules and formats learned from labelled examples.

Any long run of credential characters not matched by a rule is a candidate. It is classified as a
secret if it is far more likely under a learned format than under both a background model of the
corpus's candidates and a model of a few repeated characters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import format_grammar as grammar
from wardledger.llm.arrays import Ragged
from wardledger.llm.batches import iter_document_chunks, select_id_and_text, map_texts
from wardledger.llm.sampling import collect_sample, sample_stratified
from wardledger.llm.words import byte_mask, to_code_point_offsets, find_runs
from wardledger.sources.scratch import temporary

# Maps each rule to its pattern and minimum secret length. The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
INFERRED = "inferred"
MIN_CANDIDATE_CHARS = 16
MAX_EXAMPLE_CHARS = 256
PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = """array<struct<
    kind:string, start:long, end:long, format:string, bits:double, match_start:long>>"""
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
            "bits": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    """A secret's code point offsets (end exclusive). Inferred spans also have a format and score.

    Rule-based spans record the start of the full match, which includes an assignment's name.
    """

    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None
    match_start: int | None = None


@dataclass(frozen=True)
class SecretModel:
    """Learned formats, a background model, and the log-likelihood ratio threshold in bits."""

    formats: dict[str, grammar.Automaton]
    ordinary: grammar.Automaton
    min_bits: float

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = _find_rule_spans(texts)
        candidates = _candidates(texts, spans_by_row) if self.formats else []
        for row, start, end, word in candidates:
            best_score, name = max(
                (fmt.log_likelihood(word), x) for x, fmt in self.formats.items()
            )
            bits = best_score - self.ordinary.log_likelihood(word)
            if bits >= self.min_bits:
                bits = min(bits, best_score - grammar.repetition_log_likelihood(word))
            if bits >= self.min_bits:
                spans_by_row[row].append(Span(INFERRED, start, end, name, bits))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def fit_secret_model(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 500,
    min_bits: float = 32.0,
) -> SecretModel:
    """Fit a format for each kind of credential and a background model of other candidates.

    Labelled examples come from rule matches in the documents and from the `kind` and `secret`
    columns of `credentials`. Of those up to 256 characters long, about `examples_per_kind` are
    sampled, capped at twice that on average. The background model is fitted on all texts.
    """
    observations = select_id_and_text(documents).mapInArrow(
        _extract_examples_and_bigrams,
        "kind string, secret string, bigram long, count long",
    )
    with temporary(documents.sparkSession, observations) as materialized:
        examples = materialized.select("kind", "secret")
        if credentials is not None:
            examples = examples.union(credentials.select("kind", "secret"))
        examples = examples.where(F.length("secret") <= MAX_EXAMPLE_CHARS)
        sample = sample_stratified(examples, "kind", "secret", examples_per_kind)
        training_set = collect_sample(
            sample.rows, 2 * examples_per_kind * len(sample.shares)
        )
        bigrams = (
            materialized.dropna(subset="bigram")
            .groupBy("bigram")
            .sum("count")
            .collect()
        )
    counts = np.zeros((grammar.SYMBOL_COUNT, grammar.SYMBOL_COUNT))
    for bigram, count in bigrams:
        counts.flat[bigram] = count
    by_kind = training_set.group_by("kind").aggregate([("secret", "list")]).to_pylist()
    formats = {
        row["kind"]: grammar.infer_automaton(row["secret_list"]) for row in by_kind
    }
    return SecretModel(formats, grammar.build_bigram_automaton(counts), min_bits)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return `doc_id` and a `spans` array for every row, including duplicates and null ids.

    Spans are sorted by start offset, then in `RULES` order. Spans from different rules may overlap;
    inferred spans never overlap another span. Null or empty texts have no spans.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.spans(texts), _SPANS_ARROW_TYPE)

    return documents.select(
        "doc_id", map_texts(find_spans, _SPANS_SCHEMA).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact secrets in `text`, merging overlaps. All rows, columns and nulls are preserved."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def redact_texts(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, model_bc.value.spans(texts), strict=True)
        redacted = [
            _redact(text.as_py(), x, placeholder) if x else None for text, x in pairs
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(map_texts(redact_texts, "string"), "text")
    )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*segments, text[position:]])


def _find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = regex.finditer(texts[row].as_py())
            spans = (
                Span(kind, *x.span(regex.groups), match_start=x.start())
                for x in matches
            )
            spans_by_row[row] += [
                span for span in spans if span.end - span.start >= min_length
            ]
    return spans_by_row


def _candidates(
    texts: pa.Array, rule_spans: list[list[Span]]
) -> list[tuple[int, int, int, bytes]]:
    """Return (row, start, end, symbols) for each candidate that overlaps no rule-based span."""
    data = Ragged.of_bytes(texts)
    # An equals sign separates a name from its value, and a trailing period may end a sentence.
    starts, ends = find_runs(
        data, byte_mask(data.values, grammar.ALPHABET.replace(b"=", b""))
    )
    ends -= data.values[ends - 1] == ord(".")
    is_long = ends - starts >= MIN_CANDIDATE_CHARS
    starts, sizes = starts[is_long], (ends - starts)[is_long]
    rows = data.row_of(starts)

    covered = data.with_values(np.zeros(len(data.values), bool))
    for row, spans in enumerate(rule_spans):
        for span in spans:
            covered[row][span.start : span.end] = True
    locations = np.column_stack(
        [rows, to_code_point_offsets(data, rows, starts), starts, sizes]
    ).tolist()
    return [
        (
            row,
            offset,
            offset + size,
            grammar.encode_symbols(data.values[start : start + size].tobytes()),
        )
        for row, offset, start, size in locations
        if not (rule_spans[row] and covered[row][offset : offset + size].any())
    ]


def _extract_examples_and_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract rule-matched secrets and count the other candidates' symbol bigrams in one pass."""
    schema = pa.schema(
        {
            "kind": pa.string(),
            "secret": pa.string(),
            "bigram": pa.int64(),
            "count": pa.int64(),
        }
    )
    counts = np.zeros(grammar.SYMBOL_COUNT**2, np.int64)
    for _, texts in iter_document_chunks(batches):
        rule_spans = _find_rule_spans(texts)
        words = [
            bytes([grammar.END]),
            *(word for *_, word in _candidates(texts, rule_spans)),
        ]
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        np.add.at(counts, symbols[:-1] * grammar.SYMBOL_COUNT + symbols[1:], 1)
        matched = (
            (texts[row].as_py(), spans) for row, spans in enumerate(rule_spans) if spans
        )
        examples = [
            {"kind": span.kind, "secret": text[span.start : span.end]}
            for text, spans in matched
            for span in spans
        ]
        yield pa.RecordBatch.from_pylist(examples, schema)
    bigram_rows = [
        {"bigram": bigram, "count": counts[bigram]} for bigram in np.flatnonzero(counts)
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, schema)
