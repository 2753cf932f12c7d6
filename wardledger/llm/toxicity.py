"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

`fit_tagger` trains on labelled tokens. When only document-level labels are available,
`label_tokens` derives token labels first. The tagger's marginal probabilities identify toxic spans,
and their sum, the expected number of toxic words, is calibrated into the document score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import crf
from wardledger.llm.arrays import Ragged, to_list_array, to_struct_array, mix64
from wardledger.llm.batches import (
    iter_document_chunks,
    select_id_and_text,
    map_documents,
    map_texts,
)
from wardledger.llm.sampling import collect_sample, sample_stratified
from wardledger.llm.words import (
    Words,
    to_code_point_offsets,
    find_runs,
    term_byte_offsets,
    terms,
)
from wardledger.sources.scratch import temporary

SEQUENCE_TOKENS = 32
# Minimum ratio of a spelling feature's rate in toxic versus clean documents to count as toxic.
_MIN_RATE_RATIO = 6
# Lower probabilities are excluded from the sum because they would accumulate in any long text.
_MIN_WORD_PROBABILITY = 0.05
_SCORE_SCHEMA = """score double, toxic_words double, n_words long,
    spans array<struct<start:long, end:long>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and logistic regression coefficients for `_build_calibration_features`."""

    tagger: crf.Tagger
    curve: tuple[float, ...] = (0.0, 3.0, -0.5)

    def judge(self, texts: pa.Array) -> pa.Array:
        marginals = self.tagger.marginals(terms(texts))
        filtered = marginals.where(marginals.values >= _MIN_WORD_PROBABILITY)
        toxic_words = np.bincount(
            filtered.owners(), filtered.values, len(texts)
        ).astype(float)
        scores = _sigmoid(
            _build_calibration_features(toxic_words, marginals.sizes) @ self.curve
        )
        return to_struct_array(
            score=scores * (marginals.sizes > 0),
            toxic_words=toxic_words,
            n_words=marginals.sizes,
            spans=_spans(Ragged.of_bytes(texts), marginals),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `toxic_words`, `n_words` and `spans` per row, keeping duplicates.

    The score ranges from 0 to 1, depends only on the text, and is 0 if the text is null or has no
    words. A span is a run of words with a toxicity probability of at least 0.5. Its `start` and
    `end` are code point offsets.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return map_documents(
        documents, map_texts(lambda texts: model_bc.value.judge(texts), _SCORE_SCHEMA)
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, documents_per_label: int = 3000
) -> ToxicityModel:
    """Fit a model on the documents that have a `doc_id` and a `toxic` value of 0 or 1 in `labels`.

    Samples about `documents_per_label` documents per class, capped at twice that on average.
    Label rows containing nulls and ids with conflicting labels are ignored. With no toxic examples,
    the model flags nothing as toxic.
    """
    spark = documents.sparkSession
    labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    unanimous_label = F.when(F.min("toxic") == F.max("toxic"), F.max("toxic"))
    labels_df = labels_df.groupBy("doc_id").agg(unanimous_label.alias("toxic"))
    sample = sample_stratified(labels_df, "toxic", "doc_id", documents_per_label)
    sample_df = spark.createDataFrame(
        collect_sample(sample.rows, 4 * documents_per_label), sample.rows.schema
    )
    texts_df = select_id_and_text(documents).join(F.broadcast(sample_df), "doc_id")
    deduplicated_df = texts_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    with temporary(spark, deduplicated_df) as labelled_df:
        model = ToxicityModel(fit_tagger(label_tokens(labelled_df)))
        scored_df = score_toxicity(labelled_df, model).join(
            F.broadcast(sample_df), "doc_id"
        )
        examples = scored_df.drop("spans").toArrow().sort_by("doc_id")
    return replace(
        model,
        curve=_fit_logistic_regression(examples, sample.shares, np.array(model.curve)),
    )


def fit_tagger(labelled_tokens: DataFrame, max_sequences: int = 40_000) -> crf.Tagger:
    """Train a CRF tagger on the array columns `tokens` (words) and `tags` (true if toxic).

    Rows are split into sequences of 32 tokens, and at most `max_sequences` distinct sequences are
    used. Rows whose arrays are null or differ in length are ignored; a null tag counts as false.
    """
    valid_df = labelled_tokens.select("tokens", "tags").where(
        (F.size("tokens") > 0) & (F.size("tokens") == F.size("tags"))
    )
    starts = F.explode(F.sequence(F.lit(1), F.size("tokens"), F.lit(SEQUENCE_TOKENS)))
    slices = [
        F.slice(name, F.col("first"), SEQUENCE_TOKENS).alias(name)
        for name in valid_df.columns
    ]
    sequences = collect_sample(
        valid_df.withColumn("first", starts).select(slices).distinct(), max_sequences
    )
    tags = Ragged.of_lists(sequences["tags"].combine_chunks())
    tokens = pc.list_flatten(sequences["tokens"]).combine_chunks().fill_null("")
    words = Words.of(pc.utf8_lower(tokens.cast(pa.large_string())), tags.bounds)
    return crf.train(words, tags.values.astype(bool))


def label_tokens(labelled_df: DataFrame, max_words: int = 400_000) -> DataFrame:
    """Derive `tokens` and `tags` from each row's `text` and boolean `toxic` label.

    A token is tagged if its document is toxic and it has a spelling feature associated with toxic
    documents. The association is estimated from the `max_words` most frequent words.
    """
    contexts_df = labelled_df.select("text", "toxic").mapInArrow(
        _hash_word_contexts, "word string, context long, toxic boolean"
    )
    counts_df = (
        contexts_df.distinct()
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all"))
        .orderBy(F.desc("all"), "word")
        .limit(max_words)
    )
    lexicon_bc = labelled_df.sparkSession.sparkContext.broadcast(
        _select_toxic_words(counts_df.toArrow())
    )

    def tokenize_and_flag(texts: pa.Array) -> pa.Array:
        words = terms(texts)
        tokens = words.vocabulary.cast(pa.string())
        flags = pc.is_in(words.vocabulary, lexicon_bc.value)
        return to_struct_array(
            tokens=to_list_array(tokens.take(words.codes.values), words.codes.bounds),
            marks=to_list_array(flags.take(words.codes.values), words.codes.bounds),
        )

    flagged_tokens = map_texts(
        tokenize_and_flag, "tokens array<string>, marks array<boolean>"
    )
    tags = F.transform("marked.marks", lambda flag: flag & F.col("toxic")).alias("tags")
    return labelled_df.select("toxic", flagged_tokens.alias("marked")).select(
        "marked.tokens", tags
    )


def _hash_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word with a hash of its neighbours, used to deduplicate copied text."""
    for rows, texts in iter_document_chunks(batches):
        words = terms(texts)
        hashes = words.spread(words.vocabulary_hashes())
        is_first = hashes.positions() == 0
        prev_hashes = np.roll(hashes.values, 1) * ~is_first
        next_hashes = np.roll(hashes.values * ~is_first, -1)
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.string()).take(words.codes.values),
                "context": (mix64(prev_hashes) + next_hashes).view(np.int64),
                "toxic": rows["toxic"].take(hashes.owners()),
            }
        )


def _select_toxic_words(counts: pa.Table) -> pa.Array:
    """Return words with a spelling feature significantly overrepresented in toxic documents.

    Features are selected greedily by descending log-likelihood ratio and must stay significant on
    the words not yet selected. This stops a short prefix from qualifying because of a longer one.
    """
    vocabulary = counts["word"].combine_chunks().cast(pa.large_string())
    toxic = counts["toxic"].to_numpy()
    total = counts["all"].to_numpy()
    is_selected = np.zeros(len(vocabulary), bool)
    if not 0 < toxic.sum() < total.sum():
        return vocabulary.filter(is_selected)
    features = crf.extract_spelling_features(
        Words.of(vocabulary, np.array([0, len(vocabulary)]))
    )
    word_ids, columns = np.nonzero(features != crf.NO_FEATURE)
    feature_ids = (
        pa.array(features[word_ids, columns]).dictionary_encode().indices.to_numpy()
    )
    words_by_feature = Ragged.of_sizes(
        word_ids[np.argsort(feature_ids, kind="stable")], np.bincount(feature_ids)
    )

    base_rate = toxic.sum() / total.sum()
    threshold = math.log(len(words_by_feature))
    feature_counts = (
        np.bincount(feature_ids, count[word_ids]) for count in (toxic, total)
    )
    scores = _log_likelihood_ratio(*feature_counts, base_rate)
    for feature in np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores >= threshold)
    ]:
        remaining = words_by_feature[feature][~is_selected[words_by_feature[feature]]]
        if (
            _log_likelihood_ratio(
                toxic[remaining].sum(), total[remaining].sum(), base_rate
            )
            >= threshold
        ):
            is_selected[remaining] = True
    return vocabulary.filter(is_selected)


def _log_likelihood_ratio(
    toxic: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the toxic base rate, or 0 below `_MIN_RATE_RATIO`."""
    clean = total - toxic
    safe_total = np.maximum(total, 1)
    ratio = toxic * np.log(np.maximum(toxic, 1) / (safe_total * base_rate))
    ratio += clean * np.log(np.maximum(clean, 1) / (safe_total * (1 - base_rate)))
    return ratio * (toxic / base_rate >= _MIN_RATE_RATIO * clean / (1 - base_rate))


def _build_calibration_features(
    toxic_words: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(n_words)), np.log(toxic_words + 0.1), np.log1p(n_words)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    examples: pa.Table, sampling_rates: dict, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients regularized towards `prior`, correcting the intercept for sampling rates."""
    design = _build_calibration_features(
        examples["toxic_words"].to_numpy(), examples["n_words"].to_numpy()
    )
    is_toxic = examples["toxic"].to_numpy()
    coefs = prior.copy()
    l2_penalty = 1.0
    # This matrix is an upper bound on the Hessian of the loss, so every step improves the fit.
    eigenvalues, eigenvectors = np.linalg.eigh(
        design.T @ design / 4 + l2_penalty * np.eye(len(coefs))
    )
    step = np.ones_like(coefs)
    while np.abs(step).max() > 1e-5:
        gradient = design.T @ (is_toxic - _sigmoid(design @ coefs)) - l2_penalty * (
            coefs - prior
        )
        step = eigenvectors @ (eigenvectors.T @ gradient / eigenvalues)
        coefs += step
    coefs[0] -= math.log(sampling_rates.get(True, 1) / sampling_rates.get(False, 1))
    return tuple(coefs.tolist())


def _spans(data: Ragged, marginals: Ragged) -> pa.Array:
    """Return spans of consecutive likely toxic words. Only texts with a span are re-tokenized."""
    starts, ends = find_runs(marginals, marginals.values >= 0.5)
    text_indices = marginals.row_of(starts)
    flagged_indices, rows = np.unique(text_indices, return_inverse=True)
    data = data.take(flagged_indices)
    word_starts, word_ends = term_byte_offsets(data)
    shifts = (
        np.searchsorted(word_starts, data.bounds)[rows] - marginals.bounds[text_indices]
    )
    spans = to_struct_array(
        start=to_code_point_offsets(data, rows, word_starts[starts + shifts]),
        end=to_code_point_offsets(data, rows, word_ends[ends - 1 + shifts]),
    )
    return to_list_array(spans, np.searchsorted(starts, marginals.bounds))
