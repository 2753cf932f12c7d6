"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of sample text. A text is assigned the
language whose dictionary compresses it best, and is rejected if the runner-up is too close.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from wardledger.llm.arrays import Ragged, to_struct_array
from wardledger.llm.batches import map_documents, map_texts
from wardledger.llm.sampling import sample_excerpt, collect_sample, sample_stratified
from wardledger.llm.words import terms

UNDETERMINED = "und"
MIN_MARGIN = 0.01
_EXCERPT_CHARS = 256
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
# Short matches distinguish languages, and frame headers would only dilute the margins.
_COMPRESSION_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "strategy": zstandard.STRATEGY_BTOPT,
    "window_log": 19,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 3,
    "min_match": 3,
    "write_content_size": False,
}
# Compress in chunks of this size, or a long text would match itself instead of the dictionary.
_CHUNK_BYTES = 2048
# Zstandard stores a block uncompressed unless it saves a minimum number of bytes, which would hide
# the gain on very short texts. This compressible prefix makes every chunk meet that minimum.
_CHUNK_PREFIX = bytes(32) + b" "


def fit_dictionaries(
    labelled_df: DataFrame, texts_per_language: int = 500
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` value from excerpts of a sample of its distinct texts.

    About `texts_per_language` excerpts of 256 characters are taken per language, and never more
    than twice that on average. Rows with no language or no words contribute nothing.
    """
    sample = sample_stratified(labelled_df, "lang", "text", texts_per_language)
    excerpts = collect_sample(
        sample.rows.select("lang", sample_excerpt("text", _EXCERPT_CHARS)),
        2 * texts_per_language * len(sample.shares),
    )
    normalized = {
        language: _normalize_texts(
            excerpts.filter(pc.field("lang") == language)["text"].combine_chunks()
        )
        for language in sorted(sample.shares)
    }
    return {
        language: texts.values.tobytes()
        for language, texts in normalized.items()
        if len(texts.values)
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` per row, even for duplicate or null ids.

    The score is the margin: the fraction of bytes the best dictionary saves over the runner-up, or
    over no dictionary if there is only one. A text below `min_margin` is rejected but keeps its
    prediction; ties go to the first language in sort order. If a text has no letters, or there
    are no dictionaries, it is labelled `und` with score 0 and rejected.
    """
    return map_documents(
        documents, _predict_language(documents, dictionaries, min_margin)
    )


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving all columns unchanged."""
    return documents.where(
        ~_predict_language(documents, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    languages = sorted(dictionaries)
    dictionaries_bc = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[x] for x in languages]
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        best_indices, margins = _select_best_dictionaries(
            _normalize_texts(texts), dictionaries_bc.value
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        has_prediction = has_letter & bool(languages)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *languages]).take(
                np.where(has_prediction, best_indices + 1, 0)
            ),
            score=np.where(has_prediction, margins, 0.0),
            rejected=~has_prediction | (margins < min_margin),
        )

    return map_texts(predict_batch, _PREDICTION_SCHEMA)


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Return the bytes of each text's lowercased words, with a space after each word."""
    tokens = terms(texts.cast(pa.large_string()))
    padded_terms = pc.binary_join_element_wise(
        tokens.vocabulary.cast(pa.string()), "", " "
    )
    return Ragged.of_bytes(padded_terms.cast(pa.large_string())).expand(tokens.codes)


def _select_best_dictionaries(
    texts: Ragged, dictionaries: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and margin of the dictionary that best compresses each text."""
    candidates = [*dictionaries, *[b""] * (2 - len(dictionaries))]
    sizes = np.array(
        [_compressed_sizes(texts, dictionary) for dictionary in candidates], float
    )
    best_indices = sizes[: max(len(dictionaries), 1)].argmin(axis=0)
    best_coords = best_indices, np.arange(len(texts))
    best_sizes = sizes[best_coords]
    sizes[best_coords] = np.inf
    runner_up_sizes = sizes.min(axis=0)
    return best_indices, (runner_up_sizes - best_sizes).clip(
        min=0
    ) / runner_up_sizes.clip(min=1)


def _compressed_sizes(texts: Ragged, dictionary_bytes: bytes) -> list[int]:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return [
        sum(
            len(
                compressor.compress(
                    _CHUNK_PREFIX + text[start : start + _CHUNK_BYTES].tobytes()
                )
            )
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        for text in texts
    ]
