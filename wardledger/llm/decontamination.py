"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Every document window is compared with all item passages by cosine similarity, in a latent space
fitted to the benchmark and the full corpus. Around each candidate, the item is aligned with the
document by word-level longest common subsequence (LCS), and the region is checked for the answer.
Cosine similarity misses some leaks, so every range an exact bound can't prune is also searched.

The benchmark is processed in size-limited blocks. Document text is never shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.arrays import Ragged
from wardledger.llm.batches import select_id_and_text, map_texts
from wardledger.llm.latent_space import (
    PASSAGE_WORDS,
    Lexicon,
    split_passages,
    embed,
    fit_term_vectors,
    compute_idf_weights,
)
from wardledger.llm.leak_bounds import LeakBounds
from wardledger.llm.words import terms
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize

BLOCK_CHARS = 2_000_000
# Total weight of the corpus passages in the fit, relative to the benchmark passages.
_CORPUS_SHARE = 0.25
_CELLS_AT_ONCE = 1 << 20
# If an item has no answer, this many of its trailing words are used as the answer.
_CLOSING_WORDS = 5
_KEY = ["doc_id", "text_hash"]
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "lcs_share": pa.float64(),
    "longest_run": pa.int64(),
    "has_answer": pa.bool_(),
}
_LEAKS_TYPE = """array<struct<
    item_id:long, cosine:double, lcs_share:double, longest_run:long, has_answer:boolean>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for candidate retrieval and thresholds for leak detection.

    The latent space has `rank` dimensions and is fitted to all item and document passages. A
    window is a candidate for an item passage if their cosine similarity is at least `min_cosine`
    and its projection covers at least `min_overlap` of the passage vector. These three settings
    only affect the search order, not which leaks are found.

    Because paraphrasing can lengthen an item, it is scored against every document region of twice
    its length, plus the length of its answer and of three passages.

    The LCS share is the fraction of the item matched, by word count or by weight, whichever is
    lower. A match is a leak if the share reaches `min_share`, or `min_share_with_answer` when the
    answer is also present, provided the LCS has at least `min_words` words or the whole item
    matches contiguously. A contiguous match of `min_run` words is also a leak. Items shorter than
    `min_item_words` words are too generic to flag any document.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.35
    min_share: float = 0.55
    min_share_with_answer: float = 0.4
    min_words: int = 8
    min_run: int = 13
    min_item_words: int = 5


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row of match metrics for each pair of document row and leaked benchmark item.

    The benchmark has `item_id`, `text` and an optional `answer`; its rows are deduplicated. Words
    are lowercased alphanumeric sequences. Null or empty texts never match on either side. Ids may
    be null or duplicated, so documents are keyed by `doc_id` and `text_hash`.
    """
    texts = select_id_and_text(documents)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).fillna("")
    total_chars = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 1)).first()[0] or 1
    )
    block_count = math.ceil(total_chars / BLOCK_CHARS)
    block = F.pmod(F.xxhash64(*items.columns), F.lit(block_count))
    leaks = [
        _find_block_leaks(texts, items.where(block == n), config)
        for n in range(block_count)
    ]
    return reduce(DataFrame.union, leaks)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` and `lcs_share` per row.

    Variants that share an `item_id` count as one item. Ties are broken by the smallest id. Clean
    rows have a null `item_id` and an `lcs_share` of 0.
    """
    sort_key = F.struct(-F.col("lcs_share"), "item_id")
    leaks = (
        find_leaks(documents, benchmark, config)
        .groupBy(*_KEY, "item_id")
        .agg(F.max("lcs_share").alias("lcs_share"))
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", sort_key).alias("item_id"),
            F.max("lcs_share").alias("lcs_share"),
        )
    )
    flagged = lookup_join(
        documents.select(_key()), leaks, _KEY, "left", match_nulls=True
    )
    return flagged.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *leaks.columns[len(_KEY) :],
    ).fillna(0, ["n_items", "lcs_share"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that leak any benchmark item, leaving all columns unchanged."""
    leak_keys = materialize(
        find_leaks(documents, benchmark, config).select(_KEY).distinct()
    )
    keyed_docs = documents.select(*_key(), F.struct("*").alias("row"))
    return lookup_join(
        keyed_docs, leak_keys, _KEY, "left_anti", match_nulls=True
    ).select("row.*")


def align(
    item: np.ndarray, region: np.ndarray, weights: np.ndarray
) -> tuple[int, float, int]:
    """Return the LCS length, the weighted LCS score and the longest contiguous match length."""
    if _contains_sequence(region, item):
        return len(item), float(weights[item].sum()), len(item)
    scores = np.zeros((2, len(region) + 1))
    run_lengths = np.zeros(len(region) + 1, int)
    longest_run = 0
    gains = np.column_stack([np.ones(len(item)), weights[item]])[:, :, None]
    for word, gain in zip(item.tolist(), gains, strict=True):
        is_match = region == word
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        if is_match.any():
            extended = scores[:, :-1] + gain * is_match
            np.maximum.accumulate(
                np.maximum(scores[:, 1:], extended), axis=1, out=scores[:, 1:]
            )
            longest_run = max(longest_run, int(run_lengths.max()))
    return int(scores[0, -1]), float(scores[1, -1]), longest_run


def _contains_sequence(region: np.ndarray, words: np.ndarray) -> bool:
    """Return whether `words` is non-empty and occurs contiguously in `region`."""
    starts = np.flatnonzero(region == words[0]).tolist() if len(words) else []
    return any(
        np.array_equal(region[start : start + len(words)], words) for start in starts
    )


def _key() -> list:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _find_block_leaks(
    texts: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    spark = texts.sparkSession
    table = (
        items.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in items.columns])
    )
    columns = [
        table[name].combine_chunks().cast(pa.large_string())
        for name in ("text", "answer")
    ]
    if terms(columns[0]).codes.sizes.max(initial=0) < max(config.min_item_words, 1):
        return texts.limit(0).select(*_key(), F.inline(F.lit(None).cast(_LEAKS_TYPE)))

    lexicon = compute_idf_weights(texts, terms(pa.concat_arrays(columns)).vocabulary)
    passage_count = len(split_passages(lexicon.number(columns[0])).values)
    scale = math.sqrt(_CORPUS_SHARE * passage_count / max(lexicon.passage_count, 1))
    training_texts = spark.createDataFrame(table.select(["text"])).withColumn(
        "scale", F.lit(1.0)
    )
    training_texts = training_texts.union(texts.select("text", F.lit(scale)))
    term_vectors = fit_term_vectors(training_texts, lexicon, config.rank)

    index = _BenchmarkIndex(
        table["item_id"].to_pylist(), *columns, lexicon, term_vectors, config
    )
    broadcast_index = spark.sparkContext.broadcast(index)
    leaks = map_texts(lambda chunk: broadcast_index.value.leaks(chunk), _LEAKS_TYPE)
    matches = texts.select(*_key(), leaks.alias("leaks")).select(
        *_KEY, F.inline_outer("leaks")
    )
    # An inner explode would add a filter that evaluates the search UDF a second time.
    materialized = materialize(matches.where(F.col("cosine").isNotNull()))
    broadcast_index.destroy()
    return materialized


class _BenchmarkIndex:
    """Search index over one block of benchmark items, with their term ids and passage vectors."""

    def __init__(
        self,
        ids: list,
        texts: pa.Array,
        answers: pa.Array,
        lexicon: Lexicon,
        term_vectors: np.ndarray,
        config: ContaminationConfig,
    ):
        self._ids, self._rules = ids, config
        self._lexicon = lexicon
        self._term_vectors = term_vectors
        self._items = lexicon.number(texts)
        self._answers = [
            answer if len(answer) else words[-_CLOSING_WORDS:]
            for words, answer in zip(self._items, lexicon.number(answers), strict=True)
        ]
        sizes = self._items.sizes
        self._slacks = PASSAGE_WORDS + sizes // 2
        self._spans = (
            PASSAGE_WORDS + sizes + [len(x) for x in self._answers] + 2 * self._slacks
        )
        self._bounds = LeakBounds(
            self._items.where(np.repeat(sizes >= config.min_item_words, sizes)),
            self._answers,
            self._spans,
            lexicon.weights,
            config.min_run,
            config.min_share,
            config.min_share_with_answer,
        )
        # An item's last passage overlaps the previous one to avoid a very short trailing passage.
        self._origins = [
            (item, min(start, max(size - PASSAGE_WORDS, 0)))
            for item, size in enumerate(self._items.sizes.tolist())
            if size >= config.min_item_words
            for start in range(0, size, PASSAGE_WORDS)
        ]
        passages = (
            self._items[item][start:][:PASSAGE_WORDS] for item, start in self._origins
        )
        vectors = np.array(
            [term_vectors[np.unique(words)].sum(axis=0) for words in passages]
        )
        self._lengths = np.linalg.norm(vectors, axis=1).clip(min=1e-9)
        self._directions = (vectors / self._lengths[:, None]).T.copy()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items for each text, with the metrics of each item's best match."""
        term_ids = self._lexicon.number(texts)
        matches = [{} for _ in range(len(texts))]
        visited = set()
        search_ranges = list(self._bounds.stretches(term_ids))
        feasible_pairs = {(doc, item) for doc, item, _, _ in search_ranges}
        for doc, item, item_start, cosine in self._candidates(term_ids):
            if (doc, item) not in feasible_pairs:
                continue
            bucket = (
                doc,
                item,
                item_start // (PASSAGE_WORDS + len(self._items[item]) // 4),
            )
            best_share = matches[doc].get(item, {}).get("lcs_share", 0)
            if best_share < 1 and bucket not in visited:
                visited.add(bucket)
                start = max(item_start - self._slacks[item], 0)
                metrics = self._examine(
                    item, term_ids[doc][start:][: self._spans[item]]
                )
                if metrics and metrics["lcs_share"] > best_share:
                    matches[doc][item] = {
                        "item_id": self._ids[item],
                        "cosine": cosine,
                        **metrics,
                    }
        for doc, item, low, high in search_ranges:
            if leak := self._best_leak(
                item, term_ids[doc], low, high, matches[doc].get(item)
            ):
                matches[doc][item] = leak
        return pa.array(
            [list(x.values()) for x in matches], pa.list_(pa.struct(_LEAK_FIELDS))
        )

    def _candidates(self, numbers: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, item index, estimated word offset of the item, cosine similarity).

        A window spans two consecutive passages, so it can fully contain any item passage.
        """
        passages = split_passages(numbers)
        doc_indices = passages.owners()
        offsets = passages.positions() * PASSAGE_WORDS
        batch_size = max(_CELLS_AT_ONCE // max(self._directions.shape), 1)
        for start in range(0, len(doc_indices), batch_size):
            lookahead_slice = slice(start, start + batch_size + 1)
            windows = embed(passages.values[lookahead_slice], self._term_vectors)
            windows[:-1] += (
                windows[1:] * (np.diff(doc_indices[lookahead_slice]) == 0)[:, None]
            )
            overlaps = windows[:batch_size] @ self._directions
            flat_indices = np.flatnonzero(
                overlaps >= self._rules.min_overlap * self._lengths
            )
            rows, columns = np.unravel_index(flat_indices, overlaps.shape)
            cosines = overlaps[rows, columns] / np.linalg.norm(windows[rows], axis=1)
            for row, column, cosine in zip(
                rows + start, columns, cosines.tolist(), strict=True
            ):
                if cosine >= self._rules.min_cosine:
                    item, passage_start = self._origins[column]
                    yield doc_indices[row], item, int(
                        offsets[row]
                    ) - passage_start, cosine

    def _best_leak(
        self, item: int, text: np.ndarray, low: int, high: int, best: dict | None
    ) -> dict | None:
        """Return the best leak in regions starting in `[low, high]`, or `best` if none is better.

        Uses branch and bound: the score of a range is an upper bound for every region inside it,
        so a range is bisected only while it could still contain a better leak.
        """
        span, stack = self._spans[item], [(low, high)]

        def is_better(metrics: dict | None) -> bool:
            return bool(metrics) and (
                not best or metrics["lcs_share"] > best["lcs_share"]
            )

        while stack and (not best or best["lcs_share"] < 1):
            low, high = stack.pop()
            if low > high or not is_better(
                bound := self._examine(item, text[low : high + span])
            ):
                continue
            mid = (low + high) // 2
            region = text[mid : mid + span]
            if is_better(
                metrics := bound if low == high else self._examine(item, region)
            ):
                cosine = self._cosine(item, region)
                best = {"item_id": self._ids[item], "cosine": cosine, **metrics}
            if is_better(bound):
                stack += [(mid + 1, high), (low, mid - 1)]
        return best

    def _cosine(self, item: int, region: np.ndarray) -> float:
        """Return the maximum cosine similarity between any region window and any item passage."""
        passages = split_passages(Ragged(region, np.array([0, len(region)])))
        windows = embed(passages.values, self._term_vectors)
        windows[:-1] += windows[1:]
        item_slice = slice(
            *(bisect_left(self._origins, (n, 0)) for n in (item, item + 1))
        )
        norms = np.linalg.norm(windows, axis=1, keepdims=True).clip(min=1e-9)
        return float((windows @ self._directions[:, item_slice] / norms).max())

    def _examine(self, item: int, region: np.ndarray) -> dict | None:
        """Return the match metrics if the region leaks the item, otherwise None."""
        words = self._items[item]
        config = self._rules
        weights = self._lexicon.weights

        def evaluate_match(
            lcs_length: int, lcs_weight: float, longest_run: int
        ) -> dict | None:
            share = round(
                min(lcs_length / len(words), lcs_weight / weights[words].sum()), 9
            )
            is_long_enough = lcs_length >= config.min_words or longest_run == len(words)
            cutoff = min(
                config.min_share,
                config.min_share_with_answer if has_answer else math.inf,
            )
            if is_long_enough and share >= cutoff or longest_run >= config.min_run:
                return {
                    "lcs_share": share,
                    "longest_run": longest_run,
                    "has_answer": has_answer,
                }
            return None

        has_answer = _contains_sequence(region, self._answers[item])
        in_region = np.isin(words, region, kind="table")
        run_bound = max(map(len, in_region.tobytes().split(b"\0")))
        upper_bound = evaluate_match(
            in_region.sum(), weights[words[in_region]].sum(), run_bound
        )
        return upper_bound and evaluate_match(*align(words, region, weights))
