"""A linear-chain conditional random field (CRF) with two tags: inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside words, plus `coupling`
for each adjacent pair of inside words. With two tags, this is as expressive as a full transition
matrix. A word's features are hashes of the word, its prefixes and suffixes, and its two neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from wardledger.llm.arrays import Ragged, mix64
from wardledger.llm.words import Words

_PREFIX_CHARS = range(3, 11)
_SUFFIX_CHARS = range(3, 6)
# Sentinel for an affix that a word is too short to have.
NO_FEATURE = 0
_TABLE_SIZE = 1 << 20
# Reserved weight indices: the bias, and the start-of-sequence and end-of-sequence features.
_BIAS, _AT_START, _AT_END = _RESERVED = 1, 2, 3
_INITIAL_BIAS = -6.0
_STEPS = 600
_SEQUENCES_PER_STEP = 128
_LEARNING_RATE = 0.7
# A feature with this count has a dropout rate of 50%, and rarer ones are dropped more often. This
# forces the model to rely on features shared across words, as it must for out-of-vocabulary words.
_RARE_COUNT = 8


def extract_spelling_features(words: Words) -> np.ndarray:
    """Return one row of 64-bit hashes per distinct word: the word, its prefixes and suffixes."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    utf32_bytes = (
        Ragged.of_bytes(words.vocabulary).values.tobytes().decode().encode("utf-32-le")
    )
    code_points = Ragged.of_sizes(np.frombuffer(utf32_bytes, "<u4"), lengths)
    features = [words.vocabulary_hashes()]
    for starts, direction, sizes in (
        (code_points.bounds[:-1], 1, _PREFIX_CHARS),
        (code_points.bounds[1:] - 1, -1, _SUFFIX_CHARS),
    ):
        affix_hashes = np.full(len(lengths), direction).view(np.uint64)
        for size in range(1, sizes.stop):
            chars = code_points.values.take(
                starts + direction * (size - 1), mode="clip"
            )
            affix_hashes = mix64(affix_hashes) + chars
            if size in sizes:
                features.append(mix64(affix_hashes) * (lengths > size))
    return np.stack(features, axis=1)


def forward_backward(scores: Ragged, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and each adjacent pair, is tagged inside.

    With two tags, each message is a scalar: the odds of the inside tag from one side of the chain.
    """
    odds = np.exp(scores.values.astype(float).clip(-50, 50))
    has_edge = np.ones(len(odds) + 1, bool)
    has_edge[scores.bounds] = False
    edge_potentials = np.where(has_edge[1:-1], np.exp(coupling), 1.0)
    forward = odds * _messages(odds, edge_potentials)
    backward_messages = _messages(odds[::-1], edge_potentials[::-1])[::-1]
    backward = odds * backward_messages
    belief = forward * backward_messages
    joint = forward[:-1] * backward[1:] * edge_potentials
    return belief / (1 + belief), has_edge[1:-1] * joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def _messages(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Compute the forward message that each word receives from the preceding words.

    All messages are updated at once, then only the changed ones are propagated again. A word's
    influence decays quickly, so this converges in a few iterations regardless of chain length.
    """
    messages = np.ones(len(odds))
    active = np.arange(len(edge_potentials))
    while len(active):
        belief = odds[active] * messages[active]
        updated = (1 + edge_potentials[active] * belief) / (1 + belief)
        active += 1
        has_changed = np.abs(updated - messages[active]) > 1e-9 * updated
        messages[active] = updated
        active = active[has_changed & (active < len(edge_potentials))]
    return messages


@dataclass(frozen=True)
class _Places:
    """Weight indices for each distinct word's features and for each occurrence's two neighbours."""

    own: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Places":
        features = extract_spelling_features(words)
        left, right = (
            words.spread(_hash_to_buckets(mix64(features[:, 0] + salt)))
            for salt in (1, 2)
        )
        neighbours = np.column_stack(
            [np.roll(left.values, 1), np.roll(right.values, -1)]
        )
        has_words = words.codes.sizes > 0
        neighbours[words.codes.bounds[:-1][has_words], 0] = _AT_START
        neighbours[words.codes.bounds[1:][has_words] - 1, 1] = _AT_END
        return cls(_hash_to_buckets(features), neighbours)


def _hash_to_buckets(features: np.ndarray) -> np.ndarray:
    buckets = (features & np.uint64(_TABLE_SIZE - 1)).astype(np.int32)
    return np.maximum(buckets, max(_RESERVED) + 1) * (features != NO_FEATURE)


@dataclass(frozen=True)
class Tagger:
    weights: np.ndarray
    coupling: float

    def marginals(self, words: Words) -> Ragged:
        """Return the probability that each word of each text is inside a span."""
        buckets = _Places.of(words)
        base = words.spread(
            self.weights.take(buckets.own).sum(axis=1) + self.weights[_BIAS]
        )
        context = self.weights.take(buckets.neighbours)
        scores = base.with_values(base.values + context[:, 0] + context[:, 1])
        return base.with_values(forward_backward(scores, self.coupling)[0])


def train(words: Words, is_inside: np.ndarray) -> Tagger:
    """Maximize the conditional likelihood of tagged sequences with mini-batch AdaGrad."""
    weights = np.zeros(_TABLE_SIZE)
    grad_sq_sum = np.ones(_TABLE_SIZE)
    weights[_BIAS], coupling, coupling_grad_sq_sum = _INITIAL_BIAS, 0.0, 1.0
    buckets = _Places.of(words)
    gradient = np.zeros(_TABLE_SIZE)
    sequences = words.codes.with_values(np.arange(len(is_inside)))
    batch_schedule = np.resize(np.arange(len(sequences)), (_STEPS, _SEQUENCES_PER_STEP))
    rng = np.random.default_rng(0)
    feature_counts = np.zeros(_TABLE_SIZE)
    np.add.at(feature_counts, buckets.neighbours.ravel(), 1.0)
    np.add.at(
        feature_counts,
        buckets.own,
        np.bincount(words.codes.values).astype(float)[:, None],
    )
    feature_counts[_BIAS] = np.inf
    for batch_indices in batch_schedule if len(sequences) else []:
        batch = sequences.take(batch_indices)
        base = buckets.own[words.codes.values[batch.values]]
        feats = np.column_stack(
            [base, buckets.neighbours[batch.values], np.full(len(base), _BIAS)]
        )
        feats *= rng.random(feats.shape) >= _RARE_COUNT / (
            _RARE_COUNT + feature_counts[feats]
        )
        unary, pairwise = forward_backward(
            batch.with_values(weights[feats].sum(axis=1)), coupling
        )

        tags = is_inside[batch.values]
        rows, columns = np.nonzero(feats != NO_FEATURE)
        active = feats[rows, columns]
        np.add.at(gradient, active, (tags - unary)[rows])
        grad_sq_sum[active] += gradient[active] ** 2
        weights[active] += (
            _LEARNING_RATE * gradient[active] / np.sqrt(grad_sq_sum[active])
        )
        gradient[active] = 0

        coupling_grad = (
            np.sum(tags[:-1] & tags[1:] & (np.diff(batch.owners()) == 0))
            - pairwise.sum()
        )
        coupling_grad_sq_sum += coupling_grad**2
        coupling += _LEARNING_RATE * coupling_grad / np.sqrt(coupling_grad_sq_sum)
    return Tagger(weights.astype(np.float32), float(coupling))
