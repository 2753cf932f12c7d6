"""Probabilistic automata for credential formats, inferred by state merging.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", 1994). The examples are inserted into a prefix tree, and two states are merged
whenever Hoeffding's test can't distinguish their suffix distributions. A fixed prefix therefore
remains a chain of states, while a random body collapses into a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np

# Credential characters, grouped into classes whose members tend to be interchangeable.
_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(_CLASSES).encode()
# Two special symbols, each in its own class: any byte outside the alphabet, and end of string.
_OTHER, END = len(ALPHABET), len(ALPHABET) + 1
SYMBOL_COUNT = END + 1
_CLASS_SIZES = np.array([*map(len, _CLASSES), 1, 1])
_SYMBOL_TO_CLASS = np.repeat(np.arange(len(_CLASS_SIZES)), _CLASS_SIZES)
_BYTE_TO_SYMBOL = bytes(
    ALPHABET.index(code) if code in ALPHABET else _OTHER for code in range(256)
)


def encode_symbols(text: bytes) -> bytes:
    """Encode the text as symbol ids, terminated by `END`."""
    return text.translate(_BYTE_TO_SYMBOL) + bytes([END])


@dataclass(frozen=True)
class Automaton:
    """Base-2 log-probability and transition tables, indexed by state and symbol."""

    log_odds: list[list[float]]
    targets: list[list[int]]
    start: int = 0

    def log_likelihood(self, symbols: bytes) -> float:
        """Return the base-2 log-probability of a sequence from `encode_symbols`."""
        state, total = self.start, 0.0
        for symbol in symbols:
            total += self.log_odds[state][symbol]
            state = self.targets[state][symbol]
        return total


def repetition_log_likelihood(symbols: bytes) -> float:
    """Return the base-2 log-likelihood under the sequence's own symbol frequencies.

    Includes the cost of encoding each distinct symbol once.
    """
    counts = Counter(symbols).values()
    return sum(
        n * math.log2(n / len(symbols)) - math.log2(SYMBOL_COUNT) for n in counts
    )


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build an automaton from bigram counts, using the previous symbol as the state."""
    log_probs = [_smoothed_log_probs(row).tolist() for row in counts]
    return Automaton(log_probs, [list(range(SYMBOL_COUNT))] * SYMBOL_COUNT, start=END)


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)

    def histogram(self) -> np.ndarray:
        histogram = np.zeros(SYMBOL_COUNT)
        histogram[list(self.counts)] = list(self.counts.values())
        return histogram


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Infer a format's automaton from examples. A lower `significance` merges more states."""
    retained = [_build_prefix_tree(examples)]
    while frontier := list(_iter_frontier_edges(retained)):
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        compatible = [
            target
            for target in retained
            if _are_compatible(target, state, significance)
        ]
        if compatible:
            log_probs = {
                target: _smoothed_log_probs(target.histogram()).tolist()
                for target in retained
            }
            parent.children[symbol] = max(
                compatible,
                key=lambda target: _subtree_log_likelihood(target, state, log_probs),
            )
            _merge_states(parent.children[symbol], state)
        else:
            retained.append(state)
    state_ids = {state: state_id for state_id, state in enumerate(retained)}
    return Automaton(
        [_smoothed_log_probs(state.histogram()).tolist() for state in retained],
        [
            [
                state_ids[_get_next_state(state, symbol)]
                for symbol in range(SYMBOL_COUNT)
            ]
            for state in retained
        ],
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in encode_symbols(example.encode()):
            state.counts[symbol] += 1
            if symbol != END:
                state = state.children.setdefault(symbol, _State())
    return root


def _iter_frontier_edges(
    retained: list[_State],
) -> Iterator[tuple[_State, int, _State]]:
    """Yield the edges from retained states to unprocessed states of the prefix tree."""
    retained_set = set(retained)
    for parent in retained:
        for symbol, child in parent.children.items():
            if child not in retained_set:
                yield parent, symbol, child


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check that symbol and class frequencies agree within the Hoeffding bound on shared paths."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        left_visits = left.counts.total()
        right_visits = right.counts.total()
        tolerance = bound_factor * (left_visits**-0.5 + right_visits**-0.5)
        if tolerance >= 1:
            continue
        diffs = left.histogram() / left_visits - right.histogram() / right_visits
        if (
            max(abs(diffs).max(), abs(np.bincount(_SYMBOL_TO_CLASS, diffs)).max())
            > tolerance
        ):
            return False
        shared_symbols = left.children.keys() & right.children.keys()
        stack += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _subtree_log_likelihood(
    target: _State, subtree: _State, log_probs: Mapping[_State, list[float]]
) -> float:
    """Return the log-likelihood of a subtree's strings, starting from the retained `target` state.

    Used to rank merge targets, since a rarely visited state is compatible with nearly any other.
    """
    total, stack = 0.0, [(target, subtree)]
    while stack:
        state, node = stack.pop()
        total += sum(
            log_probs[state][symbol] * count for symbol, count in node.counts.items()
        )
        for symbol, child in node.children.items():
            next_state = state.children.get(symbol)
            stack.append((next_state if next_state in log_probs else state, child))
    return total


def _merge_states(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        state, node = stack.pop()
        state.counts.update(node.counts)
        for symbol, child in node.children.items():
            if state.children.setdefault(symbol, child) is not child:
                stack.append((state.children[symbol], child))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities that reserve mass for unseen symbols, mainly in observed classes."""
    class_counts = np.bincount(_SYMBOL_TO_CLASS, counts) + _CLASS_SIZES / SYMBOL_COUNT
    prior = (class_counts / class_counts.sum() / _CLASS_SIZES)[_SYMBOL_TO_CLASS]
    prior_weight = max(np.count_nonzero(counts), 1)
    return np.log2((counts + prior_weight * prior) / (counts.sum() + prior_weight))


def _get_next_state(state: _State, symbol: int) -> _State:
    """Return the next state for a symbol.

    An unseen symbol falls back to the most frequent transition, preferring its own class.
    """
    if not state.children:
        return state
    best_symbol = max(
        state.children,
        key=lambda seen: (
            seen == symbol,
            _SYMBOL_TO_CLASS[seen] == _SYMBOL_TO_CLASS[symbol],
            state.counts[seen],
        ),
    )
    return state.children[best_symbol]
