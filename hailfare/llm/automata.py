"""Learn a string format as a probabilistic automaton by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994): two states are merged unless their suffix
distributions differ by more than the Hoeffding bound. Only states at the same depth are merged
(Ron et al., 1995), so the automaton learns a format's lengths, literals and character classes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from math import inf, log, log2, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

END_SYMBOL = ""
# Character classes that formats tend to allow as a whole: one member is evidence for the others.
_CLASSES = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(_CLASSES)
_CLASS_OF = {symbol: members for members in _CLASSES for symbol in members}


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with start state 0.

    ``moves[state][symbol]`` holds the transition's next state and log2 probability.
    """

    moves: list[dict[str, tuple[int, float]]]
    lengths: frozenset[int]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability that the automaton generates exactly ``text``."""
        if len(text) not in self.lengths:
            return -inf
        state, total_log_prob = 0, 0.0
        for symbol in (*text, END_SYMBOL):
            state, log_prob = self.moves[state].get(symbol, (0, -inf))
            total_log_prob += log_prob
        return total_log_prob


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton by merging the prefix tree of the distinct examples, level by level.

    Siblings are merged first. Individually they often have too few samples for a test to reject a
    merge, but once pooled they can be distinguished from the states of another format.
    """
    root = _TreeState(sorted(set(examples)), 0)
    transitions, level = [], [root] if root.strings else []
    while level:
        siblings = (
            _merge_states(state.children.values(), significance) for state in level
        )
        next_level = _merge_states(
            (state for group in siblings for state in group), significance
        )
        indexed_states = enumerate(next_level, len(transitions) + len(level))
        state_ids = {
            string: index for index, state in indexed_states for string in state.strings
        }
        transitions += [_build_transitions(state, state_ids) for state in level]
        level = next_level
    return Automaton(transitions, frozenset(map(len, root.strings)))


class _TreeState:
    """A prefix-tree state and the examples that pass through it. Children are built lazily."""

    def __init__(self, strings: list[str], depth: int):
        self.strings, self.depth = strings, depth

    @cached_property
    def symbols(self) -> Counter[str]:
        """Next-symbol counts, including the end symbol."""
        return Counter(string[self.depth : self.depth + 1] for string in self.strings)

    @cached_property
    def events(self) -> Counter[str]:
        """Next-symbol counts, both per symbol and per character class."""
        return self.symbols | _count_by_class(self.symbols)

    @cached_property
    def children(self) -> dict[str, "_TreeState"]:
        """Child states, keyed by next symbol."""
        branches = defaultdict(list)
        for string in self.strings:
            if len(string) > self.depth:
                branches[string[self.depth]].append(string)
        return {
            symbol: _TreeState(strings, self.depth + 1)
            for symbol, strings in branches.items()
        }


def _merge_states(
    states: Iterable[_TreeState], significance: float
) -> list[_TreeState]:
    """Merge each state and its subtree into the most frequent compatible state."""
    groups = []
    for state in sorted(states, key=lambda s: -len(s.strings)):
        compatible = (
            group for group in groups if _are_compatible(group[0], state, significance)
        )
        if group := next(compatible, None):
            group.append(state)
        else:
            groups.append([state])
    return [
        _TreeState(
            [string for state in group for string in state.strings], group[0].depth
        )
        for group in groups
    ]


def _are_compatible(first: _TreeState, second: _TreeState, significance: float) -> bool:
    """Return whether two states and their descendants pass the Hoeffding compatibility test."""
    pairs = [(first, second)]
    while pairs:
        a, b = pairs.pop()
        n_a, n_b = len(a.strings), len(b.strings)
        bound = sqrt(log(2 / significance) / 2) * (1 / sqrt(n_a) + 1 / sqrt(n_b))
        if bound >= 1:
            continue
        if any(
            abs(a.events[e] / n_a - b.events[e] / n_b) > bound
            for e in (*a.events, *b.events)
        ):
            return False
        pairs += [
            (child, b.children[s]) for s, child in a.children.items() if s in b.children
        ]
    return True


def _build_transitions(
    state: _TreeState, state_ids: dict[str, int]
) -> dict[str, tuple[int, float]]:
    """Build the transitions of a merged state.

    An unseen symbol falls back to its class's most frequent target, then the most frequent overall.
    """
    target_counts = defaultdict(Counter)
    for symbol, child in state.children.items():
        for key in {symbol, _CLASS_OF.get(symbol, symbol), None}:
            target_counts[key][state_ids[child.strings[0]]] += len(child.strings)
    targets = {
        key: max(counts, key=counts.get) for key, counts in target_counts.items()
    }
    fallback = targets.get(None, 0)
    return {
        symbol: (
            targets.get(symbol) or targets.get(_CLASS_OF.get(symbol), fallback),
            log2(prob),
        )
        for symbol, prob in _smoothed_probabilities(state.symbols).items()
        if prob > 0
    }


def _smoothed_probabilities(counts: Counter[str]) -> dict[str, float]:
    """Return smoothed probabilities. Unseen symbols get more mass when observed ones vary more."""
    class_counts = _count_by_class(counts)
    alphabet_prior = len(class_counts) - 1
    weights = defaultdict(
        float, dict.fromkeys(ALPHABET, alphabet_prior / len(ALPHABET))
    )
    for char_class, count in class_counts.items():
        members = char_class or (END_SYMBOL,)
        prior = sum(symbol in counts for symbol in members) ** 2
        for symbol in members:
            weights[symbol] += (
                count * (counts[symbol] + prior / len(members)) / (count + prior)
            )
    total_weight = counts.total() + alphabet_prior
    return {symbol: weight / total_weight for symbol, weight in weights.items()}


def _count_by_class(symbol_counts: Counter[str]) -> Counter[str]:
    class_counts = Counter()
    for symbol, count in symbol_counts.items():
        class_counts[_CLASS_OF.get(symbol, symbol)] += count
    return class_counts
