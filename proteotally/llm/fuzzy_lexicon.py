"""Fuzzy matching of words against a lexicon by bounded edit distance (Schulz and Mihov, 2002).

The lexicon's trie is intersected with a Levenshtein automaton: each state maps the reachable trie
nodes to their minimum edit distance. States and transitions are built lazily and cached in a
transition table, and lookups are vectorized across all words in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from proteotally.llm.batches import sizes_to_offsets
from proteotally.llm.tokens import texts_to_bytes

# A term ending in this wildcard is a prefix and matches any suffix.
SUFFIX_WILDCARD = "*"
# Characters commonly typed in place of letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

MAX_DP_CELLS = 1 << 22
DEAD, START, UNKNOWN = 0, 1, -1
NO_MATCH = -1


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms get 0 to avoid false positives."""
    length = len(term.removesuffix(SUFFIX_WILDCARD))
    return 0 if length < 5 else 1 if length < 9 else 2


class FuzzyLexicon:
    """Matches each word to the closest term by edit distance, breaking ties by lexicon order."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted(
            {letter for term in terms for letter in _normalize_term(term)}
        )
        symbol_ids = {letter: symbol for symbol, letter in enumerate(alphabet, 1)}
        self._n_symbols = len(alphabet) + 1
        symbol_ids |= {
            leet_char: symbol_ids.get(letter, 0)
            for leet_char, letter in LEETSPEAK_MAP.items()
        }
        self._symbols = np.zeros(max(map(ord, symbol_ids)) + 2, np.int32)
        self._symbols[list(map(ord, symbol_ids))] = list(symbol_ids.values())

        # Per trie node: its children and the maximum edit distance of any term passing through it.
        self._children = [{}]
        self._budgets = [0]
        self._ends = {}
        for term_id, term in enumerate(terms):
            self._add(
                term_id, term, [symbol_ids[letter] for letter in _normalize_term(term)]
            )
        self._n_steps = max(
            (len(term) + max_edit_distance(term) + 1 for term in terms), default=0
        )
        self._forget_states()

    def match(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word's matching term, or ``NO_MATCH``.

        Leetspeak substitutions and a character's third or later repetition do not count as edits.
        """
        if len(self._states) * self._n_symbols > MAX_DP_CELLS:
            self._forget_states()
        code_points, offsets = _collapse_repeated_code_points(words)
        symbols = self._symbols.take(code_points, mode="clip")
        lengths = np.diff(offsets)
        states = np.full(len(words), START)
        active = np.arange(len(words))
        # After this many steps only wildcard terms can still match, and they accept any suffix.
        for step in range(self._n_steps):
            active = active[(lengths[active] > step) & (states[active] != DEAD)]
            transitions = (
                states[active] * self._n_symbols + symbols[offsets[active] + step]
            )
            for transition in np.unique(
                transitions[self._table[transitions] == UNKNOWN]
            ).tolist():
                next_state = self._follow(*divmod(transition, self._n_symbols))
                self._table[transition] = next_state
            states[active] = self._table[transitions]
        return np.array(self._terms_of_states)[states]

    def _add(self, term_id: int, term: str, symbols: list[int]) -> None:
        path = [0]
        for symbol in symbols + [SUFFIX_WILDCARD] * term.endswith(SUFFIX_WILDCARD):
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append(
                    {SUFFIX_WILDCARD: path[-1]} if symbol == SUFFIX_WILDCARD else {}
                )
                self._budgets.append(0)
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        self._ends.setdefault(path[-1], (term_id, max_edit_distance(term)))

    def _forget_states(self) -> None:
        self._states, self._numbers, self._terms_of_states = [], {}, []
        self._table = np.full(2 * self._n_symbols, UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _follow(self, state: int, symbol: int) -> int:
        frontier = []
        for node, edits in self._states[state]:
            frontier.append((node, edits + 1))
            for expected, child in self._children[node].items():
                frontier.append(
                    (child, edits + (expected not in (symbol, SUFFIX_WILDCARD)))
                )
        return self._state_of(frontier)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the closure of ``(node, edits)`` pairs under deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                children = self._children[node].items()
                frontier += [
                    (child, edits + (symbol != SUFFIX_WILDCARD))
                    for symbol, child in children
                ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._terms_of_states.append(min(matches)[1] if matches else NO_MATCH)
            if len(self._states) * self._n_symbols > len(self._table):
                self._table = np.append(self._table, np.full_like(self._table, UNKNOWN))
        return self._numbers[state]


def _normalize_term(term: str) -> list[str]:
    code_points, _ = _collapse_repeated_code_points(
        pa.array([term.removesuffix(SUFFIX_WILDCARD)])
    )
    return [LEETSPEAK_MAP.get(letter, letter) for letter in map(chr, code_points)]


def _collapse_repeated_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        texts_to_bytes(words)[0].decode().encode("utf-32-le"), np.int32
    )
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    is_repeat = np.append(code_points == np.roll(code_points, 1), False)
    is_repeat[offsets] = False
    drop_indices = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    return np.delete(code_points, drop_indices), offsets - drop_indices.searchsorted(
        offsets
    )
