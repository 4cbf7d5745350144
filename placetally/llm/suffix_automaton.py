"""Greedy longest-match parsing of texts into phrases (substrings of a sample text)."""

from functools import cached_property

import numpy as np

# Byte used to right-pad passages. It does not add to the phrase count.
PADDING = 0


class PhraseCounter:
    """Counts phrases using a suffix automaton that accepts exactly the sample's substrings.

    Only the edge list is serialized to tasks. Each task expands it into a dense transition table,
    which is several times larger but needs only one lookup per byte.
    """

    def __init__(self, sample: bytes):
        # Symbol 0 is padding; symbol 1 is any byte that does not occur in the sample.
        alphabet = sorted(set(sample) - {PADDING})
        self._symbols = np.ones(256, np.int32)
        self._symbols[[PADDING, *alphabet]] = [0, *range(2, len(alphabet) + 2)]

        transitions = _build_suffix_automaton(sample)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3)
        self._states = len(transitions)
        self._width = len(alphabet) + 2
        self.table_bytes = self._states * self._width * self._edges.itemsize

    @cached_property
    def table(self) -> np.ndarray:
        """Flattened transition table with one row per state and one column per symbol.

        Missing transitions fall back to those of the start state. Each entry is twice the offset of
        the next state's row, plus 1 if the transition starts a new phrase.
        """
        states, byte_values, targets = self._edges.T
        symbols = self._symbols[byte_values]
        entries = 2 * self._width * targets + (states == 0)
        start_row = np.ones(self._width, np.int32)
        start_row[symbols[states == 0]] = entries[states == 0]
        table = np.tile(start_row, (self._states, 1))
        table[states, symbols] = entries
        table[:, 0] = 0
        return table.ravel()

    def count(self, passages: np.ndarray) -> np.ndarray:
        """Count phrases in each column of bytes. A byte not in the sample counts as one phrase."""
        entries, phrase_counts = np.zeros((2, passages.shape[1]), np.int32)
        for row in passages:
            entries = self.table.take((entries >> 1) + self._symbols.take(row))
            phrase_counts += entries & 1
        return phrase_counts


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions incrementally, using fewer than two states per input byte."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], lengths[state] + 1
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions
