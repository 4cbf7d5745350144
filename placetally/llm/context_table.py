"""Counts and log-odds for every observed (context, byte) pair.

A key is a 56-bit context fingerprint followed by a byte, so sorting groups keys by context.
Each entry stores eight log-odds, one per bit of its byte conditioned on the higher bits, signed so
that positive values favour the actual bit. A byte never observed in a context needs no entry: its
log-odds are derived from the observed byte with the longest common bit prefix, up to the first
differing bit. The remaining bits have no counts.
"""

from copy import copy
from typing import Self

import numpy as np

# Log-odds are quantised to int8 with this step size.
LOG_ODDS_STEP = 1 / 16

# Smoothing pseudocount added to both values of a bit.
_PRIOR_COUNT = 0.3

# Factors, indexed by the XOR of two keys, that convert one key's log-odds into the other's.
_OTHER_CONTEXT = 256
_SIGNS = np.array(
    [
        [{0: 1, 1: -1}.get(xor >> bit, 0) for bit in range(8)]
        for xor in range(_OTHER_CONTEXT + 1)
    ],
    np.int8,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tally:
    """Accumulates counts by key, using memory proportional to the number of distinct keys."""

    def __init__(self):
        self._runs = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def __len__(self) -> int:
        return sum(len(keys) for keys, _ in self._runs)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._runs.append((keys, counts))
        if len(self) >= 2 * len(self._runs[0][0]):
            self._runs = [self.pop()]

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their totals, and reset the accumulator."""
        keys, counts = map(np.concatenate, zip(*self._runs))
        self._runs = [(keys[:0].copy(), counts[:0].copy())]
        return sum_by_key(keys, counts, "stable")


class ContextTable:
    """Sorted lookup table, with a hash cache that avoids binary search for frequent keys."""

    def __init__(self, keys: np.ndarray, odds: np.ndarray, counts: np.ndarray):
        self._runs = _sorted_runs(keys, odds)
        self._bits = max(len(keys) - 1, 1).bit_length()
        self._shortcuts = np.zeros((1 << self._bits, 2), np.int64)
        # An empty slot must hold a key that hashes elsewhere. Key 0 hashes to slot 0, so use 1.
        self._shortcuts[0, 0] = 1
        order = np.argsort(-counts)
        slots, first_indices = np.unique(self._places(keys[order]), return_index=True)
        self._shortcuts[slots] = np.column_stack(
            [keys[order[first_indices]], odds[order[first_indices]]]
        )

    def extended(self, keys: np.ndarray, odds: np.ndarray) -> Self:
        """Return a table with additional entries that shares this table's arrays."""
        table = copy(self)
        table._runs = self._runs + _sorted_runs(keys, odds)
        return table

    def odds(self, keys: np.ndarray) -> np.ndarray:
        """Look up the log-odds of arbitrary keys, returning zero for unseen contexts."""
        flat_keys = keys.ravel()
        cached = self._shortcuts.take(self._places(flat_keys), axis=0, mode="clip")
        odds = cached[:, 1].copy()
        cache_misses = np.flatnonzero(cached[:, 0] != flat_keys)
        xors, nearest_odds = self._nearest(flat_keys[cache_misses])
        odds[cache_misses] = (
            nearest_odds.view(np.int8) * _SIGNS.take(xors, axis=0).ravel()
        ).view(np.int64)
        return odds.reshape(keys.shape)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that have no entry. ``keys`` must be a flat array."""
        cached = self._shortcuts.take(self._places(keys), axis=0, mode="clip")
        cache_misses = np.flatnonzero(cached[:, 0] != keys)
        return cache_misses[self._nearest(keys[cache_misses])[0] > 0]

    def nearest_entries(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of keys with a known context, and the nearest entry to each."""
        xors, odds = self._nearest(keys)
        known = np.flatnonzero(xors < _OTHER_CONTEXT)
        return known, keys[known] ^ xors[known], odds[known]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _HASH_MULTIPLIER
        slots >>= 64 - self._bits
        return slots.view(np.int64)

    def _nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the XOR distance and log-odds of each key's longest-prefix match."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        min_xors = np.full(len(unique_keys), _OTHER_CONTEXT, np.uint64)
        odds = np.zeros_like(unique_keys)
        # Search the small, later runs first so that exact matches can skip the large first run.
        for run_keys, run_odds in reversed(self._runs):
            unmatched = np.flatnonzero(min_xors)
            query_keys = unique_keys.take(unmatched)
            insertion_points = np.searchsorted(run_keys, query_keys)
            for indices in (insertion_points, insertion_points - 1):
                xors = (run_keys.take(indices, mode="clip") ^ query_keys).view(
                    np.uint64
                )
                closer = np.flatnonzero(xors < min_xors.take(unmatched))
                min_xors[unmatched[closer]] = xors[closer]
                odds[unmatched[closer]] = run_odds.take(indices[closer], mode="clip")
        return min_xors.view(np.int64)[inverse], odds[inverse]


def log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each entry's log-odds from sorted keys and counts that cover complete contexts."""
    quantized = np.empty((len(keys), 8), np.int8)
    bit_counts = counts
    for bit in range(8):
        starts = run_starts(keys >> (bit + 1))
        prefix_counts = np.add.reduceat(counts, starts).repeat(
            np.diff(starts, append=len(keys))
        )
        odds = np.log(bit_counts + _PRIOR_COUNT) - np.log(
            prefix_counts - bit_counts + _PRIOR_COUNT
        )
        quantized[:, bit], bit_counts = (
            np.rint(odds / LOG_ODDS_STEP).clip(-127, 127),
            prefix_counts,
        )
    return quantized.view(np.int64).ravel()


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray, sort_kind: str = "quicksort"
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and totals. A stable sort is faster on a few sorted runs."""
    order = np.argsort(keys, kind=sort_kind)
    keys = keys.take(order)
    starts = run_starts(keys)
    return keys.take(starts), np.add.reduceat(counts.take(order), starts)


def distinct_pair_indices(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return one index per distinct (group id, key) pair, ordered by group id."""
    order = np.lexsort((keys, group_ids))
    is_first = np.zeros(len(order), bool)
    is_first[run_starts(group_ids[order])] = is_first[run_starts(keys[order])] = True
    return order[is_first]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def _sorted_runs(
    keys: np.ndarray, odds: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(keys)
    return [(keys[order], odds[order])] if len(keys) else []
