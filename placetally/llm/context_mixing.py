"""Bit-level text prediction with logistic context mixing (Mahoney, 2005).

Each predictor looks up how often a bit was 0 or 1 after one hashed context: the last two, three or
five bytes, or the current word prefix. A mixer computes a weighted sum of their log-odds, using a
weight set gated by the position in the word. An adaptive probability map then calibrates the result
against the outcomes of earlier predictions. The mixer and map are reset for every text and updated
online, using only bytes that have already been scored.

Lookups are per byte and return the log-odds of its eight bits. The log-odds are signed so that
positive values favour the observed bit, so later calculations do not need the bit values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placetally.llm import batches
from placetally.llm.context_table import (
    LOG_ODDS_STEP,
    ContextTable,
    sum_by_key,
    distinct_pair_indices,
)

_ORDERS = (2, 3, 5)
_HISTORY_BYTES = 8

NUM_PREDICTORS = len(_ORDERS) + 1
_WORD_PREDICTOR_INDEX = len(_ORDERS)

# An odd multiplier for each predictor's hash.
_HASH_KEYS = (
    np.random.default_rng(0).integers(0, 2**64, (NUM_PREDICTORS, 1), np.uint64) | 1
)

# Masks, indexed by context length, that overwrite older history with 0xFF (never used in UTF-8).
_DROPPED_HISTORY_MASKS = np.array(
    [(2**64 - 1) >> 8 * n for n in range(_HISTORY_BYTES + 1)], np.uint64
)

# Three gates, each with its own initial weights: a word's first byte, its next four, and the rest.
_GATE_BY_POSITION = np.array([0, 1, 1, 1, 1, 2, 2, 2], np.uint8)
_INITIAL_WEIGHTS = ((0.1, 0.4, 0.5, 0.1), (0.1, 0.2, 0.5, 0.4), (0.2, 0.4, 0.4, 0.3))
_LEARNING_RATE = 0.05

# Probability map settings: the number of confidence levels, their spacing in log-odds, and the
# prior weight of the mixer's prediction, as a pseudocount of mispredictions.
_LEVELS, _LEVEL_STEP, _MAP_PRIOR = 36, 0.25, 16.0

# The model is updated after each block. Block size grows with the number of bytes processed.
_SHORTEST_BLOCK, _LONGEST_BLOCK = 32, 1024

# Processing this many bytes at a time keeps the arrays in the CPU cache.
_CACHE_BLOCK_BYTES = 16_384

# Chunk size for key lookups. Larger chunks amortise the search cost over more keys.
_SEARCH_CHUNK_BYTES = 1 << 18


class _ByteStream:
    """Normalised model input: lower-case words, each followed by a space, and a newline per text.

    Each text is prefixed with tabs so that contexts never extend into the previous text.
    """

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = _to_stream_bytes(texts)
        size = len(self._data)
        self._history = np.ndarray(
            size - _HISTORY_BYTES, "<u8", self._data, strides=(1,)
        ).copy()
        self.is_text = self._data != ord("\t")

        in_word = ((self._data != ord(" ")) & self.is_text).view(np.uint8)
        self.place_in_word = np.zeros(size, np.uint8)
        for _ in range(_HISTORY_BYTES - 1):
            self.place_in_word[1:] = (self.place_in_word[:-1] + 1) * in_word[:-1]

    def keys(self, positions: np.ndarray) -> np.ndarray:
        """Return each byte's context key, for every row of ``positions`` and every predictor."""
        history = self._history.take(positions - _HISTORY_BYTES)
        word_bytes = self.place_in_word.take(positions) + 1
        keys = np.empty((len(positions), NUM_PREDICTORS, positions.shape[1]), np.uint64)
        for predictor, order in enumerate([*_ORDERS, word_bytes]):
            np.bitwise_or(
                history, _DROPPED_HISTORY_MASKS.take(order), out=keys[:, predictor]
            )
        return _contexts_to_keys(keys, _HASH_KEYS, self._data.take(positions)[:, None])

    def all_keys(
        self, positions: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of ``positions`` (default: all text bytes) with each predictor's keys."""
        positions = np.flatnonzero(self.is_text) if positions is None else positions
        for chunk in _split_into_chunks(positions, _CACHE_BLOCK_BYTES):
            yield chunk, self.keys(chunk[None])[0]

    def longest_keys(self, positions: np.ndarray) -> np.ndarray:
        """Return each byte's key for its longest context, of which the others are suffixes."""
        word_bytes = np.arange(1, _HISTORY_BYTES + 1)
        history_masks = _DROPPED_HISTORY_MASKS.take(np.maximum(word_bytes, _ORDERS[-1]))
        multipliers = _HASH_KEYS.take(
            np.where(
                word_bytes > _ORDERS[-1],
                _WORD_PREDICTOR_INDEX,
                _WORD_PREDICTOR_INDEX - 1,
            )
        )
        word_offsets = self.place_in_word.take(positions).astype(np.intp)
        contexts = self._history.take(positions - _HISTORY_BYTES) | history_masks.take(
            word_offsets
        )
        return _contexts_to_keys(
            contexts, multipliers.take(word_offsets), self._data.take(positions)
        )

    def grams(self) -> np.ndarray:
        """Return unhashed n-grams, packing each byte below its highest-order context."""
        ngrams = self._history & ~_DROPPED_HISTORY_MASKS[_ORDERS[-1]]
        ngrams |= self._data[_HISTORY_BYTES:]
        return ngrams[self.is_text[_HISTORY_BYTES:]].view(np.int64)


def _to_stream_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes and per-text offsets for a ``_ByteStream``."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = batches.utf8_bytes(terminated)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    keep_mask = ~(is_space & np.append(True, is_space[:-1]))
    data = data + is_space * (np.uint8(ord(" ")) - data)
    words = batches.to_string_array(
        data[keep_mask], batches.offsets_after_filter(keep_mask, offsets)
    )
    return batches.utf8_bytes(
        pc.binary_join_element_wise("\t" * _HISTORY_BYTES, words, "\n", "")
    )


def _contexts_to_keys(
    contexts: np.ndarray, multipliers: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    """Hash ``contexts`` in place and combine them with ``next_bytes`` to form lookup keys."""
    contexts *= multipliers
    contexts &= ~np.uint64(255)
    contexts |= next_bytes.astype(np.uint64)
    return contexts.view(np.int64)


def _split_into_chunks(positions: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return np.split(positions, range(chunk_size, len(positions), chunk_size))


def count_longest_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Count the highest-order n-grams, and the keys of word contexts too long for an n-gram.

    All other keys can be derived from the distinct n-grams, which are far fewer than the bytes.
    """
    stream = _ByteStream(texts)
    long_word_positions = np.flatnonzero(
        stream.is_text & (stream.place_in_word >= _ORDERS[-1])
    )
    longest = stream.grams(), stream.longest_keys(long_word_positions)
    return [np.unique(values, return_counts=True) for values in longest]


def count_keys_from_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each predictor's sorted distinct keys and their counts, derived from n-gram counts."""
    history = ngrams.view(np.uint64)
    ngram_bytes = ngrams.view(np.uint8).reshape(-1, _HISTORY_BYTES)
    next_bytes = ngram_bytes[:, 0]
    context_bytes = ngram_bytes[:, ::-1][:, : _ORDERS[-1]]
    for order, multiplier in zip(_ORDERS, _HASH_KEYS):
        yield sum_by_key(
            _contexts_to_keys(
                history | _DROPPED_HISTORY_MASKS[order], multiplier, next_bytes
            ),
            counts,
        )
    is_boundary = (context_bytes == ord(" ")) | (context_bytes == ord("\t"))
    is_short = is_boundary.any(axis=1)
    word_contexts = history[is_short] | _DROPPED_HISTORY_MASKS.take(
        is_boundary[is_short].argmax(axis=1) + 1
    )
    yield sum_by_key(
        _contexts_to_keys(
            word_contexts, _HASH_KEYS[_WORD_PREDICTOR_INDEX], next_bytes[is_short]
        ),
        counts[is_short],
    )


def find_missing_keys(
    table: ContextTable, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, key) pairs whose key has no entry in ``table``.

    The table must contain every entry at or above some minimum count. A byte is at least as
    frequent after a shorter context, so if its longest key is present, the others need no lookup.
    """
    stream, missing_pairs = _ByteStream(texts), []
    chunks = _split_into_chunks(np.flatnonzero(stream.is_text), _SEARCH_CHUNK_BYTES)
    rare_positions = np.concatenate(
        [chunk[table.missing(stream.longest_keys(chunk))] for chunk in chunks]
    )
    for positions, keys in stream.all_keys(rare_positions):
        missing = table.missing(keys.ravel())
        rows = (
            np.searchsorted(
                stream.offsets, positions[missing % len(positions)], "right"
            )
            - 1
        )
        missing_pairs.append((rows, keys.take(missing)))
    rows, keys = map(np.concatenate, zip(*missing_pairs))
    distinct = distinct_pair_indices(rows, keys)
    return rows[distinct], keys[distinct]


def code_lengths(table: ContextTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under ``table``, and its normalised length in bytes.

    Each weight set applies only to the bytes its gate selects, so gates are processed separately.
    """
    stream = _ByteStream(texts)
    bits = np.zeros(len(texts))
    gates = _GATE_BY_POSITION.take(stream.place_in_word)
    for gate, weights in enumerate(_INITIAL_WEIGHTS):
        bits += _gate_code_lengths(
            table, stream, np.flatnonzero(stream.is_text & (gates == gate)), weights
        )
    return bits, np.diff(stream.offsets) - _HISTORY_BYTES


def _gate_code_lengths(
    table: ContextTable, stream: _ByteStream, positions: np.ndarray, weights: tuple
) -> np.ndarray:
    """Return per-text code lengths for the bytes at ``positions``, batching blocks across texts."""
    offsets = np.searchsorted(positions, stream.offsets)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order, None]
    ends = offsets[order + 1, None]
    mixer = _Mixer(len(order), weights)
    probability_map = _ProbabilityMap(len(order))
    bits, processed = np.zeros(len(order)), 0
    while num_active := np.count_nonzero(lengths > processed):
        block_size = min(max(processed // 3, _SHORTEST_BLOCK), _LONGEST_BLOCK)
        for first_row in range(0, num_active, _CACHE_BLOCK_BYTES // block_size):
            rows = slice(
                first_row, min(first_row + _CACHE_BLOCK_BYTES // block_size, num_active)
            )
            block = starts[rows] + np.arange(processed, processed + block_size)
            # Pad each text by repeating its last byte, which needs no additional search.
            inputs = table.odds(
                stream.keys(positions.take(np.minimum(block, ends[rows] - 1)))
            )
            if (is_padding := block >= ends[rows]).any():
                # Zeroed inputs give p = 0.5 and don't affect learning. Subtract their 1-bit cost.
                inputs *= ~is_padding[:, None]
                bits[order[rows]] -= 8 * is_padding.sum(axis=1)
            levels = mixer.predict_and_learn(rows, inputs.view(np.int8))
            bits[order[rows]] += probability_map.charge_and_learn(rows, levels)
        processed += block_size
    return bits


class _Mixer:
    """Online logistic mixer with one weight per text and predictor."""

    def __init__(self, num_texts: int, weights: tuple):
        self._weights = np.tile(np.array(weights, np.float32), (num_texts, 1, 1))
        self._squares = np.full_like(self._weights, 100)

    def predict_and_learn(self, rows: slice, inputs: np.ndarray) -> np.ndarray:
        """Mix a block into signed confidence levels, then take an AdaGrad step on its loss."""
        weights = self._weights[rows]
        squared_gradients = self._squares[rows]
        inputs = inputs.astype(np.float32)
        limit = _LEVELS * _LEVEL_STEP
        logits = np.matmul(weights * LOG_ODDS_STEP, inputs)
        errors = np.exp(logits.clip(-limit, limit, out=logits))
        errors += 1
        gradient = np.matmul(
            np.divide(LOG_ODDS_STEP, errors, out=errors), inputs.swapaxes(1, 2)
        )
        squared_gradients += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradients)
        logits *= 1 / _LEVEL_STEP
        return np.rint(logits, out=logits)[:, 0].astype(np.intp)


class _ProbabilityMap:
    """Adaptive probability map that counts bits per text and signed confidence level.

    A level and its negative represent correct and incorrect predictions of the same confidence.
    """

    def __init__(self, num_texts: int):
        odds = np.exp(np.arange(-_LEVELS, _LEVELS + 1) * _LEVEL_STEP)
        self._counts = np.tile(_MAP_PRIOR * (1 + odds), (num_texts, 1))

    def charge_and_learn(self, rows: slice, levels: np.ndarray) -> np.ndarray:
        """Compute a block's code length per text from the existing counts, then update them."""
        counts = self._counts[rows]
        levels += np.arange(_LEVELS, counts.size, counts.shape[1])[:, None]
        block_counts = np.bincount(levels.ravel(), minlength=counts.size).reshape(
            counts.shape
        )
        bits = (block_counts * np.log2(1 + counts[:, ::-1] / counts)).sum(axis=1)
        counts += block_counts
        return bits
