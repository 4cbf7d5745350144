"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

Boundaries are computed per batch by comparing character classes, and match the GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import re
from collections.abc import Callable, Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tokenizers

from placetally.llm.batches import (
    to_string_array,
    character_starts,
    code_points,
    map_characters,
    utf8_bytes,
)

_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_WHITE_SPACE = 0
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_words(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened words and per-text offsets. Each special token is a separate word."""
    data, _ = utf8_bytes(texts)
    codepoints, offsets = code_points(texts)
    special_spans = _find_spans(special_tokens, str(data.data, "utf-8"), offsets)
    char_classes = map_characters(codepoints, _build_character_classifier(), np.uint8)

    # Words never cross a hard boundary: the start or end of a text or special token.
    hard_boundaries = np.zeros(len(codepoints) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[[position for span in special_spans for position in span]] = True
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. A plain space becomes the word's prefix.
    is_whitespace = char_classes == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    boundaries[last_whitespace] = True
    boundaries[last_whitespace[codepoints[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(boundaries[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + step]]
            matches = matches[codepoints[matches + step] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    starts = np.flatnonzero(boundaries)
    return to_string_array(data, character_starts(data)[starts]), np.searchsorted(
        starts, offsets
    )


def _build_character_classifier() -> Callable[[str], int]:
    """Build a classifier on the ``tokenizers`` regex engine, as classes vary by Unicode version."""
    normalizers = [
        tokenizers.normalizers.Replace(tokenizers.Regex(pattern), "")
        for pattern in _CHARACTER_CLASSES
    ]

    def classify(character: str) -> int:
        matches = (
            i
            for i, normalizer in enumerate(normalizers)
            if not normalizer.normalize_str(character)
        )
        return next(matches, len(_CHARACTER_CLASSES))

    return classify


def _find_spans(
    tokens: Collection[str], text: str, offsets: np.ndarray
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in tokens if token in text), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    bounds = pairwise(offsets.tolist())
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(text, start, end)
    ]
