"""Detect licence texts and notices in documents.

Passages are compared with templates using the Dice coefficient of their word bigram sets. Sets
with a coefficient of ``t`` differ in size by a factor of at most ``(2 - t) / t``. This size filter
prunes most templates for a document, and most passages for a template, before any set is built.
Templates are serialized with the tasks, so the corpus is never shuffled.

Words are runs of letters and digits. Matching ignores case, punctuation, line breaks and comment
markers, and normalizes British spellings of "license".
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array, struct

from placetally.llm.batches import (
    chunked_udf,
    normalize_characters,
    parent_indices,
    split_on_whitespace,
)
from placetally.llm.columns import sanitize_text, with_struct_fields
from placetally.llm.licence_templates import TEMPLATES

MIN_DICE_PERCENT = 85
MAX_TEMPLATE_CHARS = 16 << 20

_SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense"}

_MATCH_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "licence": pa.string(),
    "dice": pa.float64(),
}
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))


class _Passage(NamedTuple):
    """A candidate match over bigrams ``[first, stop)``, ``shared`` of which are in the template."""

    first: int
    stop: int
    template: int
    shared: int
    dice: float


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Add ``licence_matches`` as ``(start, end, licence, dice)`` and their distinct ``licences``.

    ``templates`` holds ``(licence name, template text)`` pairs. Matches are character spans and
    may occur anywhere in the text. When matches overlap, the one with the highest product of shared
    bigram count and Dice coefficient is kept, with ties broken by template order. Null and empty
    texts produce empty lists. Each row is scanned independently, regardless of its id.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("The templates are too large to send to tasks")
    scan_udf = chunked_udf(_Matcher(templates, min_dice_percent).scan, _MATCHES_TYPE)
    scanned = with_struct_fields(
        docs, struct(scan_udf(sanitize_text()).alias("licence_matches"))
    )
    return scanned.withColumn(
        "licences", sort_array(array_distinct("licence_matches.licence"))
    )


class _Matcher:
    """Template matcher that assigns ids to template words to encode each bigram as one integer."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice_percent: int):
        self._licences = [licence for licence, _ in templates]
        self._percent = min_dice_percent
        template_texts = _normalize_texts(
            pa.array([text for _, text in templates], pa.string())
        )
        self._sets = [
            frozenset(_bigrams(text.split())) for text in template_texts.to_pylist()
        ]
        self._holders = defaultdict(list)
        for template_id, bigrams in enumerate(self._sets):
            for bigram in bigrams:
                self._holders[bigram].append(template_id)

        vocabulary = sorted({word for bigram in self._holders for word in bigram})
        word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        self._base = len(vocabulary) + 1
        self._codes = np.array(
            [word_ids[a] * self._base + word_ids[b] for a, b in self._holders]
        )
        word_ids |= {
            variant: word_ids.get(canonical, 0)
            for variant, canonical in _SPELLINGS.items()
        }
        self._words = pa.array(list(word_ids))
        self._numbers = np.array([*word_ids.values(), 0])
        self._fewest_hits = min(
            (self._size_bounds(s)[0] for s in self._sets if s), default=1
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Prefilter texts by a vectorized count of template bigrams, then match the candidates."""
        texts = _normalize_texts(texts)
        words, offsets = split_on_whitespace(texts)
        word_ids = self._numbers[
            pc.index_in(words, self._words).fill_null(-1).to_numpy()
        ]
        codes = word_ids[:-1] * self._base + word_ids[1:]
        rows = parent_indices(offsets)[1:]
        in_templates = np.isin(codes, self._codes)
        rows, _ = np.unique(np.stack([rows[in_templates], codes[in_templates]]), axis=1)
        is_candidate = np.bincount(rows, minlength=len(texts)) >= self._fewest_hits
        matches = [
            self._matches(text.as_py()) if ok else []
            for text, ok in zip(texts, is_candidate)
        ]
        return pa.array(matches, _MATCHES_TYPE)

    def _matches(self, text: str) -> list[tuple]:
        bigrams = _bigrams(text.split())
        hits_by_template = defaultdict(list)
        for position, bigram in enumerate(bigrams):
            for template_id in self._holders.get(bigram, ()):
                hits_by_template[template_id].append(position)
        passages = [
            passage
            for template_id, positions in hits_by_template.items()
            for passage in self._passages(bigrams, template_id, positions)
        ]
        if not passages:
            return []
        spans = [word.span() for word in re.finditer("[^ ]+", text)]
        covered, matches = bytearray(len(bigrams)), []
        for start, stop, template_id, _, dice in sorted(
            passages,
            key=lambda p: (-p.shared * p.dice, p.template, p.stop - p.first, p.first),
        ):
            if not any(covered[start:stop]):
                covered[start:stop] = b"\1" * (stop - start)
                matches.append(
                    (spans[start][0], spans[stop][1], self._licences[template_id], dice)
                )
        return sorted(matches)

    def _passages(
        self, bigrams: list[tuple], template_id: int, hits: list[int]
    ) -> Iterator[_Passage]:
        """Yield passages that match a template without splitting a run of consecutive hits."""
        template_bigrams = self._sets[template_id]
        min_size, max_size = self._size_bounds(template_bigrams)
        for first_hit in range(len(hits) - min_size + 1):
            start = hits[first_hit]
            if first_hit and hits[first_hit - 1] == start - 1:
                continue
            for last_hit in range(first_hit + min_size - 1, len(hits)):
                stop = hits[last_hit] + 1
                has_gaps = stop - start > last_hit - first_hit + 1
                if has_gaps and stop - start > max_size:
                    break
                if hits[last_hit + 1 : last_hit + 2] == [stop]:
                    continue
                candidate = set(bigrams[start:stop])
                overlap = len(candidate & template_bigrams)
                total_size = len(candidate) + len(template_bigrams)
                if 200 * overlap >= self._percent * total_size:
                    yield _Passage(
                        start, stop, template_id, overlap, 2 * overlap / total_size
                    )

    def _size_bounds(self, template_bigrams: frozenset) -> tuple[int, int]:
        """Return the minimum and maximum bigram counts of a passage that can match the template."""
        low, high = self._percent, 200 - self._percent
        return (
            -(-len(template_bigrams) * low // high),
            len(template_bigrams) * high // low,
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return normalize_characters(texts, str.isalnum)


def _bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(pairwise(map(_SPELLINGS.get, words, words)))
