"""Word shingling, min-max hash signatures and exact Jaccard comparison.

Each shingle is represented by a 64-bit hash of its words. Text is split on ASCII whitespace, and
only ASCII letters are lowercased.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placetally.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    split_on_whitespace,
    utf8_bytes,
)

HASHES_TYPE = pa.list_(pa.int64())
SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "buckets": HASHES_TYPE}
)

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the default LSH settings, the false negative rate (no shared bucket) is three in a million
    at 80% similarity and under one in a hundred million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2 or min(self.bands, self.band_rows, self.shingle_words) < 1:
            raise ValueError("Sizes must be positive, and the number of bands even")
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    def links(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the threshold. Sizes may be scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = split_on_whitespace(pc.ascii_lower(texts))
        return distinct_shingle_hashes(word_hashes(words), offsets, self.shingle_words)

    def set_lists(self, texts: pa.Array) -> pa.Array:
        """Return the result of ``sets`` as an Arrow list array."""
        sets = self.sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(s) for s in sets]),
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether the exact Jaccard similarity of each text pair meets the threshold."""
        right_texts = right_texts.dictionary_encode()
        right_sets = self.sets(right_texts.dictionary)
        pairs = zip(
            self.sets(left_texts),
            (right_sets[i] for i in right_texts.indices.to_pylist()),
        )
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
        return pa.array([self.links(*pair_sizes) for pair_sizes in sizes], pa.bool_())

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature column per non-empty set: all permutation minima, then all maxima.

        The minimum and the maximum each collide between two sets with probability equal to their
        Jaccard similarity, so each permutation yields two signature values.
        """
        n_permutations = self.bands * self.band_rows // 2
        signatures = np.empty((2, n_permutations, len(sets)), np.uint32)
        if sets:
            keys = np.random.default_rng(self.seed).integers(
                0, 2**32, (n_permutations, 2), np.uint32
            )
            hashes = (np.concatenate(sets) >> 32).astype(np.uint32)
            starts = lengths_to_offsets([len(s) for s in sets])[:-1]
            permuted = np.empty_like(hashes)
            for i, (mask, multiplier) in enumerate(keys):
                np.multiply(
                    np.bitwise_xor(hashes, mask, out=permuted),
                    multiplier | 1,
                    out=permuted,
                )
                signatures[0, i] = np.minimum.reduceat(permuted, starts)
                signatures[1, i] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * n_permutations, len(sets))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, 128-bit set fingerprint and LSH bucket per band.

        A permutation's minimum and maximum go to different bands, so values within a band are
        independent. Texts without words have no buckets.
        """
        sets = self.sets(texts)
        sizes = np.array([len(s) for s in sets])
        signatures = self.signatures([s for s in sets if len(s)])
        bands = signatures.reshape(self.bands, self.band_rows, signatures.shape[1])
        buckets = _mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.band_rows):
            buckets = _mix_bits(buckets + bands[:, row])
        return to_struct_array(
            SKETCH_TYPE,
            sizes,
            [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            to_list_array(
                buckets.T.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * self.bands),
            ),
        )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits from its length and position-dependent hashes of 8-byte blocks."""
    data, offsets = utf8_bytes(words)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(lengths // 8 + 1)
    word_indices = parent_indices(block_offsets)
    byte_positions = 8 * (np.arange(len(word_indices)) - block_offsets[word_indices])
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    blocks = uint64_view[offsets[word_indices] + byte_positions] & _LOW_BYTE_MASKS.take(
        lengths[word_indices] - byte_positions, mode="clip"
    )
    prefix_sums = np.append(
        np.uint64(0),
        _mix_bits(
            _mix_bits(_mix_bits(blocks) + byte_positions.view(np.uint64))
        ).cumsum(),
    )
    return _mix_bits(np.diff(prefix_sums[block_offsets]) + lengths.view(np.uint64))


def distinct_shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each sequence.

    A non-empty sequence shorter than ``width`` yields a single shingle.
    """
    # Zero-pad each sequence so that shingles never cross into the next one.
    padding = width - 1
    padded = np.zeros(len(hashes) + len(offsets) * padding, np.uint64)
    padded[np.arange(len(hashes)) + padding * parent_indices(offsets)] = hashes
    window_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        window_hashes = _mix_bits(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    sets = []
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + padding * i
        count = max(end - start - padding, min(end - start, 1))
        shingles = np.sort(window_hashes[padded_start : padded_start + count])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 29)
