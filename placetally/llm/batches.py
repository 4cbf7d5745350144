"""Arrow and NumPy helpers for vectorized text processing within a task.

A batch of sequences is stored as one flat array and its ``offsets``: sequence ``i`` is the slice
from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from placetally.sources.arrow import BATCH_BYTES_SETTING as BATCH_BYTES_SETTING
from placetally.sources.arrow import limit_arrow_batch_size

# Intermediate arrays use tens of bytes per byte of text, so this bounds a task's memory usage.
CHUNK_BYTES = 1 << 20


def chunked_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(return_type))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts. Each may exceed ``chunk_bytes`` by less than its last text."""
    _, offsets = utf8_bytes(texts)
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_after_filter(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recompute the offsets for a flat array that has been filtered by ``mask``."""
    return offsets - np.searchsorted(np.flatnonzero(~mask), offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(
    struct_type: pa.StructType, *fields: np.ndarray | pa.Array | list
) -> pa.StructArray:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values, field.type)
        for values, field in zip(fields, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and their offsets."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts, and their offsets."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.int32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data, followed by the data's length."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def map_characters(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it only once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [
        func(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup_table[points]


def normalize_characters(
    texts: pa.Array, should_keep: Callable[[str], bool]
) -> pa.StringArray:
    """Lowercase characters passing ``should_keep`` and turn the rest into spaces, keeping lengths."""
    points, offsets = code_points(texts)
    points = map_characters(
        points, lambda c: ord(c.lower()[0] if should_keep(c) else " "), np.int32
    )
    data = np.frombuffer(str(points.data, "utf-32-le").encode(), np.uint8)
    return to_string_array(data, character_starts(data)[offsets])


def split_on_whitespace(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split all texts on ASCII whitespace, and return the non-empty words and their offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets_after_filter(
        non_empty, word_lists.offsets.to_numpy().astype(np.int64)
    )


def join_words(
    words: pa.Array, offsets: np.ndarray, before: str, after: str
) -> pa.StringArray:
    """Join each text's words, with a space after every word, between ``before`` and ``after``."""
    joined = pc.binary_join(to_list_array(words, offsets), " ")
    trailing_space = pc.if_else(np.diff(offsets) > 0, " ", "")
    return pc.binary_join_element_wise(before, joined, trailing_space, after, "")
