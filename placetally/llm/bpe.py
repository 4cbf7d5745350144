"""BPE encoding and decoding of documents.

Both are narrow transformations and need no shuffle. The results match the tokenizers library
without added special tokens: a special token's string in a text is encoded as that token.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct

from placetally.llm.batches import (
    to_list_array,
    to_struct_array,
    chunked_udf,
    lengths_to_offsets,
)
from placetally.llm.bpe_vocabulary import TOKEN_IDS_TYPE, Vocabulary
from placetally.llm.columns import sanitize_text, with_struct_fields
from placetally.llm.pretokenizer import split_words

_CHUNK_BYTES = 2 << 20
_ROUND_TRIP_TYPE = pa.struct(
    {"token_ids": TOKEN_IDS_TYPE, "n_tokens": pa.int64(), "decoded": pa.string()}
)

# A task resets its cache of encoded words once the cache exceeds this size.
_MAX_MEMORY_BYTES = 16 << 20


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``.

    Null and empty texts have no tokens. Texts and words are never truncated, and each row is
    encoded independently, regardless of its id.
    """
    encode_udf = chunked_udf(_Encoder(vocabulary).encode, TOKEN_IDS_TYPE, _CHUNK_BYTES)
    encoded_df = with_struct_fields(
        docs_df, struct(encode_udf(sanitize_text()).alias("token_ids"))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes become U+FFFD.
    """
    tokens = vocabulary.tokens

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(tokens, ids)

    decoded = arrow_udf(decode, "string")(col("token_ids").cast("array<int>"))
    return with_struct_fields(encoded_df, struct(decoded.alias("decoded")))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one Python worker instead of two."""
    encoder = _Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        lengths = ids.value_lengths().cast(pa.int64())
        return to_struct_array(
            _ROUND_TRIP_TYPE, ids, lengths, _decode(vocabulary.tokens, ids)
        )

    return with_struct_fields(
        docs_df,
        chunked_udf(round_trip, _ROUND_TRIP_TYPE, _CHUNK_BYTES)(sanitize_text()),
    )


class _Encoder:
    """Encodes the texts of one task, caching the token ids of previously seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, self._vocabulary.special)
        words = words.dictionary_encode()
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.encode_words(uncached_words)]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        special_tokens = self._vocabulary.special
        self._words = pa.array(list(special_tokens), pa.string())
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], TOKEN_IDS_TYPE
        )


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    if len(ids) > _CHUNK_BYTES and len(id_lists) > 1:
        halves = id_lists[: len(id_lists) // 2], id_lists[len(id_lists) // 2 :]
        return pa.concat_arrays([_decode(tokens, half) for half in halves])
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(to_list_array(token_bytes, offsets), b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
