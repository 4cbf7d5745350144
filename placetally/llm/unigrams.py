"""A smoothed word-level unigram model, used as a baseline for stronger language models.

The vocabulary grows with the corpus, so it is stored in a table. A bounded number of its most
frequent words are broadcast, which resolves nearly all tokens map-side. Only the remaining tokens
are joined to the table, so no in-vocabulary word can be a hot key in that join.

Text is split on ASCII whitespace, with ASCII letters lowercased and one end token appended.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from placetally.llm import batches
from placetally.llm.columns import unique_column_name, sanitize_text
from placetally.operators.skew import estimate_group_sizes
from placetally.sources.files import materialize

MAX_FREQUENT_WORDS = 500_000

_MAX_FREQUENT_WORD_BYTES = 32
_SMOOTHING = 0.5
_CHUNK_BYTES = 8 << 20

# Each task flushes its word counts after this many text chunks to bound memory usage.
_CHUNKS_PER_FLUSH = 16

# The end token is represented by the empty string, which never occurs as a word.
_END_TOKEN = ""

_TOKEN_STATS_TYPE = pa.struct(
    {
        "words": pa.int64(),
        "known": pa.int64(),
        "log_counts": pa.float64(),
        "rare": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class UnigramModel:
    """A materialized ``(word, count)`` table, with text, token and distinct token totals."""

    counts: DataFrame
    texts: int
    tokens: int
    types: int


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count all tokens, including in duplicate rows. Null or empty text has only an end token."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_partition, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "unigrams"
    )
    is_end = col("word") == _END_TOKEN
    totals = counts.agg(
        F.sum(when(is_end, col("count"))), F.sum("count"), count("*")
    ).first()
    return UnigramModel(counts.filter(~is_end), *(total or 0 for total in totals))


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and the log10 probability ``base_score``.

    A token that was seen ``c`` times has probability ``(c + 0.5) / (tokens + 0.5 * (types + 1))``.
    Null text is treated as empty. Each row is scored separately, even with a null or duplicate id.
    """
    min_count = min_frequency_threshold(model.counts, max_frequent_words)
    is_frequent = (col("count") >= min_count) & (
        octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        model.counts.filter(is_frequent).toArrow().combine_chunks()
    )
    stats_udf = batches.chunked_udf(
        lambda texts: _compute_token_stats(texts, broadcast_vocab.value),
        _TOKEN_STATS_TYPE,
        _CHUNK_BYTES,
    )
    stats_col = unique_column_name(docs)
    # A plain projection lets this UDF share a Python worker with other scorers of the same text.
    doc_stats = docs.withColumn(stats_col, stats_udf(sanitize_text())).drop("text")
    row_id_col = unique_column_name(doc_stats)
    doc_stats = materialize(
        doc_stats.withColumn(row_id_col, monotonically_increasing_id()), "tallies"
    )

    rare_tokens = doc_stats.select(
        row_id_col, explode(col(stats_col)["rare"]).alias("word")
    )
    rare_stats_col = unique_column_name(doc_stats)
    log_count = log10(coalesce("count", lit(0)) + _SMOOTHING)
    agg_exprs = {"known": count("count"), "log_counts": F.sum(log_count)}
    rare_stats = (
        estimate_group_sizes(rare_tokens, "word")
        .join(rare_tokens, model.counts.filter(~is_frequent), "left")
        .groupBy(row_id_col)
        .agg(
            struct(*(expr.alias(name) for name, expr in agg_exprs.items())).alias(
                rare_stats_col
            )
        )
    )
    n_known, log_counts = (
        col(stats_col)[name] + zeroifnull(col(rare_stats_col)[name])
        for name in agg_exprs
    )
    n_tokens = col(stats_col)["words"] + 1
    log_end = math.log10(model.texts + _SMOOTHING)
    log_total = math.log10(model.tokens + _SMOOTHING * (model.types + 1))
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_known + int(model.texts > 0),
        "base_score": log_counts + log_end - n_tokens * log_total,
    }
    return (
        doc_stats.join(rare_stats, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, stats_col, rare_stats_col)
    )


def _count_partition(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within a partition to avoid emitting one row per token."""
    chunks = (
        batch[0][row_slice]
        for batch in arrived
        for row_slice in batches.iter_chunk_slices(batch[0])
    )
    for chunk_group in batched(chunks, _CHUNKS_PER_FLUSH):
        words = [
            batches.split_on_whitespace(pc.ascii_lower(texts))[0]
            for texts in chunk_group
        ]
        end_tokens = pa.repeat(_END_TOKEN, sum(map(len, chunk_group)))
        counts = pa.chunked_array([*words, end_tokens]).value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def min_frequency_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most ``max_words`` words."""
    magnitude = (length(F.bin("count")) - 1).alias("magnitude")
    histogram = sorted(counts.groupBy(magnitude).count().collect(), reverse=True)
    cumulative = accumulate(n_words for _, n_words in histogram)
    return next(
        (2 << power for (power, _), n in zip(histogram, cumulative) if n > max_words), 1
    )


def _compute_token_stats(texts: pa.Array, frequent_words: pa.Table) -> pa.Array:
    words, offsets = batches.split_on_whitespace(pc.ascii_lower(texts))
    indices = pc.index_in(words, frequent_words["word"])
    counts = frequent_words["count"].take(indices).fill_null(0).to_numpy()
    is_rare = counts == 0
    rare_offsets = batches.offsets_after_filter(is_rare, offsets)
    log_counts = np.log10(counts + _SMOOTHING) * ~is_rare
    return batches.to_struct_array(
        _TOKEN_STATS_TYPE,
        np.diff(offsets),
        np.diff(offsets - rare_offsets),
        np.bincount(batches.parent_indices(offsets), log_counts, len(texts)),
        batches.to_list_array(words.filter(is_rare), rare_offsets),
    )
