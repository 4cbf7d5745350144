"""Score documents by their likelihood under a context-mixing model of the corpus.

The predictors keep separate counts for each context, covering every byte of the training texts.
These counts grow with the corpus, so they are stored in a table and only a bounded number of the
most frequent entries is broadcast. If all entries fit in the broadcast, scoring needs no shuffle.
Otherwise each text is first joined to the rare entries it needs. Both paths give identical scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, xxhash64

from placetally.llm import context_mixing
from placetally.llm.batches import (
    to_struct_array,
    limit_arrow_batch_size,
    chunked_udf,
    iter_chunk_slices,
    utf8_bytes,
)
from placetally.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from placetally.llm.context_table import (
    ContextTable,
    Tally,
    distinct_pair_indices,
    log_odds,
    run_starts,
)
from placetally.llm.unigrams import min_frequency_threshold
from placetally.sources.files import materialize

# The broadcast uses at most 2**SLOT_BITS 64-byte slots, each with two entries and their shortcuts.
SLOT_BITS = 20
MAX_SLOT_BITS = 24
_SLOT_ENTRIES = 2

# Counts are aggregated by page (a range of keys). There is at least one page per this many bytes
# of text, so page size stays bounded as the corpus grows.
_PAGE_TEXT_BYTES = 1 << 20
_MIN_PAGE_BITS = 11
# Lookups of stored entries are also paged, with up to roughly this many entries per page.
_PAGE_ENTRIES = 1 << 14
_PAGE_SCHEMA = "page long, keys binary, values binary"

# Tasks flush buffered counts or lookups at these thresholds to bound memory usage.
_FLUSH_ENTRIES = 2 << 20
_FLUSH_LOOKUPS = 1 << 19
_BATCH_ENTRIES = 1 << 17

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RESULT_TYPE = pa.struct(
    {"log10_probability": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class ContextModel:
    """A broadcast ``ContextTable`` and the stored ``(key, odds, count)`` rows that did not fit."""

    frequent: Broadcast
    rare: DataFrame | None
    page_bits: int = _MIN_PAGE_BITS


def count_contexts(docs: DataFrame) -> DataFrame:
    """Return a ``(key, odds, count)`` row for each observed pair of context and next byte."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    page_bits = max((text_bytes // _PAGE_TEXT_BYTES).bit_length(), _MIN_PAGE_BITS)
    return (
        texts.mapInArrow(
            partial(_count_partition, page_bits, _FLUSH_ENTRIES), _PAGE_SCHEMA
        )
        .repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(_merge_counts, "key long, odds long, count long")
    )


def train_context_model(docs: DataFrame, slot_bits: int = SLOT_BITS) -> ContextModel:
    """Count and materialize the contexts of all texts. ``slot_bits`` does not affect scores.

    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    an empty DataFrame assigns eight bits to every byte.
    """
    if not 0 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must be between 0 and {MAX_SLOT_BITS}")
    entries = _materialize_and_clean_shuffles(count_contexts(docs), "contexts")
    min_count = min_frequency_threshold(entries, _SLOT_ENTRIES << slot_bits)
    is_frequent = col("count") >= min_count
    table = ContextTable(
        *(column.to_numpy() for column in entries.filter(is_frequent).toArrow().columns)
    )
    frequent = docs.sparkSession.sparkContext.broadcast(table)
    if min_count == 1:
        return ContextModel(frequent, None)
    page_bits = max((entries.count() // _PAGE_ENTRIES).bit_length(), _MIN_PAGE_BITS)
    return ContextModel(frequent, entries.filter(~is_frequent), page_bits)


def score_documents(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add each document's total ``log10_probability`` and its ``bits_per_byte``.

    The model input is the text's words, ASCII-lowercased and each followed by a space, plus an end
    marker. A null or empty text is just the end marker. Rows are scored independently, so identical
    texts get identical scores regardless of id. ``docs`` may be evaluated twice and must be
    deterministic.
    """
    scores_col = unique_column_name(docs)
    return with_struct_fields(
        with_scores(docs, model, scores_col), col(scores_col)
    ).drop(scores_col)


def with_scores(docs: DataFrame, model: ContextModel, name: str) -> DataFrame:
    """Add the two ``score_documents`` outputs as a struct column called ``name``."""
    frequent = model.frequent

    def score(texts: pa.Array, *rare_entries: pa.Array) -> pa.Array:
        table = frequent.value
        for entries in rare_entries:
            packed, _ = utf8_bytes(entries.flatten())
            table = table.extended(*packed.view(np.int64).reshape(-1, 2).T)
        bits, lengths = context_mixing.code_lengths(table, texts)
        return to_struct_array(_RESULT_TYPE, -bits * math.log10(2), bits / lengths)

    score_udf = chunked_udf(score, _RESULT_TYPE)
    if model.rare is None:
        return docs.withColumn(name, score_udf(sanitize_text()))
    # Hash collisions only share entries and don't affect scores. The id avoids skew from duplicates.
    doc_hash = xxhash64(sanitize_text(), *({"doc_id"} & set(docs.columns)))
    join_key = unique_column_name(docs, f"{name}_owner")
    entries_col = unique_column_name(docs, f"{name}_entries")
    return (
        docs.withColumn(join_key, doc_hash)
        .join(
            _fetch_rare_entries(docs, doc_hash, model).toDF(join_key, entries_col),
            join_key,
            "left",
        )
        .withColumn(name, score_udf(sanitize_text(), col(entries_col)))
        .drop(join_key, entries_col)
    )


def _materialize_and_clean_shuffles(entries: DataFrame, label: str) -> DataFrame:
    """Materialize ``entries`` and clean up the shuffle files, which are several times larger."""
    conf = entries.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(entries, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _fetch_rare_entries(
    docs: DataFrame, doc_hash: Column, model: ContextModel
) -> DataFrame:
    """Fetch the nearest stored entries for keys missing from the broadcast, per ``doc_hash``.

    Lookup requests and stored entries are co-partitioned by key range, then the responses are
    repartitioned by document hash range. Records are packed into binary columns for the shuffle,
    because per-row overhead would exceed their 16-byte payload.
    """
    texts = docs.select(doc_hash.alias("owner"), sanitize_text().alias("text"))
    request_pages = texts.mapInArrow(
        partial(_emit_request_pages, model.frequent, model.page_bits), _PAGE_SCHEMA
    )
    entries = model.rare.select("key", "odds")
    entry_pages = entries.mapInArrow(
        partial(_emit_entry_pages, model.page_bits), _PAGE_SCHEMA
    )
    entries_by_doc = (
        entry_pages.withColumn("is_asked", lit(0))
        .unionByName(request_pages.withColumn("is_asked", lit(1)))
        .repartition("page")
        .sortWithinPartitions("page", "is_asked")
        .mapInArrow(partial(_emit_response_pages, model.page_bits), _PAGE_SCHEMA)
        .repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(_group_entries_by_document, "owner long, entries binary")
    )
    return (
        _materialize_and_clean_shuffles(entries_by_doc, "fetched")
        .groupBy("owner")
        .agg(collect_set("entries"))
    )


def _emit_request_pages(
    frequent: Broadcast, page_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_requests(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, keys = context_mixing.find_missing_keys(frequent.value, chunk["text"])
        return keys, chunk["owner"].to_numpy()[rows]

    requests = (
        build_requests(batch[rows])
        for batch in batches
        for rows in iter_chunk_slices(batch["text"])
    )
    return _partition_into_pages(requests, page_bits)


def _emit_entry_pages(
    page_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = ((batch["key"].to_numpy(), batch["odds"].to_numpy()) for batch in batches)
    return _partition_into_pages(entries, page_bits)


def _emit_response_pages(
    page_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _partition_into_pages(_look_up_entries(batches), page_bits)


def _group_entries_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of deduplicated entries per document, or several if a flush splits its page."""
    for doc_hashes, entries in _coalesce_chunks(map(_unpack_pages, batches)):
        keys, odds = entries.reshape(-1, 2).T
        for (indices,) in _parts(distinct_pair_indices(doc_hashes, keys)):
            starts = run_starts(doc_hashes[indices])
            packed = _pack_runs(np.column_stack([keys[indices], odds[indices]]), starts)
            yield pa.record_batch(
                {"owner": doc_hashes[indices[starts]], "entries": packed}
            )


def _look_up_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document hashes and their entries. Within a page, entries must precede requests."""
    empty_table = ContextTable(*np.empty((3, 0), np.int64))
    table, current_page = empty_table, None
    for batch in batches:
        sort_keys = 2 * batch["page"].to_numpy() + batch["is_asked"].to_numpy()
        for start, end in pairwise([*run_starts(sort_keys).tolist(), len(sort_keys)]):
            (page, is_request), (keys, values) = divmod(
                sort_keys[start], 2
            ), _unpack_pages(batch[start:end])
            if page != current_page:
                table, current_page = empty_table, page
            if is_request:
                matched, *entries = table.nearest_entries(keys)
                yield values[matched], np.column_stack(entries)
            else:
                table = table.extended(keys, values)


def _partition_into_pages(
    pairs: Iterable[tuple[np.ndarray, ...]], page_bits: int
) -> Iterator[pa.RecordBatch]:
    for keys, values in _coalesce_chunks(pairs):
        order = np.argsort(keys)
        yield from _to_page_batches(
            keys.take(order), values.take(order, axis=0), page_bits
        )


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks of equal-length columns, flushing on reaching ``_FLUSH_LOOKUPS`` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= _FLUSH_LOOKUPS:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield list(map(np.concatenate, zip(*buffer)))


def _count_partition(
    page_bits: int, flush_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams, long_words = Tally(), Tally()

    def flush() -> Iterator[pa.RecordBatch]:
        yield from _to_page_batches(*long_words.pop(), page_bits)
        for key_counts in context_mixing.count_keys_from_ngrams(*ngrams.pop()):
            yield from _to_page_batches(*key_counts, page_bits)

    for texts in (
        batch[0][rows] for batch in batches for rows in iter_chunk_slices(batch[0])
    ):
        for counter, key_counts in zip(
            (ngrams, long_words), context_mixing.count_longest_ngrams(texts)
        ):
            counter.add(*key_counts)
        if max(len(ngrams), len(long_words)) >= flush_entries:
            yield from flush()
    yield from flush()


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts, sorted by page, into entries. A page may span multiple batches."""
    counter, current_page = Tally(), None
    for batch in filter(len, batches):
        pages = batch["page"].to_numpy()
        last_page_start = int(np.searchsorted(pages, pages[-1]))
        if pages[-1] != current_page:
            counter.add(*_unpack_pages(batch[:last_page_start]))
            yield from _to_entry_batches(*counter.pop())
        counter.add(*_unpack_pages(batch[last_page_start:]))
        current_page = pages[-1]
    yield from _to_entry_batches(*counter.pop())


def _to_page_batches(
    keys: np.ndarray, values: np.ndarray, page_bits: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _parts(keys, values):
        pages = chunk[0] >> (64 - page_bits)
        starts = run_starts(pages)
        packed = (_pack_runs(column, starts) for column in chunk)
        yield pa.record_batch([pages[starts], *packed], ["page", "keys", "values"])


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one element of a binary array."""
    offsets = values[:1].nbytes * np.append(starts, len(values)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_pages(pages: pa.RecordBatch) -> list[np.ndarray]:
    return [utf8_bytes(pages[name])[0].view(np.int64) for name in ("keys", "values")]


def _to_entry_batches(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for chunk in _parts(keys, log_odds(keys, counts), counts):
        yield pa.record_batch(chunk, ["key", "odds", "count"])


def _parts(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _BATCH_ENTRIES):
        yield [column[start : start + _BATCH_ENTRIES] for column in columns]
