"""Detect and remove evaluation benchmark passages in training documents.

Each sliding window of a document's words is hashed and looked up in a broadcast set of benchmark
window hashes, which avoids shuffling the corpus. Only hash matches are shuffled and verified word
for word. Everything runs in built-in Spark functions.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; ASCII case is ignored.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from placetally.llm.columns import (
    ascii_lower,
    broadcast_if_small,
    document_key,
    let,
    extract_matches,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from placetally.operators.lookup import Lookup
from placetally.sources.files import materialize, scratch_tables

WINDOW_WORDS = 10

# Benchmarks with more windows than this are matched in multiple passes over the corpus.
MAX_BROADCAST_HASHES = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return materialized ``(key, spans, item_ids)`` rows for documents with a benchmark window.

    A window is ``window_words`` consecutive words of an item ``(item_id, text)``. A shorter item is
    a single window, and an item without words has none. ``spans`` are the merged ranges of matched
    words, as 1-based ``(first, last)`` positions. ``item_ids`` is a sorted list of strings; an item
    with a null id still matches but is not listed, and duplicate items count once. ``key`` is the
    ``document_key``.
    """
    with scratch_tables(docs.sparkSession, "decontamination") as checkpoint:
        windows = checkpoint(_benchmark_windows(benchmark, window_words))
        num_windows, lengths = windows.agg(count("*"), collect_set("length")).first()
        num_passes = max(1, math.ceil(num_windows / max_broadcast_hashes))
        buckets = (
            windows.filter(pmod("hash", lit(num_passes)) == n)
            for n in range(num_passes)
        )
        candidates = reduce(
            DataFrame.union,
            (
                checkpoint(_find_candidate_windows(docs, bucket, lengths))
                for bucket in buckets
            ),
        )
        verified = Lookup(windows.select("window", "item_ids"), ["window"]).join(
            candidates, "inner"
        )
        matches = verified.groupBy("key").agg(
            collect_set(struct("first", "last")).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        return materialize(
            matches.withColumn("spans", _merged(col("spans"))), "contamination"
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids``; see ``find_contamination``.

    Null and empty texts have no words. Clean documents, and all documents if the benchmark is
    empty, get empty lists. Rows with null or duplicate ids are each evaluated on their own text.
    """
    matches = find_contamination(docs, benchmark, **search_options)
    with_word_counts = docs.drop("spans", "item_ids").withColumn(
        "n_words", size(extract_matches(sanitize_text(), _WORD_PATTERN)).cast("long")
    )
    marked = _join_on_document_key(with_word_counts, matches, "left").withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["last"] - span["first"] + 1,
    )
    return marked.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return the rows without a benchmark window, unchanged. Texts without words are kept."""
    matches = find_contamination(docs, benchmark, **search_options)
    return _join_on_document_key(docs, matches.select("key"), "left_anti")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Apply ``mark_contamination``, then remove matched words and their trailing separators.

    The added columns describe the original text. Clean texts, including nulls, are unchanged.
    """
    text = sanitize_text()
    clean_words = F.filter(
        extract_matches(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
        lambda _, i: ~exists(
            "spans", lambda span: (i + 1).between(span["first"], span["last"])
        ),
    )
    clean_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    return mark_contamination(docs, benchmark, **search_options).withColumn(
        "text", when(col("n_hit") > 0, clean_text).otherwise(col("text"))
    )


def _with_words(rows: DataFrame, key_col: Column) -> DataFrame:
    words = extract_matches(ascii_lower(col("text")), _WORD_PATTERN)
    texts = rows.select(key_col.alias("key"), sanitize_text().alias("text"))
    return with_struct_fields(texts, struct("key", words.alias("words"))).drop("text")


def _windows(worded: DataFrame, length: Column) -> DataFrame:
    """Explode into one row per window, with its ``length``, ``first`` position and ``hash``."""
    num_words = size("words")
    words = F.slice("words", col("first"), col("length"))
    return (
        worded.withColumn("length", length)
        .filter(col("length").between(1, num_words))
        .withColumn("first", explode(sequence(lit(1), num_words - col("length") + 1)))
        .withColumn("hash", xxhash64(words))
    )


def _window_text() -> Column:
    return array_join(F.slice("words", col("first"), col("length")), " ").alias(
        "window"
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = _with_words(benchmark, col("item_id").cast("string"))
    return (
        _windows(items, least(size("words"), lit(window_words)))
        .groupBy(_window_text(), "length", "hash")
        .agg(sort_array(collect_set("key")).alias("item_ids"))
    )


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the windows of ``docs`` whose hash matches one of the benchmark's ``windows``."""
    window_length = explode(lit(sorted(lengths)).cast("array<int>"))
    last = col("first") + col("length") - 1
    return (
        _windows(_with_words(docs, document_key()), window_length)
        .join(broadcast(windows.select("hash")), "hash", "left_semi")
        .select("key", "first", last.alias("last"), _window_text())
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``."""

    def build_spans(positions: Column) -> Column:
        starts = array_except(positions, transform(positions, lambda pos: pos + 1))
        ends = array_except(positions, transform(positions, lambda pos: pos - 1))
        return zip_with(
            starts, ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
        )

    word_positions = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )
    return let(sort_array(array_distinct(word_positions)), build_spans)


def _join_on_document_key(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs)
    matches = broadcast_if_small(matches.withColumnRenamed("key", join_key))
    return (
        docs.withColumn(join_key, document_key())
        .join(matches, join_key, how)
        .drop(join_key)
    )
