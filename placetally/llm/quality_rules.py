"""Rule-based quality checks for documents and their source hosts.

Each host's failure rate is shrunk toward a beta prior fitted across all hosts (empirical Bayes).
This keeps a few bad documents from failing a small host, while large hosts stay close to their
observed rate. Texts are read once; only their metrics are materialized, aggregated by host and
joined. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    char_length,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_samp,
    when,
)

from placetally.llm.columns import (
    WORD_PATTERN,
    let,
    extract_matches,
    sanitize_text,
    with_struct_fields,
)
from placetally.operators.lookup import Lookup
from placetally.sources.files import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """The first two thresholds reject a document; the first four feed its host's failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def with_quality_metrics(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add text quality metrics and flags for failing a base rule or any rule.

    Words are split on ASCII whitespace and are case-sensitive. Adds ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_lines`` (lines containing a word), ``n_dup_lines``
    (duplicates of an earlier line), ``n_repeat_words`` (words covered by repeated 5-grams),
    ``base_failed`` and ``any_failed``. Null or empty text gets 0 for every metric and fails the
    minimum word count. Rows are processed independently.
    """
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    suspicious = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    ) | (100 * col("n_dup_lines") > rules.max_duplicate_line_percent * col("n_lines"))
    return with_struct_fields(docs, let(sanitize_text(), _text_metrics)).withColumns(
        {"base_failed": base_failed, "any_failed": base_failed | suspicious}
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return document and failure counts, smoothed failure rate and a failure flag per ``host``.

    A host fails only if both its observed and smoothed rates are strictly above the threshold.
    """
    host_counts = materialize(
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"), count_if("any_failed").alias("host_failures")
        ),
        "hosts",
    )
    n_docs = col("host_docs")
    n_failures = col("host_failures")
    prior_mean, prior_strength = _beta_prior(
        *host_counts.agg(
            avg(n_failures / n_docs), var_samp(n_failures / n_docs), avg(1 / n_docs)
        ).first()
    )
    smoothed_rate = (n_failures + prior_mean * prior_strength) / (
        n_docs + prior_strength
    )
    failed = least(smoothed_rate, n_failures / n_docs) > rules.max_host_failure_rate
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_failed": failed}
    )


def judge_documents(
    docs: DataFrame,
    host_column: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, quality metrics, host results and a ``kept`` flag for each input row.

    A document is kept unless it fails a base rule or its host fails. ``host_column`` holds a
    hostname or URL; case and a leading ``www.`` are ignored. Only the base rules apply to documents
    without a host. Rows are not deduplicated, ids may be null, and other columns are ignored.
    """
    docs_with_host = docs.select(
        "doc_id", "text", _normalize_host(col(host_column).cast("string")).alias("host")
    )
    doc_metrics = materialize(
        with_quality_metrics(docs_with_host, rules).drop("text"), "measures"
    )
    host_results = evaluate_hosts(doc_metrics, rules)
    return (
        Lookup(host_results, ["host"])
        .join(doc_metrics)
        .select(*doc_metrics.columns, *host_results.columns[1:])
        .fillna({"host_failed": False})
        .withColumn("kept", ~col("base_failed") & ~col("host_failed"))
    )


def _beta_prior(
    mean: float | None, variance: float | None, mean_inverse_size: float | None
) -> tuple[float, float]:
    """Estimate the prior mean and strength by the method of moments, weighting hosts equally.

    Strength depends on the between-host variance in excess of sampling noise. If there is none, or
    there are too few hosts to estimate it, the maximum strength is used.
    """
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        max_strength
        if overdispersion <= 0
        else min(max(1 / overdispersion - 1, min_strength), max_strength)
    )


def _normalize_host(source: Column) -> Column:
    host = when(source.contains("://"), try_parse_url(source, lit("HOST"))).otherwise(
        source
    )
    return nullif(regexp_replace(lower(trim(host)), r"^www\.", ""), lit(""))


def _text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": char_length(concat_ws("", words)),
            "n_symbols": size(extract_matches(text, _SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    width = _REPEAT_WINDOW_WORDS

    def count_covered_words(sorted_ngrams: Column) -> Column:
        # Duplicate n-grams are adjacent after sorting.
        repeated = F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["window"] == get(sorted_ngrams, i - 1)["window"])
            | (entry["window"] == get(sorted_ngrams, i + 1)["window"]),
        )
        positions = transform(
            repeated, lambda e: sequence(e["start"], e["start"] + width - 1)
        )
        return size(array_distinct(flatten(positions)))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    ngrams = transform(
        sequence(lit(0), size(words) - width),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(width))
        ),
    )
    return when(size(words) > width, let(ngrams, count_from_ngrams)).otherwise(0)
