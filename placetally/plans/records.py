"""Parsing, validation and deduplication of raw records.

Rows with the same ``run_id`` and ``rank`` are redelivered duplicates. Deduplication and counting
both combine them map-side, so a heavily duplicated row does not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    when,
)

from placetally.functions import ColumnOrName, as_column
from placetally.functions.bins import SIZE_CATEGORIES, Bins
from placetally.functions.numbers import in_millions, parse_digits, parse_real_number
from placetally.functions.text import before_remarks, digits_only, strip_percent_signs
from placetally.operators.distinct import count_distinct_ids
from placetally.operators.lookup import Lookup

RECORD_KEY = ("run_id", "rank")

# Any number with at most this many digits fits in a bigint.
_SAFE_DIGITS = 18


def head_count(population: ColumnOrName = "population") -> Column:
    """Parse the digits of a population string as a bigint; null on no digits or overflow."""
    return parse_digits(digits_only(population))


def is_valid(population: ColumnOrName = "population") -> Column:
    """Return whether a population string has a positive ``head_count``. Never null.

    Spark evaluates a filter separately from the projection after it, so the number would be parsed
    twice. Short strings cannot overflow, so checking for a non-zero digit is enough.
    """
    text = as_column(population)
    return when(octet_length(text) <= _SAFE_DIGITS, text.rlike("[1-9]")).otherwise(
        coalesce(head_count(text) > 0, lit(False))
    )


def with_cleaned_columns(raw: DataFrame) -> DataFrame:
    """Add cleaned and typed columns for name, population and percentage."""
    return raw.withColumns(
        {
            "population_clean": digits_only("population"),
            "percentage_clean": strip_percent_signs("percentage"),
            "country_clean": before_remarks("country"),
        }
    ).withColumns(
        {
            "population_numeric": parse_digits("population_clean"),
            "percentage_numeric": parse_real_number("percentage_clean"),
        }
    )


def has_name() -> Column:
    """Return whether a record's cleaned name is non-empty."""
    return col("country_clean") != ""


def rejection_reason() -> Column:
    """Return why a cleaned record is invalid (no_digits, too_large or not_positive), else null."""
    return (
        when(col("population_clean") == "", "no_digits")
        .when(col("population_numeric").isNull(), "too_large")
        .when(col("population_numeric") <= 0, "not_positive")
    )


def with_size_columns(df: DataFrame, bins: Bins = SIZE_CATEGORIES) -> DataFrame:
    """Add the size category and the population in millions."""
    return df.withColumns(
        {
            "population_category": bins.label("population_numeric"),
            "population_millions": in_millions("population_numeric"),
        }
    )


def deduplicate_records(raw: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct records with their key and the given raw or cleaned columns."""
    return with_cleaned_columns(raw).select(*RECORD_KEY, *columns).distinct()


def valid_records(raw: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct valid records with their key, population and the given columns."""
    return deduplicate_records(raw.filter(is_valid()), "population_numeric", *columns)


def get_run_entries(raw: DataFrame, *run_columns: str) -> DataFrame:
    """Return the rank and population of the first valid record for each run and name."""
    first_rank = F.min("rank").alias("rank")
    population = min_by("population_numeric", "rank").alias("population_numeric")
    named_records = with_cleaned_columns(raw).filter(is_valid() & has_name())
    return named_records.groupBy("run_id", "country_clean", *run_columns).agg(
        first_rank, population
    )


def with_run_metadata(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join ``runs`` to add ``url`` and ``started_at``; drop the large ``source`` column."""
    run_lookup = Lookup(runs.select("run_id", "url", "started_at"), ["run_id"])
    return run_lookup.join(raw.drop("source"), "inner")


def count_records(raw: DataFrame, **conditions: Column) -> DataFrame:
    """Count each run's delivered ``rows``, distinct ``records``, and records per condition."""
    return count_distinct_ids(
        raw, ["run_id"], "rank", {"records": lit(True), **conditions}
    )


def record_counts(raw: DataFrame) -> DataFrame:
    """Count distinct, valid, invalid and unparseable records, and redelivered rows, per run."""
    counts = count_records(
        raw.withColumn("is_valid", is_valid()),
        valid_records=col("is_valid"),
        unreadable_records=when(~col("is_valid"), head_count().isNull()),
    )
    return _select_counters(counts)


def deduplicate_with_counts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return distinct records with key, population, given columns and delivery count (``rows``)."""
    grouped = with_cleaned_columns(raw).groupBy(
        *RECORD_KEY, "population_numeric", *columns
    )
    return grouped.agg(count("*").alias("rows"))


def aggregate_delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Derive the ``record_counts`` result from ``deduplicate_with_counts`` output."""
    population = col("population_numeric")
    counts = deliveries.groupBy("run_id").agg(
        F.sum("rows").alias("rows"),
        count("*").alias("records"),
        count_if(population > 0).alias("valid_records"),
        count_if(population.isNull()).alias("unreadable_records"),
    )
    return _select_counters(counts)


def _select_counters(counts: DataFrame) -> DataFrame:
    record_count = col("records")
    return counts.select(
        "run_id",
        record_count.alias("total_records"),
        "valid_records",
        (record_count - col("valid_records")).alias("invalid_records"),
        "unreadable_records",
        (col("rows") - record_count).alias("redelivered_rows"),
    )
