"""Profiles of how the cleaning rules parse raw text, and the records they reject or misparse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from placetally.functions.numbers import parse_digits, parse_real_number
from placetally.functions.text import (
    before_remarks,
    digits_only,
    strip_footnotes,
    strip_percent_signs,
)
from placetally.plans.records import (
    RECORD_KEY,
    with_cleaned_columns,
    head_count,
    is_valid,
    rejection_reason,
)
from placetally.schemas import RAW_FIELDS


def profile_population_strings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw population string with its parsed value and record count."""
    value_counts = _count_records_by_value(
        raw_df.fillna({"population": ""}), "population"
    )
    return value_counts.select(
        "population",
        digits_only("population").alias("population_clean"),
        parse_digits(digits_only("population")).alias("population_numeric"),
        "records",
    )


def profile_percentage_strings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw percentage string with its parsed value and record count."""
    value_counts = _count_records_by_value(
        raw_df.filter(col("percentage").isNotNull()), "percentage"
    )
    return value_counts.select(
        "percentage",
        strip_percent_signs("percentage").alias("percentage_clean"),
        parse_real_number(strip_percent_signs("percentage")).alias(
            "percentage_numeric"
        ),
        "records",
    )


def profile_name_spellings(raw_df: DataFrame) -> DataFrame:
    """Return record, run and spelling counts and the most common spelling per cleaned name."""
    named_df = raw_df.filter(col("country").isNotNull())
    clean_name = before_remarks("country").alias("country_clean")
    negated_count = (-col("records")).alias("fewer")
    spelling_stats = (
        _count_records_by_value(named_df, "country")
        .groupBy(clean_name)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("spellings"),
            F.min(struct(negated_count, "country"))["country"].alias("usual_spelling"),
        )
    )
    run_counts = named_df.groupBy(clean_name).agg(
        count_distinct("run_id").alias("runs")
    )
    return spelling_stats.join(run_counts, "country_clean").select(
        "country_clean", "records", "spellings", "runs", "usual_spelling"
    )


def get_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return valid rows with their raw and typed columns, keeping duplicates."""
    typed_cols = ("country_clean", "population_numeric", "percentage_numeric")
    return (
        with_cleaned_columns(raw_df)
        .filter(is_valid())
        .select(*RECORD_KEY, *RAW_FIELDS, "scraped_at", *typed_cols)
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return invalid rows with their raw columns and rejection ``reason``, keeping duplicates."""
    reason = rejection_reason().alias("reason")
    return (
        with_cleaned_columns(raw_df)
        .filter(~is_valid())
        .select(*RECORD_KEY, *RAW_FIELDS, "scraped_at", reason)
    )


def find_footnoted_populations(raw_df: DataFrame) -> DataFrame:
    """Find records whose population includes footnote digits, parsed with and without them."""
    stripped = strip_footnotes("population")
    has_footnote_digits = col("population").contains("[") & (
        digits_only(stripped) != digits_only("population")
    )
    return (
        raw_df.filter(has_footnote_digits)
        .select(*RECORD_KEY, "population")
        .distinct()
        .withColumns(
            {"digits_only": head_count(), "without_footnotes": head_count(stripped)}
        )
    )


def _count_records_by_value(raw_df: DataFrame, column: str) -> DataFrame:
    records = raw_df.select(*RECORD_KEY, column).distinct()
    return records.groupBy(column).agg(count("*").alias("records"))
