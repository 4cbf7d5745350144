"""Scrape monitoring: source URL validation, per-run counters and daily health metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from placetally.functions.numbers import nan_to_null, safe_divide
from placetally.functions.urls import AllowList, https_authority, https_host
from placetally.plans.records import count_records, record_counts


def validate_run_urls(
    runs: DataFrame, allow_list: AllowList = AllowList()
) -> DataFrame:
    """Check each run's URL against the allow list, giving the reason for any rejection."""
    authority = https_authority("url").alias("authority")
    return runs.select("run_id", authority, allow_list.verdict("url").alias("verdict"))


def find_host_rule_mismatches(
    runs: DataFrame, raw: DataFrame, allow_list: AllowList = AllowList()
) -> DataFrame:
    """Return hosts on which loose and strict matching disagree, with run and record counts."""
    loose_match = replace(allow_list, strict=False).accepts("url")
    strict_match = replace(allow_list, strict=True).accepts("url")
    mismatches = runs.filter(loose_match != strict_match).select(
        "run_id",
        https_host("url").alias("host"),
        when(loose_match, "wrongly_accepted")
        .otherwise("wrongly_refused")
        .alias("finding"),
    )
    return (
        mismatches.join(count_records(raw), "run_id", "left")
        .groupBy("host", "finding")
        .agg(
            count("*").alias("runs"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
        )
    )


def compute_run_counters(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return start time, duration and record counts for every run in ``runs`` or ``raw``."""
    counts = record_counts(raw)
    run_metadata = runs.select("run_id", "started_at", "extraction_seconds")
    return run_metadata.join(counts, "run_id", "full").fillna(0, counts.columns[1:])


def compute_daily_health(
    runs: DataFrame, raw: DataFrame, allow_list: AllowList = AllowList()
) -> DataFrame:
    """Aggregate refused and empty runs, record counts, invalid rate and duration by start date."""
    is_allowed = allow_list.accepts("url")
    total_records = col("total_records")
    return (
        runs.join(record_counts(raw), "run_id", "left")
        .groupBy(col("started_at").cast("date").alias("day"))
        .agg(
            count("*").alias("runs"),
            count_if(~is_allowed).alias("refused_runs"),
            count_if(is_allowed & total_records.isNull()).alias("empty_runs"),
            coalesce(F.sum(total_records), lit(0)).alias("total_records"),
            (100 * safe_divide(F.sum("invalid_records"), F.sum(total_records))).alias(
                "invalid_percent"
            ),
            avg(nan_to_null("extraction_seconds")).alias("mean_extraction_seconds"),
        )
    )
