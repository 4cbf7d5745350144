"""Scrape monitoring and data quality audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placetally.functions.urls import AllowList
from placetally.plans import audits, monitoring
from placetally.sources.tables import read_table


def check_source_urls(
    spark: SparkSession,
    data_dir: str,
    domains: Sequence[str] = AllowList.domains,
    strict: bool = False,
) -> DataFrame:
    """Check each run's URL for HTTPS and an allowed domain, and report any rejection reason."""
    return monitoring.validate_run_urls(
        _runs(spark, data_dir), AllowList(domains, strict)
    )


def lookalike_source_hosts(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = AllowList.domains
) -> DataFrame:
    """Find hosts for which substring matching and strict host matching disagree."""
    runs_df = _runs(spark, data_dir)
    raw_df = _read_scraped_rows(spark, data_dir)
    return monitoring.find_host_rule_mismatches(runs_df, raw_df, AllowList(domains))


def run_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's delivered, valid, invalid, unreadable and redelivered records."""
    return monitoring.compute_run_counters(
        _runs(spark, data_dir), _read_scraped_rows(spark, data_dir)
    )


def daily_scrape_health(
    spark: SparkSession, data_dir: str, domains: Sequence[str] = AllowList.domains
) -> DataFrame:
    """Report rejected and empty runs, record counts, invalid rate and extraction time per day."""
    runs_df = _runs(spark, data_dir)
    raw_df = _read_scraped_rows(spark, data_dir)
    return monitoring.compute_daily_health(runs_df, raw_df, AllowList(domains))


def rank_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per run that source order matches population order, as the closing report assumes."""
    return audits.audit_rank_order(_read_scraped_rows(spark, data_dir))


def percentage_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported percentage with the value implied by the rest of its dataset."""
    return audits.audit_percentage_consistency(
        read_table(spark, data_dir, "place_figures")
    )


def conflicting_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places with conflicting populations for a date, and the value reported by most runs."""
    return audits.find_population_conflicts(_read_scraped_rows(spark, data_dir))


def figure_age_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the figures at scrape time, by source type."""
    return audits.compute_figure_ages(_read_scraped_rows(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_runs")


def _read_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_rows")
