"""Data quality audits of the assumptions that reports make about the figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    min_by,
    size,
    struct,
    when,
)

from placetally.functions.dates import parse_printed_date
from placetally.functions.numbers import is_finite, safe_divide
from placetally.functions.text import before_remarks
from placetally.operators.metrics import Lag, RowNumber
from placetally.operators.ordered import descending_sort_keys, with_window_metrics
from placetally.operators.skew import estimate_group_sizes
from placetally.operators.statistics import describe
from placetally.operators.topk import top_k_per_group
from placetally.plans.figures import filter_positive_population
from placetally.plans.records import (
    with_cleaned_columns,
    deduplicate_records,
    has_name,
    is_valid,
    valid_records,
)
from placetally.plans.reports import LEADING_PLACE_COUNT


def audit_rank_order(raw_df: DataFrame) -> DataFrame:
    """Compare source rank to population order per run, reporting violations and top-10 overlap."""
    valid_df = valid_records(raw_df)
    ranked = with_window_metrics(
        valid_df,
        estimate_group_sizes(raw_df, "run_id"),
        ["rank"],
        position=RowNumber(),
        previous=Lag("population_numeric"),
    )
    is_increase = col("population_numeric") > col("previous")
    rank_stats = ranked.groupBy("run_id").agg(
        count("*").alias("valid_records"),
        count_if(is_increase).alias("rises"),
        F.min(when(is_increase, col("rank"))).alias("first_rise_rank"),
        F.max(when(col("position") <= LEADING_PLACE_COUNT, col("rank"))).alias(
            "last_leading"
        ),
    )
    population_desc = [*descending_sort_keys("population_numeric"), "rank"]
    top_k = top_k_per_group(valid_df, ["run_id"], population_desc, LEADING_PLACE_COUNT)
    top_k_stats = top_k.groupBy("run_id").agg(
        min_by("rank", "position").alias("largest_rank"),
        collect_list("rank").alias("top"),
    )
    overlap = size(F.filter("top", lambda rank: rank <= col("last_leading")))
    return rank_stats.join(top_k_stats, "run_id").select(
        "run_id",
        "valid_records",
        "rises",
        "first_rise_rank",
        "largest_rank",
        overlap.alias("top10_overlap"),
    )


def audit_percentage_consistency(figures: DataFrame) -> DataFrame:
    """Compare each reported percentage to the one implied by its dataset's median world total."""
    reported_pct = col("percentage_numeric")
    scaled_population = col("population_numeric") * 100.0
    valid_df = filter_positive_population(figures).filter(
        (reported_pct > 0) & is_finite(reported_pct)
    )
    valid_df = valid_df.select(
        "figure_id", "dataset_id", "population_numeric", "percentage_numeric"
    )
    valid_df = valid_df.withColumn(
        "implied", safe_divide(scaled_population, reported_pct)
    )
    dataset_groups = estimate_group_sizes(figures, "dataset_id")
    medians = describe(valid_df, dataset_groups, ["implied"])
    medians = medians.select("dataset_id", col("median").alias("world_total"))
    return dataset_groups.join(valid_df, medians).select(
        "figure_id",
        "dataset_id",
        "world_total",
        safe_divide(scaled_population, "world_total").alias("expected_percentage"),
        # Equivalent to reported / expected, but exactly 1 for the median row.
        safe_divide("world_total", "implied").alias("ratio"),
    )


def find_population_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find places and dates with conflicting populations, and the value most runs report."""
    group_keys = ["country_clean", "date"]
    population = col("population_numeric")
    votes = col("votes")
    # A run may report several values, so also count all runs in a subtotal row (null population).
    vote_counts = (
        with_cleaned_columns(raw_df)
        .filter(is_valid() & has_name() & (col("date") != ""))
        .groupingSets([[*group_keys, population], group_keys], *group_keys, population)
        .agg(count_distinct("run_id").alias("votes"))
    )
    most_votes_first = when(population.isNotNull(), struct(-votes, population))
    summary = vote_counts.groupBy(*group_keys).agg(
        count(population).alias("variants"),
        F.max(votes).alias("runs"),
        F.min(population).alias("lowest"),
        F.max(population).alias("highest"),
        min_by(population, most_votes_first).alias("consensus"),
        F.max(when(population.isNotNull(), votes)).alias("consensus_runs"),
    )
    return summary.filter(col("variants") > 1)


def compute_figure_ages(raw_df: DataFrame) -> DataFrame:
    """Summarize the age of figures in days at scrape time, per source kind."""
    source_kind = before_remarks(coalesce("source", lit(""))).alias("source_kind")
    age_days = datediff(col("scraped_at").cast("date"), parse_printed_date("date"))
    age = col("age")
    return (
        deduplicate_records(raw_df, source_kind, age_days.alias("age"))
        .groupBy("source_kind")
        .agg(
            count("*").alias("records"),
            count_if(age.isNull()).alias("undated_records"),
            count_if(age < 0).alias("future_records"),
            avg(when(age >= 0, age)).alias("mean_age_days"),
            F.max(when(age >= 0, age)).alias("max_age_days"),
        )
    )
