"""Run-over-run and month-over-month changes for each list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from placetally.functions.numbers import exact_sum
from placetally.operators.lookup import Lookup
from placetally.operators.metrics import Lead, Lag
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import estimate_group_sizes
from placetally.plans.continents import with_continent
from placetally.plans.records import (
    RECORD_KEY,
    with_cleaned_columns,
    has_name,
    is_valid,
    get_run_entries,
)
from placetally.sources.files import materialize


def diff_consecutive_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the places added, removed or revised between consecutive runs of each URL.

    Each entry is exploded into two comparisons, once as the new side and once as the old side, so
    a single aggregation pairs them without a self-join.
    """
    non_empty_runs = (
        with_cleaned_columns(raw)
        .filter(is_valid() & has_name())
        .select("run_id")
        .distinct()
    )
    run_sequence = runs.join(non_empty_runs, "run_id").select(
        "run_id", "url", "started_at"
    )
    run_sequence = materialize(run_sequence, "run-order")
    adjacent_runs = with_window_metrics(
        run_sequence,
        estimate_group_sizes(run_sequence, "url"),
        ["started_at", "run_id"],
        before=Lag("run_id"),
        after=Lead("run_id"),
    ).select("run_id", "before", "after")

    def build_diff_side(
        run_col: str, previous_run_col: str, is_new_side: bool
    ) -> Column:
        return struct(
            col(run_col).alias("run_id"),
            col(previous_run_col).alias("previous_run_id"),
            lit(is_new_side).alias("is_new"),
        )

    diff_sides = inline(
        array(
            build_diff_side("run_id", "before", True),
            build_diff_side("after", "run_id", False),
        )
    )
    is_new = col("is_new")
    population = col("population_numeric")
    rank = col("rank")
    paired_entries = (
        estimate_group_sizes(raw, "run_id")
        .join(get_run_entries(raw), adjacent_runs)
        .select("country_clean", population, rank, diff_sides)
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", "country_clean", "previous_run_id")
        .agg(
            F.max(when(~is_new, population)).alias("old_population"),
            F.max(when(is_new, population)).alias("new_population"),
            F.max(when(~is_new, rank)).alias("old_rank"),
            F.max(when(is_new, rank)).alias("new_rank"),
        )
    )
    change_type = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "removed")
        .when(col("old_population") != col("new_population"), "revised")
    )
    return paired_entries.filter(change_type.isNotNull()).select(
        "run_id",
        "country_clean",
        "previous_run_id",
        change_type.alias("change"),
        "old_population",
        "new_population",
        "old_rank",
        "new_rank",
    )


def compute_monthly_totals(
    runs: DataFrame, raw: DataFrame, continents: Lookup
) -> DataFrame:
    """Return continent totals from each URL's latest run per month, with the previous total."""
    totals = (
        with_continent(with_cleaned_columns(raw).filter(is_valid()), continents)
        .select(*RECORD_KEY, "continent", "population_numeric")
        .distinct()
        .groupBy("run_id", "continent")
        .agg(
            count("*").alias("places"),
            exact_sum("population_numeric").alias("total_population"),
        )
    )
    # Each task keeps only its latest run before the shuffle, so a hot URL does not cause skew.
    url_month_window = Window.partitionBy("url", "month")
    recency_window = url_month_window.orderBy(desc("started_at"), desc("run_id"))
    # At this point a URL has one row per month and continent, however often it was scraped.
    trend_window = Window.partitionBy("url", "continent").orderBy("month")
    return (
        totals.join(runs, "run_id")
        .withColumn("month", trunc(col("started_at").cast("date"), "month"))
        .withColumn("recency", F.rank().over(recency_window))
        .filter(col("recency") == 1)
        .select("url", "month", "continent", "run_id", "places", "total_population")
        .withColumn("previous_total", lag("total_population").over(trend_window))
    )
