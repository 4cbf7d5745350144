"""Simple models for growth forecasting, percentage imputation and population clustering."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    inline,
    lit,
    ln,
    log10,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from placetally.functions.dates import parse_printed_date
from placetally.functions.numbers import is_finite, nan_to_null, safe_divide
from placetally.operators.clustering import nearest_centroid, fit_centroids
from placetally.operators.skew import estimate_group_sizes
from placetally.plans.figures import filter_positive_population
from placetally.plans.records import with_cleaned_columns, has_name, is_valid
from placetally.sources.files import materialize

DAYS_PER_YEAR = 365.25

# Minimum number of distinct dates, and minimum span in days, required to fit a trend.
MIN_DATES = 3
MIN_SPAN_DAYS = 365

# Initial k-means centroids for the size classes, on a log10 scale.
INITIAL_CENTROIDS = (2.0, 3.5, 5.0, 6.5, 8.0)


def forecast_growth(raw: DataFrame, target_date: date) -> DataFrame:
    """Estimate each place's yearly growth factor and population at ``target_date``.

    The log-linear fit uses only plain numbers dated no later than their scrape: footnotes, words
    and projections would bias the trend. Figures repeated across runs are deduplicated.
    """
    is_plain_number = col("population").rlike(r"\A[0-9,]++\z")
    day = col("day")
    points = (
        with_cleaned_columns(raw)
        .filter(is_plain_number & is_valid() & has_name())
        .withColumn("day", parse_printed_date("date"))
        .groupBy("country_clean", "day", "population_numeric")
        .agg(bool_or(day <= col("scraped_at").cast("date")).alias("had_passed"))
        .filter("had_passed")
    )
    years = datediff(day, lit(target_date)) / DAYS_PER_YEAR
    log_population = ln("population_numeric")
    fits = points.groupBy("country_clean").agg(
        count("*").alias("points"),
        exp(regr_slope(log_population, years)).alias("yearly_factor"),
        exp(regr_intercept(log_population, years)).alias("forecast"),
        count_distinct(day).alias("dates"),
        datediff(F.max(day), F.min(day)).alias("span"),
    )
    has_enough_history = (col("dates") >= MIN_DATES) & (col("span") >= MIN_SPAN_DAYS)
    return fits.filter(has_enough_history).drop("dates", "span")


def impute_percentages(figures: DataFrame) -> DataFrame:
    """Impute missing percentages using a per-dataset least-squares fit through the origin."""
    valid = filter_positive_population(figures)
    population = col("population_numeric").cast("double")
    percentage = col("percentage_numeric")
    fits = (
        valid.filter(is_finite(percentage))
        .groupBy("dataset_id")
        .agg(
            count("*").alias("training_rows"),
            safe_divide(
                F.sum(population * percentage), F.sum(population * population)
            ).alias("slope"),
        )
    )
    missing = valid.filter(nan_to_null(percentage).isNull())
    missing = missing.select("figure_id", "dataset_id", "population_numeric")
    return (
        estimate_group_sizes(missing, "dataset_id")
        .join(missing, fits, "left")
        .select(
            "figure_id",
            "dataset_id",
            coalesce("training_rows", lit(0)).alias("training_rows"),
            (col("slope") * population).alias("imputed_percentage"),
        )
    )


def cluster_by_population(
    figures: DataFrame,
    initial_centroids: Sequence[float] = INITIAL_CENTROIDS,
    iterations: int = 20,
) -> DataFrame:
    """Run k-means on log10 population and return one row per size class."""
    points = materialize(
        filter_positive_population(figures)
        .groupBy("population_numeric")
        .agg(count("*").alias("weight")),
        "sizes",
    ).withColumn("x", log10("population_numeric"))
    # The final iteration runs in the returned plan, which also computes the cluster statistics.
    centroids = fit_centroids(points, initial_centroids, iterations - 1)
    x, weight = col("x"), col("weight")
    assignments = points.withColumn("size_class", nearest_centroid(x, centroids))

    def summarize_cluster(cluster_id: int, centroid: float) -> Column:
        def mask_to_cluster(column: Column) -> Column:
            return when(col("size_class") == cluster_id, column)

        return struct(
            lit(cluster_id).alias("size_class"),
            coalesce(
                F.sum(mask_to_cluster(weight * x)) / F.sum(mask_to_cluster(weight)),
                lit(centroid),
            ).alias("centre"),
            coalesce(F.sum(mask_to_cluster(weight)), lit(0)).alias("places"),
            F.min(mask_to_cluster(col("population_numeric"))).alias("min_population"),
            F.max(mask_to_cluster(col("population_numeric"))).alias("max_population"),
        )

    summaries = array(
        *(
            summarize_cluster(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, 1)
        )
    )
    return assignments.agg(summaries.alias("classes")).select(inline("classes"))
