"""Jobs that compute sketch-based approximations and fit models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import estimates, models
from placetally.plans.continents import read_continents
from placetally.sources.tables import read_table


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population quartiles per continent and overall in a single pass."""
    figures = read_table(spark, data_dir, "place_figures")
    return estimates.estimate_population_quartiles(
        figures, read_continents(spark, data_dir)
    )


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct places scraped per month, per year and overall."""
    return estimates.estimate_distinct_places(
        read_table(spark, data_dir, "scraped_rows")
    )


def approx_frequent_unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent names that default to Other, to prioritize new lookup entries."""
    raw = read_table(spark, data_dir, "scraped_rows")
    return estimates.find_frequent_unmapped_names(raw, read_continents(spark, data_dir))


def natural_size_breaks(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Cluster populations into five size categories instead of using the fixed bin edges."""
    figures = read_table(spark, data_dir, "place_figures")
    return models.cluster_by_population(figures, iterations=iterations)


def forecast_population(
    spark: SparkSession, data_dir: str, target: date = date(2027, 1, 1)
) -> DataFrame:
    """Fit each place's growth trend and forecast its population at the target date."""
    return models.forecast_growth(read_table(spark, data_dir, "scraped_rows"), target)


def impute_missing_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing percentages from each dataset's population-to-percentage relationship."""
    return models.impute_percentages(read_table(spark, data_dir, "place_figures"))
