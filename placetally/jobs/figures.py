"""Rankings, statistics and rollups over the typed figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placetally.functions.bins import SIZE_CATEGORIES, Bins
from placetally.plans import figures
from placetally.plans.continents import read_continents
from placetally.sources.files import store
from placetally.sources.folders import join_path, resolve_output_folder
from placetally.sources.tables import read_table


def classify_population_size(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = SIZE_CATEGORIES.edges,
    labels: Sequence[str] = SIZE_CATEGORIES.labels,
) -> DataFrame:
    """Bin each population into a size category and convert it to millions."""
    return figures.assign_size_categories(
        _read_place_figures(spark, data_dir), Bins(edges, labels)
    )


def global_population_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign row numbers by descending population and write globally sorted files."""
    path = join_path(resolve_output_folder(spark, output_dir), "by_population")
    return store(figures.sort_by_population(_read_place_figures(spark, data_dir)), path)


def global_running_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a global running total of the reported percentage in source order."""
    return figures.compute_running_percentage(_read_place_figures(spark, data_dir))


def global_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a global dense rank by population."""
    return figures.compute_dense_ranks(_read_place_figures(spark, data_dir))


def global_previous_row_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's population difference from the previous row across the whole table."""
    return figures.compute_previous_row_gaps(_read_place_figures(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global statistics, with exact quartiles, for population, percentage and millions."""
    return figures.build_statistics_table(_read_place_figures(spark, data_dir))


def continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each dataset by continent, with each continent's share and largest place."""
    return figures.compute_continent_totals(
        _read_place_figures(spark, data_dir), read_continents(spark, data_dir)
    )


def population_concentration(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Count the top places needed to cover 50%, 80% and 95% of each dataset's population."""
    return figures.compute_concentration(_read_place_figures(spark, data_dir), percents)


def place_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each dataset's populations to all ancestors in the place hierarchy."""
    parents = read_table(spark, data_dir, "place_parents")
    return figures.compute_hierarchy_totals(
        _read_place_figures(spark, data_dir), parents
    )


def _read_place_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_figures")
