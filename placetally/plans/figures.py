"""Rankings, statistics and rollups over typed population figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from placetally.functions.bins import SIZE_CATEGORIES, Bins
from placetally.functions.numbers import (
    absolute_difference,
    exact_sum,
    in_millions,
    nan_to_null,
    safe_divide,
    to_wide_decimal,
)
from placetally.operators.hierarchy import ancestors
from placetally.operators.lookup import Lookup
from placetally.operators.metrics import (
    DescendingDenseRank,
    GroupSum,
    Lag,
    RowNumber,
    RunningSum,
)
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import estimate_group_sizes, as_single_group
from placetally.operators.statistics import describe
from placetally.plans.continents import with_continent
from placetally.plans.dashboard import DatasetKeys
from placetally.plans.records import with_size_columns
from placetally.plans.reports import MEASURES

# Maps each row label of the statistics table to its source column in ``describe``.
STATISTICS = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "minimum",
    "25%": "q25",
    "50%": "median",
    "75%": "q75",
    "max": "maximum",
}


def filter_positive_population(figures: DataFrame) -> DataFrame:
    """Return the figures with a positive population."""
    return figures.filter(col("population_numeric") > 0)


def assign_size_categories(
    figures: DataFrame, bins: Bins = SIZE_CATEGORIES
) -> DataFrame:
    """Return each figure's size category, category order and population in millions."""
    category_order = bins.order("population_numeric").alias("category_order")
    binned = with_size_columns(figures, bins)
    return binned.select(
        "figure_id", "population_category", category_order, "population_millions"
    )


def sort_by_population(figures: DataFrame) -> DataFrame:
    """Number all figures by descending population, preserving that order across partitions."""
    df = figures.select("figure_id", "country_clean", "population_numeric")
    sort_keys = DatasetKeys().largest_first()
    ranked = with_window_metrics(
        df, as_single_group(df), sort_keys, keep_order=True, position=RowNumber()
    )
    return ranked.select("figure_id", "position", "country_clean", "population_numeric")


def compute_running_percentage(figures: DataFrame) -> DataFrame:
    """Compute the running sum of the reported percentage over all figures in source order."""
    running_sum = RunningSum(nan_to_null("percentage_numeric"))
    with_totals = with_window_metrics(
        figures,
        as_single_group(figures),
        ["figure_id"],
        cumulative_percentage=running_sum,
    )
    return with_totals.select("figure_id", "cumulative_percentage")


def compute_dense_ranks(figures: DataFrame) -> DataFrame:
    """Compute each figure's global dense rank by descending population."""
    rank = DescendingDenseRank("population_numeric")
    ranked = with_window_metrics(
        figures,
        as_single_group(figures),
        DatasetKeys().largest_first(),
        relative_rank=rank,
    )
    return ranked.select(
        "figure_id", "population_numeric", col("relative_rank").cast("double")
    )


def compute_previous_row_gaps(figures: DataFrame) -> DataFrame:
    """Compute the absolute population difference from the previous row in source order."""
    previous = Lag("population_numeric")
    with_previous = with_window_metrics(
        figures, as_single_group(figures), ["figure_id"], previous=previous
    )
    difference = absolute_difference("population_numeric", "previous")
    return with_previous.select(
        "figure_id",
        difference.alias("population_diff"),
        in_millions(difference).alias("population_diff_millions"),
    )


def build_statistics_table(figures: DataFrame) -> DataFrame:
    """Summarize all positive figures, with eight statistics as rows and three measures as columns."""
    summary = describe(
        with_size_columns(filter_positive_population(figures)),
        as_single_group(figures),
        MEASURES,
    )

    def build_row(statistic: str, column: str) -> Column:
        values = (F.max(when(col("measure") == name, col(column))) for name in MEASURES)
        if statistic == "count":
            values = (coalesce(value, lit(0)) for value in values)
        fields = (
            value.cast("double").alias(name) for value, name in zip(values, MEASURES)
        )
        return struct(lit(statistic).alias("statistic"), *fields)

    rows = array(
        *(build_row(statistic, column) for statistic, column in STATISTICS.items())
    )
    return summary.agg(rows.alias("rows")).select(inline("rows"))


def compute_continent_totals(figures: DataFrame, continents: Lookup) -> DataFrame:
    """Compute count, total, mean, dataset share and largest place per dataset and continent."""
    lowest_id_tiebreaker = bitwise_not("figure_id").alias("lower_id_wins")
    largest = F.max(
        struct("population_numeric", lowest_id_tiebreaker, "figure_id", "country_clean")
    )
    totals = (
        with_continent(filter_positive_population(figures), continents)
        .groupBy("dataset_id", "continent")
        .agg(
            count("*").alias("places"),
            exact_sum("population_numeric").alias("total_population"),
            largest.alias("largest"),
        )
    )
    dataset_total = F.sum("total_population").over(Window.partitionBy("dataset_id"))
    return totals.select(
        "dataset_id",
        "continent",
        "places",
        "total_population",
        safe_divide("total_population", "places").alias("mean_population"),
        (100 * safe_divide("total_population", dataset_total)).alias("share_percent"),
        col("largest.figure_id").alias("largest_figure_id"),
        col("largest.country_clean").alias("largest_name"),
    )


def compute_concentration(
    figures: DataFrame, percents: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Count the fewest places needed to reach each given percentage of a dataset's population."""
    population = to_wide_decimal("population_numeric")
    with_totals = with_window_metrics(
        filter_positive_population(figures),
        estimate_group_sizes(figures, "dataset_id"),
        DatasetKeys().largest_first(),
        reached=RunningSum(population),
        total=GroupSum(population),
    )
    below_threshold = {p: col("reached") * 100 < col("total") * p for p in percents}
    return with_totals.groupBy("dataset_id").agg(
        count("*").alias("places"),
        F.max("total").alias("total_population"),
        *(
            (count_if(is_below) + 1).alias(f"places_for_{p}")
            for p, is_below in below_threshold.items()
        ),
    )


def compute_hierarchy_totals(figures: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute each place's own population and its total including all descendants, per dataset."""
    places = filter_positive_population(figures).filter(
        col("country_clean").isNotNull()
    )
    places = places.withColumnRenamed("country_clean", "place")
    place_totals = places.groupBy("dataset_id", "place").agg(
        count("*").alias("records"), exact_sum("population_numeric").alias("population")
    )
    is_self = col("place") == col("ancestor")
    return (
        estimate_group_sizes(places, "place")
        .join(place_totals, ancestors(places.select("place").distinct(), parents))
        .groupBy("dataset_id", "ancestor")
        .agg(
            F.sum("records").alias("records"),
            exact_sum(when(is_self, col("population"))).alias("own_population"),
            exact_sum("population").alias("total_population"),
        )
        .withColumnRenamed("ancestor", "place")
    )
