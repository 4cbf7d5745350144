"""Dashboard outputs: KPI cards over a whole dataset, and six feeds over its largest places.

The input table holds multiple datasets, and every function processes all of them at once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from placetally.functions.display import format_fixed
from placetally.functions.numbers import (
    exact_sum,
    in_billions,
    in_millions,
    nan_to_null,
    safe_divide,
    to_wide_decimal,
)
from placetally.operators.checks import require_columns
from placetally.operators.lookup import Lookup
from placetally.operators.metrics import RowNumber
from placetally.operators.ordered import descending_sort_keys, with_window_metrics
from placetally.operators.skew import estimate_group_sizes
from placetally.operators.topk import top_k_per_group
from placetally.plans.continents import with_continent
from placetally.plans.records import with_size_columns
from placetally.schemas import DASHBOARD_COLUMNS
from placetally.sources.files import store, store_all
from placetally.sources.folders import join_path

ALL = "all"
DEFAULT_TOP_N = 20
KPI_TOP_N = 10
DETAIL_ROWS = 15

# Maps the detail table's columns to their display headings.
DETAIL_HEADINGS = {
    "country_clean": "País",
    "population_millions": "Población (M)",
    "percentage_numeric": "% Mundial",
}


@dataclass(frozen=True)
class DatasetKeys:
    """Names of the columns that identify a dataset and define its source row order."""

    dataset: str = "dataset_id"
    row: str = "figure_id"

    def largest_first(self) -> list[Column]:
        """Return the sort keys: population descending, nulls last, ties broken by source order."""
        return [*descending_sort_keys("population_numeric"), col(self.row)]


def validate_figures(figures: DataFrame) -> DataFrame:
    """Check that the required columns exist and replace NaN percentages with null."""
    require_columns(figures, DASHBOARD_COLUMNS)
    return figures.withColumn("percentage_numeric", nan_to_null("percentage_numeric"))


def prepare_figures(
    figures: DataFrame, continents: Lookup, keys: DatasetKeys = DatasetKeys()
) -> DataFrame:
    """Add each figure's continent and its ``position`` within its dataset, largest first."""
    figures = validate_figures(figures)
    dataset_sizes = estimate_group_sizes(figures, keys.dataset)
    ranked = with_window_metrics(
        figures, dataset_sizes, keys.largest_first(), position=RowNumber()
    )
    return with_continent(ranked, continents)


def get_largest_places(
    figures: DataFrame, top_n: int = DEFAULT_TOP_N, keys: DatasetKeys = DatasetKeys()
) -> DataFrame:
    """Return the ``top_n`` most populous places in each dataset.

    Adds position, size category and population in millions. An existing category column is kept.
    """
    top_places = top_k_per_group(
        validate_figures(figures), [keys.dataset], keys.largest_first(), top_n
    )
    if "population_category" in figures.columns:
        return top_places.withColumn(
            "population_millions", in_millions("population_numeric")
        )
    return with_size_columns(top_places)


def get_displayed_places(
    figures: DataFrame,
    continents: Lookup,
    top_n: int = DEFAULT_TOP_N,
    continent: str = ALL,
    keys: DatasetKeys = DatasetKeys(),
) -> DataFrame:
    """Apply the dashboard's continent and top-N filters. Every feed derives from these rows."""
    figures = with_continent(validate_figures(figures), continents)
    if continent != ALL:
        figures = figures.filter(col("continent") == continent)
    return get_largest_places(figures, top_n, keys)


def with_cumulative_population(
    shown: DataFrame, keys: DatasetKeys = DatasetKeys()
) -> DataFrame:
    """Add ``cumulative_pop``, the running population total of the displayed places, in billions."""
    # Reuse the top-N ordering to avoid a second sort.
    size_window = Window.partitionBy(keys.dataset).orderBy(*keys.largest_first())
    running_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = F.sum(to_wide_decimal("population_numeric")).over(running_window)
    has_population = col("population_numeric").isNotNull()
    return shown.withColumn(
        "cumulative_pop", when(has_population, in_billions(running_total))
    )


def bar_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return each displayed place's name and population in millions for the bar and line charts."""
    return shown.select(
        keys.dataset, "position", keys.row, "country_clean", "population_millions"
    )


def cumulative_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return the running population total for the area chart."""
    columns = (keys.dataset, "position", keys.row, "country_clean", "cumulative_pop")
    return with_cumulative_population(shown, keys).select(*columns)


def share_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return each name's share of the displayed (not world) population for the donut chart."""
    by_label = _get_plottable_places(shown).groupBy(keys.dataset, "label")
    dataset_window = Window.partitionBy(keys.dataset)
    return by_label.agg(exact_sum("population_numeric").alias("population")).select(
        keys.dataset,
        "label",
        row_number()
        .over(dataset_window.orderBy(desc("population"), "label"))
        .alias("position"),
        "population",
        (
            100 * safe_divide("population", F.sum("population").over(dataset_window))
        ).alias("share_percent"),
    )


def compute_continent_shares(
    shown: DataFrame, keys: DatasetKeys = DatasetKeys()
) -> DataFrame:
    """Aggregate displayed places by continent: count, population and share of the displayed total."""
    by_continent = (
        _get_plottable_places(shown)
        .fillna({"continent": ""})
        .groupBy(keys.dataset, "continent")
    )
    displayed_total = F.sum("population").over(Window.partitionBy(keys.dataset))
    return by_continent.agg(
        count("*").alias("places"), exact_sum("population_numeric").alias("population")
    ).withColumn("share_percent", 100 * safe_divide("population", displayed_total))


def category_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Count displayed places per non-empty size category, ranked by descending count."""
    dataset_window = Window.partitionBy(keys.dataset)
    rank_window = dataset_window.orderBy(desc("places"), "population_category")
    return (
        shown.filter(col("population_category").isNotNull())
        .groupBy(keys.dataset, "population_category")
        .agg(count("*").alias("places"))
        .withColumn("position", row_number().over(rank_window))
    )


def treemap_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return one treemap node per continent, with a child node per place name.

    The colour value is the population-weighted mean of ``population_millions``.
    """
    population = col("population_numeric")
    continent_node = struct(
        col("continent").alias("node_id"),
        lit(1).alias("level"),
        lit("").alias("parent_id"),
        col("continent").alias("label"),
    )
    place_node = struct(
        concat("continent", lit("/"), "label").alias("node_id"),
        lit(2).alias("level"),
        col("continent").alias("parent_id"),
        "label",
    )
    return (
        _get_plottable_places(shown)
        .fillna({"continent": ""})
        .select(
            keys.dataset,
            population,
            "population_millions",
            inline(array(continent_node, place_node)),
        )
        .groupBy(keys.dataset, "node_id", "level", "parent_id", "label")
        .agg(
            exact_sum(population).alias("population"),
            safe_divide(
                F.sum(population * col("population_millions")), exact_sum(population)
            ).alias("colour_value"),
        )
    )


def detail_feed(shown: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return each dataset's first ``DETAIL_ROWS`` displayed places, with display headings."""
    details = shown.select(keys.dataset, "position", *DETAIL_HEADINGS)
    return details.filter(col("position") <= DETAIL_ROWS).withColumnsRenamed(
        DETAIL_HEADINGS
    )


def compute_dataset_totals(
    figures: DataFrame, keys: DatasetKeys = DatasetKeys()
) -> DataFrame:
    """Compute the row count, non-null population count and total population per dataset."""
    return figures.groupBy(keys.dataset).agg(
        count("*").alias("total_countries"),
        count("population_numeric").alias("counted"),
        exact_sum("population_numeric").alias("total_population"),
    )


def compute_kpis(figures: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Compute unfiltered KPIs per dataset: count, total, mean and reported share of the top ten."""
    share = coalesce(F.sum("percentage_numeric"), lit(0.0)).alias("top10_share")
    top_shares = (
        get_largest_places(figures, KPI_TOP_N, keys).groupBy(keys.dataset).agg(share)
    )
    return (
        compute_dataset_totals(figures, keys)
        .join(top_shares, keys.dataset)
        .select(
            keys.dataset,
            "total_countries",
            "total_population",
            safe_divide("total_population", "counted").alias("mean_population"),
            "top10_share",
        )
    )


def kpi_cards(figures: DataFrame, keys: DatasetKeys = DatasetKeys()) -> DataFrame:
    """Return the ``compute_kpis`` result with formatted text for each of the four cards."""
    return compute_kpis(figures, keys).withColumns(
        {
            "total_text": format_fixed(in_billions("total_population"), 2, "B"),
            "mean_text": format_fixed(col("mean_population") / 1e6, 1, "M"),
            "share_text": format_fixed("top10_share", 1, "%"),
            "countries_text": col("total_countries").cast("string"),
        }
    )


FEEDS = {
    "bars": bar_feed,
    "shares": share_feed,
    "cumulative": cumulative_feed,
    "category_counts": category_feed,
    "treemap": treemap_feed,
    "detail_table": detail_feed,
}


def refresh_dashboard(
    figures: DataFrame,
    continents: Lookup,
    output_dir: str,
    top_n: int = DEFAULT_TOP_N,
    continent: str = ALL,
    keys: DatasetKeys = DatasetKeys(),
) -> dict[str, DataFrame]:
    """Write ``shown``, ``kpi_cards`` and the six feeds to ``output_dir``, and return them by name."""
    shown = get_displayed_places(figures, continents, top_n, continent, keys)
    shown = store(shown, join_path(output_dir, "shown"))
    feeds = {name: build_feed(shown, keys) for name, build_feed in FEEDS.items()}
    return {
        "shown": shown,
        **store_all({"kpi_cards": kpi_cards(figures, keys), **feeds}, output_dir),
    }


def _get_plottable_places(shown: DataFrame) -> DataFrame:
    """Filter to places with a positive population and add a ``label`` for the donut and treemap."""
    label = coalesce("country_clean", lit(""))
    return shown.filter(col("population_numeric") > 0).withColumn("label", label)
