"""Compute dashboard views in bulk, either for all control settings or for the requested ones.

A view is a prefix of one ranking per dataset and continent filter, so the rankings are computed
once and reused for every setting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from placetally.functions.numbers import to_wide_decimal
from placetally.operators.lookup import Lookup
from placetally.operators.metrics import Lead, GroupSum, RunningSum
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import (
    estimate_group_sizes,
    get_min_slice_rows,
    assume_small_groups,
)
from placetally.operators.topk import top_k_per_group
from placetally.plans.continents import with_continent
from placetally.plans.dashboard import ALL, DEFAULT_TOP_N, DatasetKeys
from placetally.sources.files import read_files, store

# The options offered by the continent filter and the top-N slider.
CONTINENT_FILTERS = (ALL, "Asia", "Africa", "Europe", "Americas", "Oceania")
SLIDER_MAX = 50
SLIDER_VALUES = tuple(range(5, SLIDER_MAX + 1, 5))

VIEW_KEY = ("dataset_id", "continent_filter")


def compute_rankings(
    figures: DataFrame,
    continents: Lookup,
    max_rank: int,
    filters: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``max_rank`` largest places per dataset and filter, with their ``position``.

    If ``filters`` is omitted, every continent in the data is used as a filter, including Other.
    """
    row_filters = array_distinct(array(lit(ALL), "continent"))
    df = with_continent(figures, continents).withColumn(
        "continent_filter", explode(row_filters)
    )
    if filters is not None:
        df = df.filter(col("continent_filter").isin(*filters))
    return top_k_per_group(df, VIEW_KEY, DatasetKeys().largest_first(), max_rank)


def summarize_views(
    figures: DataFrame,
    continents: Lookup,
    max_rank: int,
    filters: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row count, total population, and first and last figure of every ranking prefix.

    ``is_whole`` marks the longest prefix of a ranking.
    """
    if max_rank <= get_min_slice_rows(figures.sparkSession):
        groups = assume_small_groups(*VIEW_KEY)
    else:
        groups = estimate_group_sizes(figures, "dataset_id").subdivided(
            "continent_filter"
        )
    prefixes = with_window_metrics(
        compute_rankings(figures, continents, max_rank, filters),
        groups,
        DatasetKeys().largest_first(),
        shown_population=RunningSum(
            to_wide_decimal(coalesce("population_numeric", lit(0)))
        ),
        first_figure_id=GroupSum(when(col("position") == 1, col("figure_id"))),
        next_position=Lead("position"),
    )
    return prefixes.select(
        *VIEW_KEY,
        col("position").alias("shown_rows"),
        "shown_population",
        "first_figure_id",
        col("figure_id").alias("last_figure_id"),
        col("next_position").isNull().alias("is_whole"),
    )


def store_all_views(figures: DataFrame, continents: Lookup, path: str) -> DataFrame:
    """Write a view summary for every filter and slider combination, including empty views.

    The files are sorted by dataset, so ``read_stored_views`` can skip most unrelated data.
    """
    summaries = summarize_views(figures, continents, SLIDER_MAX, CONTINENT_FILTERS)
    slider_values = lit(list(SLIDER_VALUES))
    filters = lit(list(CONTINENT_FILTERS))
    setting_key = concat_ws("/", "continent_filter", "top_n")
    summary = struct("shown_rows", "shown_population", "last_figure_id")
    # Collect each dataset's few views into one map for the sort. Empty views are added afterwards.
    by_dataset = (
        summaries.withColumn("top_n", explode(F.filter(slider_values, _matches_top_n)))
        .groupBy("dataset_id")
        .agg(
            map_from_entries(collect_list(struct(setting_key, summary))).alias("views")
        )
    )
    views = (
        by_dataset.orderBy("dataset_id")
        .withColumn("continent_filter", explode(filters))
        .withColumn("top_n", explode(slider_values))
        .withColumn("view", try_element_at("views", setting_key))
        .select(*VIEW_KEY, "top_n", "view.*")
        .select(*VIEW_KEY, "top_n", *_coalesce_view_totals(), "last_figure_id")
    )
    return store(views, path)


def read_stored_views(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """Read one dataset's rows from the table written by ``store_all_views``."""
    return read_files(spark, path, "parquet").filter(col("dataset_id") == dataset_id)


def resolve_request_settings(requests: DataFrame, *columns: str) -> DataFrame:
    """Fill missing settings with defaults and deduplicate the requests."""
    return requests.select(
        "request_id",
        "dataset_id",
        coalesce("continent", lit(ALL)).alias("continent_filter"),
        coalesce("top_n", lit(DEFAULT_TOP_N)).alias("top_n"),
        *columns,
    ).distinct()


def get_figures_beyond_slider_max(
    requests: DataFrame, figures: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the figures of datasets requested beyond ``SLIDER_MAX``, and the largest ``top_n``."""
    large_requests = requests.filter(col("top_n") > SLIDER_MAX)
    (max_top_n,) = large_requests.agg(F.max("top_n")).first()
    if max_top_n is None:
        return None, SLIDER_MAX
    datasets = Lookup(large_requests.select("dataset_id").distinct(), ["dataset_id"])
    return datasets.join(figures, "left_semi"), max_top_n


def get_places_per_request(
    requests: DataFrame, figures: DataFrame, continents: Lookup
) -> DataFrame:
    """Return the places shown for each request, with their ``position``.

    A dataset is ranked beyond ``SLIDER_MAX`` only if a request needs it. The join key includes a
    position bucket, so one very large ``top_n`` does not make other requests scan a whole dataset.
    """
    rankings = compute_rankings(figures, continents, SLIDER_MAX)
    extended_figures, max_top_n = get_figures_beyond_slider_max(requests, figures)
    if extended_figures is not None:
        extended_rankings = compute_rankings(extended_figures, continents, max_top_n)
        rankings = rankings.unionByName(
            extended_rankings.filter(col("position") > SLIDER_MAX)
        )
    buckets = explode(sequence(lit(0), _position_bucket("top_n")))
    groups = estimate_group_sizes(requests, "dataset_id").subdivided(
        "continent_filter", "tier"
    )
    joined = groups.join(
        resolve_request_settings(requests).withColumn("tier", buckets),
        rankings.withColumn("tier", _position_bucket("position")),
    )
    return joined.filter(col("position") <= col("top_n")).select(
        "request_id", "position", "figure_id", "country_clean", "population_numeric"
    )


def with_view_summary(settings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each request's view totals and first figure. ``summaries`` must cover its ``top_n``."""
    length = F.max("shown_rows").alias("length")
    ranking_lengths = summaries.filter("is_whole").groupBy(*VIEW_KEY).agg(length)
    views = (
        settings.select(*VIEW_KEY, "top_n")
        .distinct()
        .join(ranking_lengths, list(VIEW_KEY))
        .withColumn("shown_rows", least("top_n", "length"))
        .join(summaries, [*VIEW_KEY, "shown_rows"])
    )
    groups = estimate_group_sizes(settings, *VIEW_KEY, "top_n")
    joined = groups.join(settings, views, "left")
    return joined.select(*settings.columns, *_coalesce_view_totals(), "first_figure_id")


def _matches_top_n(top_n: Column) -> Column:
    """Check whether a ``summarize_views`` row is the prefix shown for this slider value."""
    shown_rows = col("shown_rows")
    return (shown_rows == top_n) | (col("is_whole") & (shown_rows < top_n))


def _position_bucket(position_col: str) -> Column:
    """Return 0 for positions up to ``SLIDER_MAX``, plus 1 for each doubling of that limit."""
    ratio = greatest(col(position_col) / SLIDER_MAX, lit(1))
    return ceil(log2(ratio)).cast("int")


def _coalesce_view_totals() -> list[Column]:
    return [
        coalesce("shown_rows", lit(0)).alias("shown_rows"),
        coalesce("shown_population", to_wide_decimal(lit(0))).alias("shown_population"),
    ]
