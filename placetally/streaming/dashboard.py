"""Streams that update the dashboard incrementally.

Each batch's top N is merged with the stored top N. This is exact because the top N rows of a union
are among the top N rows of its inputs. Each batch is pruned to its top rows before any shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
)

from placetally.functions.numbers import TOTAL_TYPE, exact_sum, safe_divide
from placetally.operators.lookup import Lookup
from placetally.operators.topk import top_k_per_group
from placetally.plans.continents import with_continent
from placetally.plans.dashboard import (
    DEFAULT_TOP_N,
    KPI_TOP_N,
    DatasetKeys,
    compute_dataset_totals,
    get_largest_places,
)
from placetally.plans.figures import filter_positive_population
from placetally.plans.views import (
    SLIDER_MAX,
    get_figures_beyond_slider_max,
    resolve_request_settings,
    with_view_summary,
    summarize_views,
)
from placetally.sources.files import store
from placetally.sources.folders import join_path, scratch_folder
from placetally.sources.stored import AppendTable, KeyedTable
from placetally.streaming.base import TableStream
from placetally.streaming.redelivery import drop_redelivered_rows

# One of a dataset's largest places. The first three fields match ``DatasetKeys.largest_first``.
_TOP_PLACE_TYPE = (
    "struct<no_population:boolean,smaller:bigint,figure_id:bigint,share:double>"
)


class KpiStream(TableStream):
    """Maintains each dataset's totals, plus its ten largest places to merge with later batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.kpis = KeyedTable(
            spark,
            self.path("kpis"),
            "dataset_id bigint, total_countries bigint, counted bigint, "
            f"total_population {TOTAL_TYPE}, mean_population double, top10_share double, "
            f"leaders array<{_TOP_PLACE_TYPE}>",
            ["dataset_id"],
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        place_struct = struct(
            *DatasetKeys().largest_first(), "percentage_numeric"
        ).cast(_TOP_PLACE_TYPE)
        top_places_by_dataset = get_largest_places(batch_df, KPI_TOP_N).groupBy(
            "dataset_id"
        )
        batch_kpis_df = compute_dataset_totals(batch_df).join(
            top_places_by_dataset.agg(collect_list(place_struct).alias("leaders")),
            "dataset_id",
        )
        batch_keys_df = batch_df.select("dataset_id").distinct()
        existing_kpis_df = self.kpis.read(before=batch_id).join(
            batch_keys_df, "dataset_id", "left_semi"
        )
        merged_top_places = F.slice(
            sort_array(flatten(collect_list("leaders"))), 1, KPI_TOP_N
        )
        merged_df = (
            batch_kpis_df.unionByName(existing_kpis_df.select(batch_kpis_df.columns))
            .groupBy("dataset_id")
            .agg(
                F.sum("total_countries").alias("total_countries"),
                F.sum("counted").alias("counted"),
                exact_sum("total_population").alias("total_population"),
                merged_top_places.alias("leaders"),
            )
        )
        shares = array_compact(col("leaders.share"))
        derived_columns = {
            "mean_population": safe_divide("total_population", "counted"),
            "top10_share": aggregate(
                shares, lit(0.0), lambda total, share: total + share
            ),
        }
        self.kpis.upsert(merged_df.withColumns(derived_columns), batch_id)

    def read(self) -> DataFrame:
        return self.kpis.read().drop("counted", "leaders")


class TopPlacesStream(TableStream):
    """Maintains each continent's largest places across all datasets, deduplicated by name."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        continents: Lookup,
        top_n: int = DEFAULT_TOP_N,
    ):
        super().__init__(spark, folder)
        self.continents, self.top_n = continents, top_n
        self.lists = KeyedTable(
            spark,
            self.path("lists"),
            "continent string, position int, country_clean string, figure_id bigint, "
            "population_numeric bigint",
            ["continent", "position"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_positive_population(stream_df).filter(
            col("country_clean").isNotNull()
        )
        return valid_df.select("country_clean", "figure_id", "population_numeric")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # A place evicted from the top N can only re-enter with a larger figure, so it needs no state.
        candidates_df = batch_df.unionByName(
            self.lists.read(before=batch_id).select(batch_df.columns)
        )
        sort_keys = DatasetKeys().largest_first()
        deduplicated_df = top_k_per_group(
            candidates_df, ["country_clean"], sort_keys, 1
        ).drop("position")
        enriched_df = with_continent(deduplicated_df, self.continents)
        self.lists.upsert(
            top_k_per_group(enriched_df, ["continent"], sort_keys, self.top_n), batch_id
        )

    def read(self) -> DataFrame:
        return self.lists.read()


class DashboardRequestStream(TableStream):
    """Appends one response per dashboard request, using figures that are static during the run.

    Views within the slider's range are precomputed at startup. Only requests above ``SLIDER_MAX``
    query the figures again, and only for the requested dataset.
    """

    def __init__(
        self, spark: SparkSession, folder: str, figures: DataFrame, continents: Lookup
    ):
        super().__init__(spark, folder)
        self.figures = figures
        self.continents = continents
        self.answers = AppendTable(
            spark,
            self.path("answers"),
            "request_id bigint, requested_at timestamp_ntz, shown_rows int, "
            f"shown_population {TOTAL_TYPE}, first_figure_id bigint",
        )
        self._slider_views = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        views_df = summarize_views(self.figures, self.continents, SLIDER_MAX)
        self._slider_views = store(views_df, self.path("views"))
        return stream_df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "requests") as scratch_dir:
            settings_df = resolve_request_settings(batch_df, "requested_at")
            settings_df = store(settings_df, join_path(scratch_dir, "settings"))
            new_requests_df = drop_redelivered_rows(
                settings_df, self.answers, batch_id, ["request_id"], "requested_at"
            )
            self.answers.append(
                with_view_summary(new_requests_df, self._summaries(settings_df)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.answers.read().drop("requested_at")

    def _summaries(self, settings_df: DataFrame) -> DataFrame:
        figures_df, max_top_n = get_figures_beyond_slider_max(settings_df, self.figures)
        if figures_df is None:
            return self._slider_views
        extended_views_df = summarize_views(figures_df, self.continents, max_top_n)
        return self._slider_views.unionByName(
            extended_views_df.filter(col("shown_rows") > SLIDER_MAX)
        )
