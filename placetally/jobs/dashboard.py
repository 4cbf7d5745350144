"""Jobs that load the dashboard's input and build its KPI cards, feeds and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.plans import dashboard, uploads, views
from placetally.plans.continents import read_continents
from placetally.plans.dashboard import ALL, DEFAULT_TOP_N, DETAIL_ROWS
from placetally.plans.records import with_size_columns
from placetally.schemas import DASHBOARD_COLUMNS
from placetally.sources.files import load_by_suffix, store, write_files
from placetally.sources.folders import join_path, resolve_output_folder
from placetally.sources.tables import read_documents, read_table


def validate_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file and determine which reader applies."""
    return uploads.validate_files(read_table(spark, data_dir, "upload_files"))


def dashboard_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV uploads as typed figures, quarantining rejected files and overlong records."""
    files = read_documents(spark, data_dir, "upload_files")
    continents = read_continents(spark, data_dir)
    tables = uploads.load_files(
        files, continents, resolve_output_folder(spark, output_dir)
    )
    return tables["figures"].drop("population_category")


def uploads_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    continent: str = ALL,
) -> DataFrame:
    """Build a dashboard for each valid upload and return its displayed continents and KPIs.

    Cards and feeds are written alongside the ``dashboard_load_files`` tables. A file's own
    continents and categories take precedence, and files without categories get no category counts.
    """
    files = read_documents(spark, data_dir, "upload_files")
    keys = uploads.FILE_KEYS
    continents = read_continents(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    figures = uploads.load_files(files, continents, folder)["figures"]
    outputs = dashboard.refresh_dashboard(
        figures, continents, folder, top_n, continent, keys
    )
    kpis = outputs["kpi_cards"].select(
        "file_id", "total_countries", "total_population", "top10_share"
    )
    return dashboard.compute_continent_shares(outputs["shown"], keys).join(
        kpis, "file_id"
    )


def dashboard_prepare_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the figures to Parquet, then reload, validate, enrich and store them."""
    folder = resolve_output_folder(spark, output_dir)
    path = write_files(
        _read_place_figures(spark, data_dir), join_path(folder, "input.parquet")
    )
    figures = dashboard.prepare_figures(
        load_by_suffix(spark, path), read_continents(spark, data_dir)
    )
    columns = ("figure_id", "dataset_id", "position", *DASHBOARD_COLUMNS, "continent")
    return store(figures, join_path(folder, "prepared.parquet")).select(*columns)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    continent: str = ALL,
) -> DataFrame:
    """Write each dataset's KPI cards and six feeds, and return the displayed places."""
    figures = _read_place_figures(spark, data_dir)
    continents = read_continents(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    displayed = dashboard.refresh_dashboard(
        figures, continents, folder, top_n, continent
    )["shown"]
    return dashboard.with_cumulative_population(displayed).select(
        "dataset_id",
        "position",
        "figure_id",
        "country_clean",
        "continent",
        "population_millions",
        "population_category",
        "cumulative_pop",
        (col("position") <= DETAIL_ROWS).alias("in_detail_table"),
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI cards for each dataset, as numbers and as display text."""
    return dashboard.kpi_cards(_read_place_figures(spark, data_dir))


def top_places_feed(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build the bar and line chart feed: the top N places per dataset and continent filter."""
    continents = read_continents(spark, data_dir)
    ranked = views.compute_rankings(
        _read_place_figures(spark, data_dir), continents, top_n, views.CONTINENT_FILTERS
    )
    columns = (
        *views.VIEW_KEY,
        "position",
        "figure_id",
        "country_clean",
        "population_millions",
    )
    return with_size_columns(ranked).select(*columns)


def share_of_shown_feed(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build the donut chart feed: each displayed name's share of the displayed population."""
    return dashboard.share_feed(
        dashboard.get_largest_places(_read_place_figures(spark, data_dir), top_n)
    )


def category_counts_feed(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build the category chart feed: counts of displayed places per non-empty size category."""
    return dashboard.category_feed(
        dashboard.get_largest_places(_read_place_figures(spark, data_dir), top_n)
    )


def cumulative_population_feed(
    spark: SparkSession, data_dir: str, top_n: int = 50, continent: str = "Asia"
) -> DataFrame:
    """Build the area chart feed: the cumulative population of the displayed places, in billions."""
    return dashboard.cumulative_feed(_shown(spark, data_dir, top_n, continent))


def treemap_feed(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N, continent: str = ALL
) -> DataFrame:
    """Build the treemap feed: the displayed places nested under their continents."""
    return dashboard.treemap_feed(_shown(spark, data_dir, top_n, continent))


def detail_table_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    continent: str = "Africa",
) -> DataFrame:
    """Write the detail table: up to 15 of the displayed places, with display column names."""
    table = dashboard.detail_feed(_shown(spark, data_dir, top_n, continent))
    stored = store(
        table, join_path(resolve_output_folder(spark, output_dir), "detail_table")
    )
    return stored.toDF("dataset_id", "position", "pais", "poblacion_m", "pct_mundial")


def precompute_all_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize a view summary for every dataset, continent filter and slider position."""
    path = join_path(resolve_output_folder(spark, output_dir), "views")
    return views.store_all_views(
        _read_place_figures(spark, data_dir), read_continents(spark, data_dir), path
    )


def answer_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places displayed for each logged dashboard request, in a single batch."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    continents = read_continents(spark, data_dir)
    return views.get_places_per_request(
        requests, _read_place_figures(spark, data_dir), continents
    )


def _read_place_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_figures")


def _shown(spark: SparkSession, data_dir: str, top_n: int, continent: str) -> DataFrame:
    continents = read_continents(spark, data_dir)
    return dashboard.get_displayed_places(
        _read_place_figures(spark, data_dir), continents, top_n, continent
    )
