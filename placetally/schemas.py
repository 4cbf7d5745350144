"""Schemas of the input tables and the transformed table."""

INPUT_TABLES = {
    "page_snapshots": (
        "snapshot_id bigint, url string, fetched_at timestamp_ntz, max_records int, html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "scrape_runs": (
        "run_id bigint, url string, started_at timestamp_ntz, max_records int, "
        "output_formats array<string>, extraction_seconds double"
    ),
    "scraped_rows": (
        "run_id bigint, rank bigint, country string, population string, percentage string, "
        "date string, source string, scraped_at timestamp_ntz"
    ),
    "continent_lookup": "country string, continent string",
    "place_parents": "place string, parent string",
    "place_figures": (
        "figure_id bigint, dataset_id bigint, country_clean string, population_numeric bigint, "
        "percentage_numeric double"
    ),
    "upload_files": (
        "file_id bigint, path string, received_at timestamp_ntz, size_bytes bigint, content string"
    ),
    "dashboard_requests": (
        "request_id bigint, dataset_id bigint, requested_at timestamp_ntz, top_n int, "
        "continent string, chart_type string"
    ),
}

# Optional string columns that users may supply with their figures. They override derived values.
OPTIONAL_FIGURE_COLUMNS = ("continent", "population_category")
OPTIONAL_COLUMNS = {"place_figures": OPTIONAL_FIGURE_COLUMNS}

# The string fields of a raw record, in the order they appear in a source list.
RAW_FIELDS = ("country", "population", "percentage", "date", "source")

# The 20 columns of a transformed list, in file order.
TRANSFORMED_COLUMNS = {
    "rank": "bigint",
    "country": "string",
    "population": "string",
    "percentage": "string",
    "date": "string",
    "source": "string",
    "population_clean": "string",
    "percentage_clean": "string",
    "country_clean": "string",
    "population_numeric": "bigint",
    "percentage_numeric": "double",
    "rank_numeric": "bigint",
    "population_category": "string",
    "processed_at": "string",
    "extraction_year": "int",
    "population_millions": "double",
    "cumulative_percentage": "double",
    "relative_rank": "double",
    "population_diff": "double",
    "population_diff_millions": "double",
}

# The columns the dashboard requires in any input table, in validation order.
DASHBOARD_COLUMNS = ("country_clean", "population_numeric", "percentage_numeric")


def build_transformed_schema(id_column: str, **type_overrides: str) -> str:
    """Build the DDL schema for a table of transformed lists, each identified by ``id_column``."""
    columns = {id_column: "bigint", **TRANSFORMED_COLUMNS, **type_overrides}
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
