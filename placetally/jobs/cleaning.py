"""Jobs that profile the text cleaning rules and repair misparsed records."""

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import cleaning, repairs
from placetally.sources.files import store_all
from placetally.sources.folders import resolve_output_folder
from placetally.sources.tables import read_table


def clean_population_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw population string with its parsed value."""
    return cleaning.profile_population_strings(
        read_table(spark, data_dir, "scraped_rows")
    )


def clean_percentage_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw percentage string with its parsed value."""
    return cleaning.profile_percentage_strings(
        read_table(spark, data_dir, "scraped_rows")
    )


def clean_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each normalized place name with its raw spelling variants."""
    return cleaning.profile_name_spellings(read_table(spark, data_dir, "scraped_rows"))


def footnote_inflated_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populations inflated by footnote digits and return the corrected values."""
    return cleaning.find_footnoted_populations(
        read_table(spark, data_dir, "scraped_rows")
    )


def repair_population_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected values for populations that are misparsed by concatenating their digits."""
    return repairs.find_misparsed_populations(
        read_table(spark, data_dir, "scraped_rows")
    )


def realign_shifted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign records from runs whose cells were all read one column too early."""
    return repairs.realign_shifted_records(read_table(spark, data_dir, "scraped_rows"))


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records to ``valid`` and the rest to ``quarantine``, and return the latter."""
    records = read_table(spark, data_dir, "scraped_rows").distinct()
    tables = {
        "valid": cleaning.get_valid_rows(records),
        "quarantine": cleaning.get_rejected_rows(records),
    }
    stored = store_all(tables, resolve_output_folder(spark, output_dir))
    return stored["quarantine"].select(
        "run_id", "rank", "country", "population", "reason"
    )
