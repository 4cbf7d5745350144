"""Map places to continents and report coverage gaps in the continent dictionary."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, when

from placetally.functions.text import trim_whitespace
from placetally.operators.checks import require_columns
from placetally.operators.fuzzy import fuzzy_join
from placetally.operators.hierarchy import nearest_anchor
from placetally.operators.lookup import Lookup
from placetally.sources.tables import read_table

OTHER = "Other"

BUILT_IN_SETTING = "spark.placetally.builtInContinents"

# The most populous countries by continent, for users who do not supply their own dictionary.
BUILT_IN_CONTINENTS = {
    "Africa": (
        "Algeria",
        "Angola",
        "DR Congo",
        "Egypt",
        "Ethiopia",
        "Ghana",
        "Kenya",
        "Madagascar",
        "Morocco",
        "Mozambique",
        "Nigeria",
        "South Africa",
        "Sudan",
        "Tanzania",
        "Uganda",
    ),
    "Americas": (
        "Argentina",
        "Brazil",
        "Canada",
        "Colombia",
        "Mexico",
        "Peru",
        "United States",
        "Venezuela",
    ),
    "Asia": (
        "Afghanistan",
        "Bangladesh",
        "China",
        "India",
        "Indonesia",
        "Iran",
        "Iraq",
        "Japan",
        "Malaysia",
        "Myanmar",
        "Nepal",
        "Pakistan",
        "Philippines",
        "Saudi Arabia",
        "South Korea",
        "Thailand",
        "Turkey",
        "Uzbekistan",
        "Vietnam",
        "Yemen",
    ),
    "Europe": (
        "France",
        "Germany",
        "Italy",
        "Poland",
        "Russia",
        "Spain",
        "Ukraine",
        "United Kingdom",
    ),
    "Oceania": ("Australia",),
}


def build_default_dictionary(spark: SparkSession) -> DataFrame:
    """Return ``BUILT_IN_CONTINENTS`` as a ``(country, continent)`` DataFrame."""
    entries = [
        {"country": country, "continent": continent}
        for continent, countries in BUILT_IN_CONTINENTS.items()
        for country in countries
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))


def continent_lookup(dictionary: DataFrame) -> Lookup:
    """Build a lookup from a ``(country, continent)`` table, validating size and key uniqueness."""
    require_columns(dictionary, ["country", "continent"])
    return Lookup(dictionary.select("country", "continent"), ["country"], unique=True)


def read_continents(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the lookup from ``data_dir``, or use the built-in one if ``BUILT_IN_SETTING`` is true."""
    if spark.conf.get(BUILT_IN_SETTING, "false").lower() == "true":
        return continent_lookup(build_default_dictionary(spark))
    return continent_lookup(read_table(spark, data_dir, "continent_lookup"))


def with_continent(
    df: DataFrame, continents: Lookup, name: str = "country_clean"
) -> DataFrame:
    """Add ``continent`` by exact name match, defaulting to Other. An existing column is kept."""
    if "continent" in df.columns:
        return df
    continent = coalesce("continent", lit(OTHER)).alias("continent")
    return continents.join(df, on=[name]).select(*df.columns, continent)


def find_unmapped_names(figures: DataFrame, continents: Lookup) -> DataFrame:
    """Return ``(country_clean, records)`` for names missing from the dictionary."""
    names = figures.filter(col("country_clean").isNotNull()).select("country_clean")
    unmapped = continents.join(names, "left_anti", on=["country_clean"])
    return unmapped.groupBy("country_clean").agg(count("*").alias("records"))


def find_coverage_gaps(figures: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return names found only in the figures (unmapped) or only in the dictionary (unused)."""
    name_stats = (
        figures.filter(col("country_clean").isNotNull())
        .groupBy(col("country_clean").alias("name"), "dataset_id")
        .agg(count("*").alias("records"), F.max("population_numeric").alias("largest"))
        .groupBy("name")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("datasets"),
            F.max("largest").alias("largest_population"),
        )
    )
    joined = name_stats.join(
        dictionary.select(col("country").alias("name"), "continent"), "name", "full"
    )
    is_unused = col("records").isNull()
    return joined.filter(is_unused | col("continent").isNull()).select(
        "name",
        when(is_unused, "unused").otherwise("unmapped").alias("finding"),
        coalesce("continent", lit(OTHER)).alias("continent"),
        coalesce("records", lit(0)).alias("records"),
        coalesce("datasets", lit(0)).alias("datasets"),
        "largest_population",
    )


def suggest_dictionary_entries(
    figures: DataFrame, continents: Lookup, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unmapped name to the closest dictionary entry within ``max_distance``.

    Matching ignores case and surrounding whitespace.
    """
    unmapped = find_unmapped_names(figures, continents)
    names = unmapped.withColumn("text", lower(trim_whitespace("country_clean")))
    entries = continents.entries.withColumn("entry", lower(trim_whitespace("country")))
    matches = fuzzy_join(
        names.filter(col("text") != ""),
        "text",
        entries.filter(col("entry") != ""),
        "entry",
        max_distance,
    )
    best_matches = matches.groupBy("country_clean", "records").agg(
        F.min(struct("distance", "country", "continent")).alias("nearest")
    )
    return best_matches.select(
        "country_clean",
        col("nearest.country").alias("suggested_country"),
        "nearest.continent",
        "nearest.distance",
        "records",
    )


def resolve_inherited_continents(parents: DataFrame, continents: Lookup) -> DataFrame:
    """Resolve each place's continent from the first mapped name in its parent chain."""
    resolved = with_continent(
        nearest_anchor(parents, continents), continents, name="anchor"
    )
    return resolved.select("place", "continent", "anchor", col("hops").cast("int"))
