"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    trunc,
)

from placetally.operators.lookup import Lookup
from placetally.operators.statistics import QUARTILES
from placetally.plans.continents import with_continent
from placetally.plans.dashboard import ALL
from placetally.plans.figures import filter_positive_population
from placetally.plans.records import with_cleaned_columns, has_name

# The relative rank error of a quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_PRECISION = 14

# A name is frequent if it accounts for more than 1 / FREQUENT_ONE_IN of the unmapped rows.
FREQUENT_ONE_IN = 1000

# This many counters keep the count error below 1/4,600 of the total row count.
_TRACKED_NAMES = 12_000
_MERGE_FAN_IN = 256


def estimate_population_quartiles(figures: DataFrame, continents: Lookup) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max, per continent and for ``all``."""
    population = col("population_numeric")
    estimates = percentile_approx(
        population, list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    summary = (
        with_continent(filter_positive_population(figures), continents)
        .rollup("continent")
        .agg(
            count("*").alias("n"),
            F.min(population).alias("minimum"),
            estimates.alias("quartiles"),
            F.max(population).alias("maximum"),
        )
    )
    # Clamp to the exact min and max: the sketch uses doubles, so large values can round past them.
    quartiles = (
        least(greatest(col("quartiles")[index], "minimum"), "maximum").alias(name)
        for index, name in enumerate(QUARTILES)
    )
    continent = coalesce("continent", lit(ALL)).alias("continent")
    return summary.select(continent, "n", "minimum", *quartiles, "maximum")


def estimate_distinct_places(raw_records: DataFrame) -> DataFrame:
    """Estimate distinct names per month, per year and overall by merging monthly HLL sketches."""
    monthly_sketches = (
        with_cleaned_columns(raw_records)
        .filter(has_name())
        .groupBy(trunc(col("scraped_at").cast("date"), "month").alias("month"))
        .agg(
            hll_sketch_agg("country_clean", DISTINCT_PRECISION).alias("names"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit(ALL))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            hll_sketch_estimate(hll_union_agg("names")).alias("distinct_places"),
            F.max("last_scraped_at").alias("last_scraped_at"),
        )
    )


def find_frequent_unmapped_names(
    raw_records: DataFrame, continents: Lookup
) -> DataFrame:
    """Find names that account for more than 0.1% of the unmapped rows, in a single pass.

    The cutoff is 75% of that share, which leaves a margin larger than the sketch's error bound.
    """
    names = with_cleaned_columns(raw_records).filter(has_name()).select("country_clean")
    unmapped = continents.join(names, "left_anti", on=["country_clean"])
    max_tracked = lit(_TRACKED_NAMES)
    # Merge in two stages so that no single task receives a sketch from every partition.
    partial_sketches = unmapped.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        call_function(
            "approx_top_k_accumulate", col("country_clean"), max_tracked
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * FREQUENT_ONE_IN)
    )
    # Spark fails if there are no sketches to merge. A constant grouping key skips the merge then.
    return (
        partial_sketches.groupBy(lit(ALL))
        .agg(candidates.alias("names"), F.sum("rows").alias("unmapped_records"))
        .select(
            inline("names").alias("country_clean", "estimated_records"),
            "unmapped_records",
        )
        .filter(
            col("estimated_records") > 0.75 * col("unmapped_records") / FREQUENT_ONE_IN
        )
    )
