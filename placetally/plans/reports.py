"""The summary report for each run, computed from its valid records."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    lit,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from placetally.functions.bins import SIZE_CATEGORIES
from placetally.functions.display import thousands_text
from placetally.functions.numbers import exact_sum, safe_divide
from placetally.operators.distinct import count_distinct_ids
from placetally.operators.skew import estimate_group_sizes
from placetally.operators.statistics import describe
from placetally.operators.topk import top_k_per_group
from placetally.plans.records import (
    RECORD_KEY,
    with_cleaned_columns,
    is_valid,
    with_size_columns,
)
from placetally.sources.files import run_concurrently, scratch_tables, store, store_all
from placetally.sources.folders import join_path

MEASURES = ("population_numeric", "percentage_numeric", "population_millions")

LEADING_PLACE_COUNT = 10

# Columns of the leading places table, mapped to their published headings.
REPORT_HEADINGS = {
    "rank": "Ranking",
    "country_clean": "País",
    "population_millions": "Población (M)",
    "percentage_numeric": "% Mundial",
    "population_category": "Categoría",
}


def get_leading_places(raw: DataFrame, limit: int = LEADING_PLACE_COUNT) -> DataFrame:
    """Return each run's first ``limit`` valid places in source order, not necessarily its largest.

    Each task applies the limit before the shuffle, and only the remaining rows are cleaned.
    Duplicates tie on rank and all pass the limit, so hot runs are first deduplicated per partition.
    """

    def top_k_distinct(df: DataFrame, *group_keys: str) -> DataFrame:
        position = dense_rank().over(Window.partitionBy(*group_keys).orderBy("rank"))
        top_rows = df.withColumn("place", position).filter(col("place") <= limit)
        return top_rows.drop("place").distinct()

    valid = raw.filter(is_valid()).select(
        *RECORD_KEY, "country", "population", "percentage"
    )
    run_groups = estimate_group_sizes(raw, "run_id")
    if run_groups.is_hot is not None:
        salted = valid.withColumn("task", when(run_groups.is_hot, spark_partition_id()))
        valid = top_k_distinct(salted, "run_id", "task").drop("task")
    return with_size_columns(
        with_cleaned_columns(top_k_distinct(valid, "run_id"))
    ).select("run_id", *REPORT_HEADINGS)


def compute_run_statistics(raw: DataFrame) -> DataFrame:
    """Compute descriptive statistics of ``MEASURES`` over each run's valid records.

    For non-skewed runs, a single shuffle covers deduplication, value counting and sorting.
    """
    valid = with_size_columns(with_cleaned_columns(raw.filter(is_valid()))).select(
        *RECORD_KEY, *MEASURES
    )
    return describe(
        valid, estimate_group_sizes(raw, "run_id"), MEASURES, drop_copies=True
    )


def category_counts(raw: DataFrame) -> DataFrame:
    """Count valid places per run and size category, including zeros, ranked by descending count."""
    valid = _with_category_order(with_cleaned_columns(raw.filter(is_valid())))
    return _unpivot_category_counts(
        count_distinct_ids(valid, ["run_id"], "rank", _build_category_conditions())
    )


def write_report(
    valid: DataFrame, counters: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the summary report tables to ``folder``, and return them by name.

    ``valid`` is a stored table of distinct, cleaned, valid records, and ``counters`` has each run's
    total, valid and invalid record counts.
    """
    spark = valid.sparkSession
    totals = (
        _with_category_order(valid)
        .groupBy("run_id")
        .agg(
            count("*").alias("valid_records"),
            exact_sum("population_numeric").alias("total_population"),
            *(
                count_if(condition).alias(name)
                for name, condition in _build_category_conditions().items()
            ),
        )
    )
    leading_places = with_size_columns(
        top_k_per_group(valid, ["run_id"], ["rank"], LEADING_PLACE_COUNT)
    )

    def write_statistics() -> DataFrame:
        run_statistics = describe(
            with_size_columns(valid), estimate_group_sizes(valid, "run_id"), MEASURES
        )
        return store(run_statistics, join_path(folder, "statistics"))

    with scratch_tables(spark, "report") as store_scratch:
        statistics, counters, totals, leading_places = run_concurrently(
            spark,
            [
                write_statistics,
                partial(store, counters, join_path(folder, "counters")),
                partial(store_scratch, totals),
                partial(
                    store_scratch, leading_places.select("run_id", *REPORT_HEADINGS)
                ),
            ],
        )
        derived_tables = {
            "report": _compute_summary_metrics(totals, leading_places),
            "first_ten": leading_places.withColumnsRenamed(REPORT_HEADINGS),
            "category_counts": _unpivot_category_counts(totals),
        }
        return {
            "counters": counters,
            "statistics": statistics,
            **store_all(derived_tables, folder),
        }


def _compute_summary_metrics(totals: DataFrame, leading_places: DataFrame) -> DataFrame:
    """Return each run's count, total, mean, first place and combined share of leading places."""
    leading_metrics = leading_places.groupBy("run_id").agg(
        min_by("country_clean", "rank").alias("first_country"),
        min_by("population_millions", "rank").alias("first_millions"),
        coalesce(F.sum("percentage_numeric"), lit(0.0)).alias("top10_share"),
    )
    return totals.join(leading_metrics, "run_id").select(
        "run_id",
        "valid_records",
        "total_population",
        thousands_text("total_population").alias("total_text"),
        safe_divide("total_population", "valid_records").alias("mean_population"),
        "first_country",
        "first_millions",
        "top10_share",
    )


def _with_category_order(valid: DataFrame) -> DataFrame:
    return valid.withColumn("order", SIZE_CATEGORIES.order("population_numeric"))


def _build_category_conditions() -> dict[str, Column]:
    """Map each category's count column name to its filter condition."""
    orders = range(1, len(SIZE_CATEGORIES.labels) + 1)
    return {f"places_{order}": col("order") == order for order in orders}


def _unpivot_category_counts(counts: DataFrame) -> DataFrame:
    category_structs = (
        struct(
            (-col(name)).alias("fewer"),
            lit(order).alias("order"),
            lit(label).alias("label"),
        )
        for order, (name, label) in enumerate(
            zip(_build_category_conditions(), SIZE_CATEGORIES.labels)
        )
    )
    by_count_desc = posexplode(sort_array(array(*category_structs))).alias(
        "index", "slot"
    )
    return counts.select("run_id", by_count_desc).select(
        "run_id",
        col("slot.label").alias("population_category"),
        (-col("slot.fewer")).alias("places"),
        (col("index") + 1).alias("position"),
    )
