"""Jobs that find unmapped names, which default to Other, and infer their continents."""

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import continents, spelling
from placetally.plans.continents import read_continents
from placetally.sources.files import store, write_files
from placetally.sources.folders import join_path, resolve_output_folder
from placetally.sources.tables import read_table


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names missing from the lookup and lookup entries that match no name."""
    figures = read_table(spark, data_dir, "place_figures")
    return continents.find_coverage_gaps(
        figures, read_table(spark, data_dir, "continent_lookup")
    )


def suggest_lookup_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest fuzzy lookup matches for names that differ only by case, padding or a small typo."""
    figures = read_table(spark, data_dir, "place_figures")
    return continents.suggest_dictionary_entries(
        figures, read_continents(spark, data_dir), max_distance
    )


def continent_by_parent_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place's continent from the first mapped name in its parent chain."""
    parents = read_table(spark, data_dir, "place_parents")
    return continents.resolve_inherited_continents(
        parents, read_continents(spark, data_dir)
    )


def predict_continent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the continent of each unmapped name from its spelling.

    Every fifth lookup entry is held out of training, and the model's accuracy on that set is
    written to ``holdout_accuracy``.
    """
    folder = resolve_output_folder(spark, output_dir)
    figures = read_table(spark, data_dir, "place_figures")
    predictions = spelling.predict_continents(figures, read_continents(spark, data_dir))
    predictions = store(predictions, join_path(folder, "predictions"))
    write_files(
        spelling.holdout_accuracy(predictions),
        join_path(folder, "holdout_accuracy"),
        "json",
    )
    return predictions
