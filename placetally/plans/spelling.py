"""A naive Bayes classifier that predicts a place's continent from the word suffixes in its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract_all,
    right,
    struct,
    when,
)

from placetally.operators.lookup import Lookup
from placetally.operators.metrics import RowNumber
from placetally.operators.ordered import with_window_metrics
from placetally.operators.skew import as_single_group
from placetally.plans.continents import find_unmapped_names
from placetally.sources.files import materialize

HOLDOUT_INTERVAL = 5

SUFFIX_LENGTHS = (1, 2, 3, 4)

# Smoothing strength: a suffix needs about this many occurrences to outweigh the class priors.
_PRIOR_STRENGTH = 5.0

# Every name has this feature. Its weight is the continent's log prior.
_BIAS_FEATURE = ""

# Weights are scaled to integers so that scores do not depend on summation order.
_WEIGHT_SCALE = 1e6


def split_holdout(entries: DataFrame) -> DataFrame:
    """Mark every fifth entry, ordered by name, as ``held_out``."""
    numbered = with_window_metrics(
        entries, as_single_group(entries), ["country"], number=RowNumber()
    )
    is_holdout = col("number") % HOLDOUT_INTERVAL == 0
    return numbered.select("country", "continent", is_holdout.alias("held_out"))


def train(entries: DataFrame) -> Lookup:
    """Fit the model and return its weights as a ``(feature, continent, weight)`` lookup."""
    counts = (
        entries.select(
            "continent", explode(_extract_features("country")).alias("feature")
        )
        .groupBy("feature", "continent")
        .agg(count("*").alias("names"))
    )
    prior = count("*") / lit(entries.count())
    priors = Lookup(
        entries.groupBy("continent").agg(prior.alias("share")), ["continent"]
    )
    suffix_weight = log1p(col("names") / (_PRIOR_STRENGTH * col("share")))
    weight = when(col("feature") == _BIAS_FEATURE, ln("share")).otherwise(suffix_weight)
    model = priors.join(counts).select(
        "feature", "continent", (weight * _WEIGHT_SCALE).cast("bigint").alias("weight")
    )
    return Lookup(materialize(model, "spelling-model"), ["feature"])


def predict(model: Lookup, names: DataFrame) -> DataFrame:
    """Add ``predicted_continent`` to ``names``, which must be unique on ``name``."""
    features = names.withColumn("feature", explode(_extract_features("name")))
    top_continent = F.min(struct((-col("score")).alias("lower"), "continent"))[
        "continent"
    ]
    return (
        model.join(features, "inner")
        .groupBy(*names.columns, "continent")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*names.columns)
        .agg(top_continent.alias("predicted_continent"))
    )


def predict_continents(figures: DataFrame, continents: Lookup) -> DataFrame:
    """Predict continents for unmapped names and for the holdout set used to evaluate the model."""
    entries = materialize(split_holdout(continents.entries), "entries")
    holdout = entries.filter("held_out").select(
        col("country").alias("name"),
        lit("holdout").alias("role"),
        col("continent").alias("known_continent"),
    )
    unmapped = find_unmapped_names(figures, continents).select(
        col("country_clean").alias("name"), lit("unmapped").alias("role")
    )
    names = holdout.unionByName(
        unmapped.filter(col("name") != ""), allowMissingColumns=True
    )
    return predict(train(entries.filter(~col("held_out"))), names)


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's size and prediction accuracy."""
    is_correct = (col("predicted_continent") == col("known_continent")).cast("double")
    holdout = predictions.filter(col("role") == "holdout")
    return holdout.agg(count("*").alias("held_out"), avg(is_correct).alias("accuracy"))


def _extract_features(name_col: str) -> Column:
    """Extract word suffixes, a separate feature for the last two characters, and the bias."""
    lowercased = lower(name_col)
    word_suffixes = (
        regexp_extract_all(lowercased, lit(rf"[\p{{L}}']{{{length}}}(?![\p{{L}}'])"), 0)
        for length in SUFFIX_LENGTHS
    )
    name_suffix = concat(right(lowercased, lit(2)), lit("$"))
    return array_distinct(
        concat(array(lit(_BIAS_FEATURE), name_suffix), *word_suffixes)
    )
