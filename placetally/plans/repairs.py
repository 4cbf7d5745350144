"""Repairs for records that the standard rules parse incorrectly.

The transform always applies the standard rules so that its tables stay comparable over time. These
repairs can be reviewed and then substituted for the raw records they correct.
"""

import sys
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    try_multiply,
    when,
)

from placetally.functions.text import before_remarks, strip_footnotes
from placetally.operators.lookup import Lookup
from placetally.plans.records import RECORD_KEY, count_records, head_count, is_valid
from placetally.schemas import RAW_FIELDS
from placetally.sources.files import materialize

# Scale word patterns and their multipliers, as in "2.5 million".
SCALE_WORDS = {
    "thousands?|k": 10**3,
    "lakhs?": 10**5,
    "millions?|millón|millones|mio|m": 10**6,
    "crores?": 10**7,
    "billions?|bn": 10**9,
}

# Non-ASCII separators mapped to their ASCII equivalents.
NON_ASCII_SEPARATORS = {"٬": ",", "٫": ".", "，": ",", "．": ".", "’": "'"}

# A number is digits with any separators or exponent. A range end and a scale word may follow.
_NUMBER_PATTERN = r"[0-9]++(?:[,.'][0-9]++|\h[0-9]{3}(?![0-9])|e[+-]?[0-9]++)*+"
_QUANTITY_PATTERN = (
    rf"({_NUMBER_PATTERN})(?:\h*+(?:[-–—]|to)\h*+({_NUMBER_PATTERN}))?"
    rf"(?:\h*+({'|'.join(SCALE_WORDS)})(?!\p{{L}}))?"
)

# Supported digit grouping: none, groups of three with a consistent separator, or Indian style.
_INTEGER_PART_PATTERN = r"[0-9]{1,3}([,.'\h])[0-9]{3}(?:\2[0-9]{3})*|[0-9]{1,2}(?:,[0-9]{2})+,[0-9]{3}|[0-9]+"
_PARSEABLE_NUMBER_PATTERN = rf"\A({_INTEGER_PART_PATTERN})(?:(?!\2)[.,]([0-9]+))?\z"
_MAX_NUMBER_LENGTH = 60


def find_misparsed_populations(raw: DataFrame) -> DataFrame:
    """Return records that digits-only parsing gets wrong, with the repaired population.

    The repair skips footnotes and remarks, handles non-ASCII digits and scale words, and takes the
    first number of a range or series. ``cause`` gives the reason for the mismatch. If the value is
    unclear, as with ``1.5``, the repaired population is null and the cause is ``ambiguous``.
    """
    is_plain_number = col("population").rlike(
        r"\A(?:[0-9]*+|[0-9]{1,3}(?:,[0-9]{3})++)\z"
    )
    quantity_parts = (
        regexp_extract("text", _QUANTITY_PATTERN, group) for group in (1, 2, 3)
    )
    without_footnotes = col("bare")
    text = col("text")
    repaired = col("repaired")
    without_remarks = regexp_replace(text, r"\([^()]*+\)", ";")
    cause = (
        when((col("figure") != "") & col("amount").isNull(), "ambiguous")
        .when(without_footnotes.rlike(r"[\p{Nd}&&[^0-9]]"), "foreign_digits")
        .when(col("word") != "", "scale_word")
        .when(head_count(without_footnotes).eqNullSafe(repaired), "footnote")
        .when(head_count("figure") == head_count(without_footnotes), "decimal_places")
        .otherwise("several_figures")
    )
    return (
        raw.filter(~is_plain_number)
        .select(*RECORD_KEY, "population")
        .distinct()
        .withColumn("bare", strip_footnotes("population"))
        .withColumn(
            "text", lower(translate(without_footnotes, *_build_ascii_translation()))
        )
        .withColumn(
            "text",
            when(without_remarks.rlike("[0-9]"), without_remarks).otherwise(text),
        )
        # Generators block predicate pushdown, so the filter below does not recompute these columns.
        .select(
            "*", inline(array(struct(*quantity_parts))).alias("figure", "upper", "word")
        )
        .withColumn("amount", explode(array(_parse_amount())))
        .withColumns(
            {"digits_only": head_count(), "repaired": col("amount").try_cast("bigint")}
        )
        .filter(~col("digits_only").eqNullSafe(repaired))
        .select(
            *RECORD_KEY, "population", "digits_only", repaired, cause.alias("cause")
        )
    )


def realign_shifted_records(raw: DataFrame) -> DataFrame:
    """Return realigned records for runs whose fields were shifted by a leading row-number column.

    A run is shifted if most of its records have an integer in ``country``, a name in ``population``
    and a valid population in ``percentage``. Its sources were never extracted, so they are null.
    """
    looks_shifted = (
        col("country").rlike(r"\A[0-9]++\z")
        & before_remarks("population").rlike(r"\A\p{L}[^0-9]*+\z")
        & is_valid("percentage")
    )
    counts = count_records(raw, shifted=looks_shifted)
    shifted_runs = counts.filter(2 * col("shifted") > col("records")).select("run_id")
    realigned_columns = (
        col(source).alias(target) for target, source in pairwise(RAW_FIELDS)
    )
    records = raw.select(
        *RECORD_KEY, *realigned_columns, lit(None).cast("string").alias(RAW_FIELDS[-1])
    )
    return (
        Lookup(materialize(shifted_runs, "runs"), ["run_id"])
        .join(records, "left_semi")
        .distinct()
    )


def _parse_amount() -> Column:
    """Parse ``figure`` as a whole number, using the range's ``upper`` bound and scale ``word``."""
    scale_word = col("word")
    scales = (
        when(scale_word.rlike(f"^(?:{pattern})$"), factor)
        for pattern, factor in SCALE_WORDS.items()
    )

    def parse_decimal(column: str) -> Column:
        text = when(length(column) <= _MAX_NUMBER_LENGTH, col(column))
        integer_part, fraction = (
            regexp_extract(text, _PARSEABLE_NUMBER_PATTERN, group) for group in (1, 3)
        )
        normalized = concat(
            regexp_replace(integer_part, "[^0-9]", ""), lit("."), fraction
        )
        # Before a scale word, a single dot is a decimal point even if three digits follow.
        is_decimal = (scale_word != "") & text.rlike(r"\A[0-9]+\.[0-9]+\z")
        return (
            when(is_decimal, text)
            .when(integer_part != "", normalized)
            .try_cast("decimal(30,9)")
        )

    # In "900,000-1.2 million", the scale word applies only to the upper bound.
    scale = coalesce(
        when(parse_decimal("figure") > parse_decimal("upper"), 1), *scales, lit(1)
    )
    amount = try_multiply(parse_decimal("figure"), scale)
    return when(amount == floor(amount), amount)


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map non-ASCII digits and separators to ASCII."""
    digits = filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1)))
    mapping = {digit: str(int(digit)) for digit in digits} | NON_ASCII_SEPARATORS
    return "".join(mapping), "".join(mapping.values())
