"""Lenient number parsing and overflow-safe arithmetic with predictable rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    nullif,
    regexp_extract,
    rint,
    try_divide,
    try_subtract,
    when,
)

from placetally.functions import ColumnOrName, as_column

# Population values can approach the bigint limit, so their sums need a wider type.
TOTAL_TYPE = "decimal(38,0)"

# A plain cast also accepts "nan", "1d" and hexadecimal floats, and is slow on invalid input.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_REAL_NUMBER_PATTERN = rf"\A[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity))\z"
_INTEGER_PATTERN = r"\A([+-]?[0-9]++)(?:\.0++)?\z"


def parse_digits(digits: ColumnOrName) -> Column:
    """Parse a digit string as a bigint; return null if it is empty or overflows."""
    return nullif(digits, lit("")).try_cast("bigint")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a signed integer, including forms like ``1200.0``, as a bigint; null if invalid."""
    return parse_digits(regexp_extract(text, _INTEGER_PATTERN, 1))


def parse_real_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent, or infinity, as a double; never NaN."""
    text = as_column(text)
    return when(text.rlike(_REAL_NUMBER_PATTERN), text.try_cast("double"))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return when(~isnan(value), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def in_millions(value: ColumnOrName) -> Column:
    """Convert to millions with two decimals, rounding doubles half to even like NumPy/pandas."""
    return rint(as_column(value).cast("double") / 1e6 * 100) / 100


def in_billions(value: ColumnOrName) -> Column:
    return as_column(value).cast("double") / 1e9


def absolute_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``abs(left - right)`` as a double, subtracting as bigints unless that overflows."""
    exact_diff = try_subtract(left, right).cast("double")
    return F.abs(
        coalesce(exact_diff, as_column(left).cast("double") - as_column(right))
    )


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal type wide enough to sum without overflow."""
    return as_column(value).cast(TOTAL_TYPE)


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate integers into an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(to_wide_decimal(value)), to_wide_decimal(lit(0)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide two positive integers exactly and round half to even, returning a bigint."""
    total, count = as_column(total), as_column(count)
    quotient = call_function("div", total, count)
    twice_remainder = 2 * (total % count)
    return quotient + (twice_remainder + quotient % 2 > count).cast("bigint")
