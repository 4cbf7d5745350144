"""Number formatting for display."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    isnan,
    lit,
    replace,
    rint,
    rtrim,
    when,
)

from placetally.functions import ColumnOrName, as_column


def format_fixed(value: ColumnOrName, decimals: int, unit: str = "") -> Column:
    """Format a double with fixed decimal places and no thousands separators, then append ``unit``.

    Rounds the exact binary value half to even, like Python's ``format``: 0.125 becomes 0.12 and
    2.675 becomes 2.67. ``format_string`` would round both up.
    """
    value = as_column(value)
    text = (
        when(isnan(value), "nan")
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise(replace(format_number(value, decimals), lit(",")))
    )
    return concat(text, lit(unit))


def thousands_text(value: ColumnOrName) -> Column:
    """Format a number as a rounded integer with commas as thousands separators."""
    return format_number(value, 0)


def format_plain(value: ColumnOrName) -> Column:
    """Format a double in decimal notation, such as ``12602000.0``.

    Nonzero magnitudes outside ``[1e-4, 1e16)`` use scientific notation.
    """
    value = as_column(value)
    abs_val = F.abs(value)
    # Outside these two ranges, a string cast already produces the expected format.
    needs_expansion = ((abs_val >= 1e7) & (abs_val < 1e16)) | (
        (abs_val >= 1e-4) & (abs_val < 1e-3)
    )
    integer_text = concat(value.cast("bigint").cast("string"), lit(".0"))
    decimal_text = rtrim(value.cast("decimal(38,21)").cast("string"), lit("0"))
    expanded = when(value == rint(value), integer_text).otherwise(decimal_text)
    return when(needs_expansion, expanded).otherwise(value.cast("string"))
