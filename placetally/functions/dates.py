"""Date parsing for scraped lists, and run timestamp columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    substring,
    substring_index,
    when,
)

from placetally.functions import ColumnOrName, as_column

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_PATTERN = rf"\A[0-9]{{1,2}} (?:{'|'.join(MONTHS)}) (?!0000)[0-9]{{4}}\z"


def parse_printed_date(text: ColumnOrName) -> Column:
    """Parse a valid date formatted exactly like ``5 Oct 2022``; return null otherwise.

    The text is converted to ISO format first, so the session's parser policy has no effect.
    """
    text = as_column(text)
    month = array_position(lit(list(MONTHS)), substring(text, -8, 3))
    iso = concat_ws("-", substring(text, -4, 4), month, substring_index(text, " ", 1))
    return when(text.rlike(_DATE_PATTERN), iso.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def run_clock_columns(run_clock: datetime) -> dict[str, Column]:
    """Return the two literal audit columns that record when a table was processed."""
    return {
        "processed_at": lit(f"{run_clock:%Y-%m-%d %H:%M:%S}"),
        "extraction_year": lit(run_clock.year),
    }
