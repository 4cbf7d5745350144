"""Text cleaning for scraped names, populations and percentages."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from placetally.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace; by default, Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def digits_only(text: ColumnOrName) -> Column:
    """Keep only ASCII digits: ``7,654[3]`` becomes ``76543``. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    # Most populations contain only digits and commas, where a plain replace is twice as fast.
    regex_fallback = regexp_replace(text, "[^0-9]+", "")
    return when(text.rlike("[^0-9,]"), regex_fallback).otherwise(
        replace(text, lit(","))
    )


def strip_footnotes(text: ColumnOrName) -> Column:
    """Remove all ``[...]`` footnote markers. Unclosed brackets are left unchanged."""
    # The second alternative consumes an unclosed tail in one match to avoid rescanning runs of "[".
    return regexp_replace(text, r"\[[^\]]*+\]|(\[[^\]]*+\z)", "$1")


def strip_percent_signs(text: ColumnOrName) -> Column:
    """Remove all ``%`` signs and trim whitespace."""
    return trim_whitespace(replace(text, lit("%")))


def before_remarks(text: ColumnOrName) -> Column:
    """The text before its first ``[`` or ``(``, trimmed: ``Kuho (north)[b]`` gives ``Kuho``."""
    return trim_whitespace(substring_index(substring_index(text, "[", 1), "(", 1))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of ``substrings`` (case-sensitive)."""
    return reduce(
        or_, (as_column(text).contains(substr) for substr in substrings), lit(False)
    )
