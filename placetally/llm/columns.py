"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    char_length,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from placetally.operators.lookup import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOLDS = 5

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitize_text(column_name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def held_out(fold: int) -> Column:
    """Return whether a document is held out of training: its id hashes to ``fold`` or is null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return coalesce(assigned_fold == fold, lit(True))


def document_key() -> Column:
    """Return a document's join key. Unlike the id alone, it handles null and duplicate ids."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str = "_working") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    The struct is evaluated once per row: the optimizer cannot inline a generator into the filters
    and projections that use its result.
    """
    temp_name = unique_column_name(df, "_fields")
    exploded_df = df.select("*", explode(array(struct_column)).alias(temp_name))
    field_names = exploded_df.schema[temp_name].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Measure a stored table and add a broadcast hint if it is within the session's threshold.

    Intended for joins on a document's identity. For skewed keys, ``Lookup.join`` also adds salting.
    """
    return broadcast(stored_df) if Lookup(stored_df, ()).fits_broadcast else stored_df
