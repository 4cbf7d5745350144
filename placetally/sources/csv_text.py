"""Parse CSV files stored in a string column, each with its own header.

``from_csv`` needs one schema for all rows and one record per value, so records and fields are
extracted with regular expressions instead. A quote opens a quoted field only at the start of a
field, and an unterminated quoted field extends to the end of the file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from placetally.functions import ColumnOrName, as_column

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def strip_bom(content: ColumnOrName) -> Column:
    """Remove the leading byte order mark, if present."""
    content = as_column(content)
    return when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )


def extract_first_line(content: ColumnOrName) -> Column:
    """Return the first non-empty line, or '' if there is none."""
    return regexp_extract(content, "\\A\ufeff?+[\\r\\n]*+([^\\r\\n]*+)", 1)


def extract_first_record(content: ColumnOrName) -> Column:
    """Return the header record. Unlike ``extract_first_line``, this allows quoted line breaks."""
    return regexp_extract(strip_bom(content), _RECORD_PATTERN, 0)


def split_records(content: ColumnOrName) -> Column:
    """Split content into records, including the header. Drop line endings and empty lines."""
    return regexp_extract_all(strip_bom(content), lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = as_column(record)
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if that value is empty."""
    inner = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    unquoted = concat(inner, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return when(~field.isin("", '"', '""'), text)
