"""Column expressions that use only built-in Spark functions and never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column
