"""Job entry points. Each takes a session and an input table directory and returns a DataFrame.

Jobs that write files also take ``output_dir``, which defaults to a new folder under the cluster's
shared folder. ``sql/<job>.sql`` holds the equivalent DuckDB query for jobs expressible in SQL.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from placetally.jobs import (
    cleaning,
    continents,
    dashboard,
    estimates,
    extraction,
    figures,
    history,
    phases,
    quality,
    reports,
    streams,
)

_MODULES = (
    phases,
    extraction,
    cleaning,
    reports,
    dashboard,
    figures,
    continents,
    quality,
    history,
    streams,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(job_name: str) -> str | None:
    """Return the DuckDB query that reproduces a job's default result, or None if there is none."""
    sql_dir = resources.files(__name__) / "sql"
    query_file = sql_dir / f"{job_name}.sql"
    if not query_file.is_file():
        return None
    shared_sql = (sql_dir / "_shared.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
