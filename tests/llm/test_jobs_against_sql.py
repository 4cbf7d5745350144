import duckdb
import pytest

from placetally.llm import jobs
from tests.helpers import as_tuples, assert_rows_equal

JOBS = [
    jobs.benchmark_contamination,
    jobs.near_duplicate_components,
    jobs.quality_rule_verdicts,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(jobs.equivalent_sql(job.__name__)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(as_tuples(actual), as_tuples(expected))
