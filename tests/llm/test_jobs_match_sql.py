import duckdb
import pytest

from tests.support import assert_same_rows
from tillstream.llm import jobs, jobs_sql


@pytest.mark.parametrize("name", ["exact_duplicates", "repeated_passages"])
def test_job_matches_reference_sql(spark, small_corpus, name):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{small_corpus}/documents.parquet'"
        )
        expected = conn.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    actual = getattr(jobs, name)(spark, small_corpus).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
