"""Compare each job that can be expressed in SQL against its reference query."""

import pytest

from tests.support import assert_same_rows, append_table_file, run_sql
from tillstream import catalog, schemas
from tillstream.plans import (
    alerts_sql,
    fraud_sql,
    history_sql,
    report_sql,
    sales_sql,
    topic_sql,
)

JOBS = catalog.discover_jobs()
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (topic_sql, alerts_sql, history_sql, report_sql, sales_sql, fraud_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}


def assert_job_matches_sql(spark, data_dir, job_name):
    actual = JOBS[job_name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_QUERIES[job_name])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql_on_realistic_data(spark, shop, name):
    assert assert_job_matches_sql(spark, shop, name) > 0


@pytest.mark.usefixtures("one_file_per_batch", "split_hot_keys")
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_sql_on_dirty_out_of_order_batches_with_hot_keys_split(
    spark, messy_shop, name
):
    assert assert_job_matches_sql(spark, messy_shop, name) > 0


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_shop")
    for table in schemas.TABLE_SCHEMAS:
        append_table_file(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_shop, name):
    if name in SQL_QUERIES:
        assert_job_matches_sql(spark, empty_shop, name)
    else:
        assert JOBS[name](spark, empty_shop).collect() == []
