"""Build small input tables, run SQL over them and compare results."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillstream import schemas

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DECIMAL(14,2)": pa.decimal128(14, 2),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_message(
    offset: int,
    value,
    seconds: float | None = None,
    partition: int = 0,
    key: str | None = None,
) -> tuple:
    """Build a topic row, serializing a dict value as JSON.

    The arrival time defaults to `offset` seconds after `BASE_TIMESTAMP`.
    """
    if isinstance(value, dict):
        value = json.dumps(value, ensure_ascii=False)
    payload = value.encode() if isinstance(value, str) else value
    return (
        offset,
        partition,
        key,
        payload,
        timestamp_at(offset if seconds is None else seconds),
    )


def feed(values: Iterable) -> list[tuple]:
    """Build topic rows in a single partition, with offsets starting at 1."""
    return [make_message(offset, value) for offset, value in enumerate(values, 1)]


def make_sale(id_transacao, **fields) -> dict:
    return {"id_transacao": id_transacao, **fields}


def to_arrow(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = (
        column.split() for column in schemas.TABLE_SCHEMAS[table_name].split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_input_df(spark, table_name: str, rows: Sequence[tuple]):
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        to_arrow(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def append_table_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> str:
    """Append a Parquet file to a table in `folder`. Streams read the files in append order."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file first: running streams ignore it, so they never read a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(to_arrow(table_name, rows), temp_path)
    os.utime(temp_path, (BASE_TIMESTAMP.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:04d}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def collect_tuples(data) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, in row order and with UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that tables or lists of tuples match, ignoring row order and float rounding error."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, operator: str, metric_name: str) -> int:
    """Sum a metric across matching plan operators. The DataFrame must already have been executed."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(operator):
            total += node.metrics().apply(metric_name).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [
        value.replace(tzinfo=None) for value in row if isinstance(value, datetime)
    ]
    return (
        exact_values,
        timestamps,
        [value for value in row if isinstance(value, float)],
    )
