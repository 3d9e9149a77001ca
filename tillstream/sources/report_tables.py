"""Parquet and JDBC backends for the revenue report table.

Both create the table on the first upsert. Upserts are atomic and never delete rows, so a category
without sales retains its previous metrics.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.sources.store import Store

_SQL_TYPES = {
    "categoria": "VARCHAR(100)",
    "total_faturado": "NUMERIC(14,2)",
    "qtd_transacoes": "INTEGER",
    "atualizado_em": "TIMESTAMP",
}


class ParquetReport(Store):
    """Parquet report table. Reads are frequent, so each upsert rewrites it as a single commit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.REPORT_SCHEMA)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        if self.exists():
            rows = rows.unionByName(self.read().join(rows, "categoria", "left_anti"))
        self.replace(rows.hint("rebalance"))


@dataclass
class JdbcReport:
    """JDBC report table. Requires standard MERGE support; `properties` holds the credentials."""

    spark: SparkSession
    url: str
    table: str = "faturamento_por_categoria"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema, _, table_name = normalize_case(self.table).rpartition(".")
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), table_name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table_name:
                    return True
            return False

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], schemas.REPORT_SCHEMA)
        reader = self.spark.read.option("preferTimestampNTZ", "true")
        df = reader.jdbc(self.url, self.table, properties=dict(self.properties))
        return df.selectExpr(*(f"{name} AS {name}" for name in _SQL_TYPES))

    def upsert(self, rows: DataFrame) -> None:
        """Write rows to a staging table from the executors, then upsert with a single MERGE."""
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        with self._connection() as connection:
            execute_sql = connection.createStatement().execute
            if connection.getMetaData().storesUpperCaseIdentifiers():
                rows = rows.toDF(*map(str.upper, rows.columns))
            execute_sql(_create_sql(staging_table))
            try:
                rows.write.jdbc(
                    self.url, staging_table, "append", dict(self.properties)
                )
                if not self.exists():
                    execute_sql(_create_sql(self.table))
                execute_sql(_merge_sql(self.table, staging_table))
            finally:
                execute_sql(f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator:
        """Connect via Spark's JDBC connection factory, which also finds drivers from --jars."""
        jvm = self.spark._jvm
        settings = {**self.properties, "url": self.url, "dbtable": self.table}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            yield connection


ReportTable = ParquetReport | JdbcReport


def _create_sql(table: str) -> str:
    columns = ", ".join(
        f"{name} {sql_type} NOT NULL" for name, sql_type in _SQL_TYPES.items()
    )
    return f"CREATE TABLE {table} ({columns}, PRIMARY KEY (categoria))"


def _merge_sql(target_table: str, staging_table: str) -> str:
    key, *value_columns = _SQL_TYPES
    return f"""
        MERGE INTO {target_table} kept USING {staging_table} fresh ON kept.{key} = fresh.{key}
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{name} = fresh.{name}" for name in value_columns)}
        WHEN NOT MATCHED THEN INSERT ({", ".join(_SQL_TYPES)})
            VALUES ({", ".join(f"fresh.{name}" for name in _SQL_TYPES)})"""
