"""A date-partitioned table in which each export replaces only the partitions it contains.

Each export is a folder `export_no=N` with one partition per day. Each partition is read from the
latest complete export containing it, so a failed export has no effect and no file is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.session import configure
from tillstream.sources import files
from tillstream.sources.store import is_complete, write_complete

_EXPORT_PARTITION_PREFIX = "export_no="


def export_daily_partitions(df: DataFrame, path: str, date_col: str) -> None:
    """Replace the partitions for the dates in `date_col`. Null dates get their own partition."""
    export_number = max(_list_export_numbers(df.sparkSession, path), default=0) + 1
    write_complete(df, f"{path}/{_EXPORT_PARTITION_PREFIX}{export_number}", [date_col])


def read_daily_partitions(
    spark: SparkSession, path: str, date_col: str, schema: str | StructType
) -> DataFrame:
    """Read the latest complete version of each daily partition."""
    latest_paths = {}
    for export_number in sorted(_list_export_numbers(spark, path)):
        export_path = f"{path}/{_EXPORT_PARTITION_PREFIX}{export_number}"
        if is_complete(spark, export_path):
            partitions = [
                name
                for name in files.children(spark, export_path)
                if name.startswith(f"{date_col}=")
            ]
            latest_paths.update({name: f"{export_path}/{name}" for name in partitions})
    if not latest_paths:
        return spark.createDataFrame([], schema)
    reader = configure(spark).read.schema(schema).option("basePath", path)
    return reader.parquet(*latest_paths.values()).drop("export_no")


def _list_export_numbers(spark: SparkSession, path: str) -> list[int]:
    names = files.children(spark, path)
    return [
        int(name.removeprefix(_EXPORT_PARTITION_PREFIX))
        for name in names
        if name.startswith(_EXPORT_PARTITION_PREFIX)
    ]
