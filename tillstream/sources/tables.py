"""Batch and streaming readers for Parquet tables with declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.session import configure
from tillstream.sources import files

# Session setting: maximum input bytes per micro-batch. A backlog is split across batches.
BATCH_BYTES = "spark.tillstream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return configure(spark).read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A single file yields one micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = configure(spark).readStream.schema(schema)
    reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES, str(DEFAULT_BATCH_BYTES))
    )
    # By default Spark ignores files a week older than the newest; raise the limit to keep them.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.TABLE_SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.TABLE_SCHEMAS` as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def spread(df: DataFrame, key: str, batch_scan: DataFrame | None = None) -> DataFrame:
    """Repartition a file scan that uses at most half the cores, to parallelize expensive parsing.

    Larger scans are returned unchanged. For a stream, `batch_scan` is a batch read of its files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if batch_scan is None else batch_scan).rdd.getNumPartitions()
    return df.repartition(num_cores, key) if 2 * num_partitions <= num_cores else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history dump, repartitioning it for parsing if needed."""
    return spread(read_table(spark, data_dir, "transacoes"), "doc_no")
