"""Scale partition counts with table size to keep the input per task bounded."""

import math

from pyspark.sql import SparkSession

# Session setting: target bytes of Parquet input per partition.
TASK_BYTES_KEY = "spark.tillstream.bytesPerTask"
DEFAULT_TASK_BYTES = 32 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES)))


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    return math.ceil(size_bytes / get_task_bytes(spark))


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalesces small partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or shuffle_partitions)


def compute_partition_settings(spark: SparkSession, size_bytes: int) -> dict[str, str]:
    """Return overrides for the partition counts that are too low for a table of `size_bytes`."""
    scan_partitions = (
        spark.conf.get(_SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    current_counts = {
        _INITIAL_PARTITIONS_KEY: get_initial_partitions(spark),
        _SCAN_PARTITIONS_KEY: int(scan_partitions),
    }
    num_tasks = estimate_task_count(spark, size_bytes)
    return {
        name: str(num_tasks)
        for name, count in current_counts.items()
        if count < num_tasks
    }
