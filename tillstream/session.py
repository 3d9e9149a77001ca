"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# IN filters with up to this many keys are pushed down to Parquet per key, enabling page skipping.
MAX_PUSHED_KEYS = 512

# Required for correct results or for skew handling, so every reader applies them.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_KEYS),
}

# Applied only to sessions that this library starts.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Share the codegen cache across streams and size it to avoid evictions between micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings. Call this before using operators on your own DataFrames."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master and resources come from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName("tillstream")
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    context = spark.sparkContext
    if (
        context.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(context.defaultParallelism))
    return configure(spark)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
