"""Helpers for running Arrow UDFs in Spark tasks and materialising intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib.resources import files as package_files
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.session import configure, overridden
from tillstream.sources import files
from tillstream.sources.scratch import (
    scratch_folder,
    new_scratch_path,
    get_shared_folder,
    stage_at,
)

# A task holds dozens of batch-length arrays, so batches are capped in bytes to bound memory use.
BATCH_BYTES = 2 * 2**20

Stage = Callable[..., DataFrame]

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_contexts_with_library = WeakSet()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields its results as plain sequences of columns."""
    schema, arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each record batch to produce the columns of `schema`."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to the columns of `schema`. The caller must keep group sizes bounded."""
    schema, arrow_schema = _prepare_arrow_udf(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep(rows: DataFrame, **options) -> DataFrame:
    """Materialise `rows` as a table in the shared folder, for a result that is read later."""
    return write_table(rows, new_scratch_path(rows.sparkSession), **options)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `keep` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows, **options: write_table(
            rows, f"{folder}/{uuid4().hex}", **options
        )


def write_table(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write a new table and read it back, cleaning up the shuffle files used to produce it."""
    with overridden(configure(rows.sparkSession), _DROP_SHUFFLE_FILES):
        return stage_at(rows, path, compression="zstd", **options)


def ensure_deterministic_order(rows: DataFrame, stage: Stage) -> DataFrame:
    """Return a DataFrame whose row order is stable across task retries.

    A file scan is returned unchanged. Rows from a shuffle or from another source are staged.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return rows if rows.inputFiles() and "Exchange" not in plan else stage(rows)


def _prepare_arrow_udf(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return schema, to_arrow_schema(schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library as a zip so tasks can import it on executors where it isn't installed."""
    buffer = io.BytesIO()
    pending = [("tillstream", package_files("tillstream"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    # Executors that join later also fetch the archive, so it must survive any scratch cleanup.
    path = f"{get_shared_folder(spark)}/tillstream-library-{uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
