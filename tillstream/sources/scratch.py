"""Materialize intermediate results on shared storage so that they survive executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import overridden
from tillstream.sources import files, sizing

CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "tidy_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tillstream-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique output path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/tillstream-run-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the innermost `tidy` block's folder, or else the shared folder."""
    return f"{_current_scratch_folder.get() or get_shared_folder(spark)}/tillstream-stage-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it on exit."""
    folder = new_scratch_path(spark)
    try:
        yield folder
    finally:
        files.remove(spark, folder)


@contextmanager
def tidy(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables created by this thread within the block.

    Job results are read lazily from these tables, so write them out before the block exits.
    """
    with scratch_folder(spark) as folder, within(folder):
        yield


@contextmanager
def within(folder: str) -> Iterator[None]:
    """Use `folder` for the intermediate tables created by this thread within the block."""
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table.

    This is more expensive than `checkpoint`, but enables column pruning in later scans and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    return stage_at(rows, new_scratch_path(rows.sparkSession))


def stage_at(rows: DataFrame, path: str, **options) -> DataFrame:
    """Stage a DataFrame at `path`, which must not exist, with the given Parquet writer options."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def make_rolling_stage(
    spark: SparkSession, stage_fn: Callable[[DataFrame, str], DataFrame] = stage_at
) -> Callable[[DataFrame], DataFrame]:
    """Return a staging function for loops that deletes the previous table after each write."""
    folder = new_scratch_path(spark)
    counter = itertools.count()

    def stage_iteration(rows: DataFrame) -> DataFrame:
        iteration = next(counter)
        staged_df = stage_fn(rows, f"{folder}/{iteration}")
        if iteration:
            files.remove(spark, f"{folder}/{iteration - 1}")
        return staged_df

    return stage_iteration


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame for reuse across writes and delete the staging table on exit.

    Prefer this to `cached` when the data is much larger than its source. A cached partition is
    read in full by one task, whereas Parquet allows column pruning and bounded split sizes.
    Within the block, the shuffle partition count scales with the size of the staging table.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        # Parquet scans can only be split at row group boundaries.
        staged_df = stage_at(
            rows, folder, **{"parquet.block.size": sizing.get_task_bytes(spark) // 4}
        )
        with overridden(
            spark, sizing.compute_partition_settings(spark, files.size(spark, folder))
        ):
            yield staged_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
