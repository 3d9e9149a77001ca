"""Merge-on-read upserts on plain Parquet.

Each write creates a new folder, a *commit*, that becomes visible once Spark marks it complete.
Writes are therefore atomic and isolated from readers, and the cost of an upsert depends on its
input size rather than the table size. A store's `merge` function is a regular aggregation that
reduces rows from multiple commits to one per key.

A store supports one writer at a time. Old commits are retained unless their writer deletes them;
`list_superseded_folders` returns the folders that a retention policy can remove.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.operators import joins
from tillstream.session import configure
from tillstream.sources import files, sizing

# At this many commits, a store compacts its newest ones before adding another.
MAX_COMMITS = 24
# Rows per Parquet page. In a key-sorted store, a lookup reads about one page per key per file.
PAGE_ROWS = 1024

_COMMIT_NAME = re.compile(r"(\d+)-(\d+)\.([\w-]+)\.\w+")


class Commit(NamedTuple):
    """A folder holding the result of the writes with sequence numbers `first` through `last`."""

    first: int
    last: int
    label: str
    path: str

    def rivals(self, other: "Commit") -> bool:
        """Return whether the commits conflict: same sequence range but different labels."""
        return (self.first, self.last) == (
            other.first,
            other.last,
        ) and self.label != other.label


class Store:
    """A Parquet table updated through atomic commits.

    `key` is a grouping column of `merge`. If set, files are sorted by it and written with Parquet
    bloom filters, and reads can merge only the keys present in recent commits.
    `unique` declares one row per key in each commit, so repartitioning by key does not cause skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        unique: bool = False,
    ):
        self.spark = configure(spark)
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self.partition_by = partition_by
        self.key = key
        self.unique = unique
        self._own_folders: list[str] = []

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        return list_current_commits(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.commits())

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has the given label."""
        return any(commit.label == label for commit in self.commits()[-1:])

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table has never been written."""
        commits = self.commits()
        if len(commits) <= 1:
            return self.scan(commits)
        if not self._is_mostly_untouched(commits):
            return self._merged(commits)
        base_df = self.scan(commits[:1])
        delta_df = self.scan(commits[1:])
        keys = delta_df.select(self.key)
        merged_df = self.merge(
            joins.filter_by_key_hash(base_df, keys, "left_semi").unionByName(delta_df)
        )
        return merged_df.unionByName(
            joins.filter_by_key_hash(base_df, keys, "left_anti").select(
                merged_df.columns
            )
        )

    def latest_write(self) -> DataFrame:
        """Read the latest upsert's rows. Only `compact` can rewrite them before the next upsert."""
        latest_commit = self.commits()[-1]
        if latest_commit.first != latest_commit.last:
            raise RuntimeError(f"{self.path} was compacted in the middle of a batch")
        return self.scan([latest_commit])

    def before_latest_write(self) -> DataFrame | None:
        """Return the unmerged rows of all commits before the latest, or None if there are none."""
        earlier_commits = self.commits()[:-1]
        return self.scan(earlier_commits) if earlier_commits else None

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits without merging them."""
        if not commits:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_columns)
        reader = self.spark.read.schema(self.schema)
        paths = [commit.path for commit in commits]
        if not self.partition_by:
            return reader.parquet(*paths)
        commit_dfs = [reader.parquet(path).select(self.schema.names) for path in paths]
        return reduce(DataFrame.unionByName, commit_dfs)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Merge rows into the table. Retrying with the latest commit's label is a no-op."""
        self.add(self.merge(rows), label)

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert rows that are already unique by key, avoiding a shuffle."""
        commits = self.commits()
        if commits and commits[-1].label == label:
            return
        if len(commits) >= MAX_COMMITS:
            # Skip the base commit: it holds most of the data, so only `compact` rewrites it.
            self._fold(self._newest_of_similar_size(commits[1:]))
        sequence_number = commits[-1].last + 1 if commits else 1
        self._write(rows, sequence_number, sequence_number, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        commits = self.commits()
        self._write(rows, 1, commits[-1].last + 1 if commits else 1, label)

    def compact(self) -> None:
        """Compact all commits into one so that reads do not need to merge."""
        commits = self.commits()
        if len(commits) > 1:
            self._fold(commits)

    def discard_own(self, num_retained: int) -> None:
        """Delete superseded folders written by this instance, except the `num_retained` newest.

        Those are retained for readers that may still be using them.
        """
        superseded = set(list_superseded_folders(self.spark, self.path))
        candidates = [folder for folder in self._own_folders if folder in superseded]
        for folder in candidates[: max(len(candidates) - num_retained, 0)]:
            files.remove(self.spark, folder)
            self._own_folders.remove(folder)

    def _merged(self, commits: list[Commit]) -> DataFrame:
        """Merge commits, repartitioning a `unique` store if the session has too few partitions."""
        rows = self.scan(commits)
        if self.unique:
            size_bytes = sum(files.size(self.spark, commit.path) for commit in commits)
            num_tasks = sizing.estimate_task_count(self.spark, size_bytes)
            if num_tasks > sizing.get_initial_partitions(self.spark):
                rows = rows.repartition(num_tasks, self.key)
        return self.merge(rows)

    def _is_mostly_untouched(self, commits: list[Commit]) -> bool:
        """Return whether the base commit dominates in size and the delta keys can be broadcast."""
        if self.key is None:
            return False
        base_size, *delta_sizes = (
            files.size(self.spark, commit.path) for commit in commits
        )
        is_base_dominant = base_size > 2 * sum(delta_sizes)
        return (
            is_base_dominant
            and self.scan(commits[1:]).count() <= joins.MAX_BROADCAST_KEYS
        )

    def _newest_of_similar_size(self, commits: list[Commit]) -> list[Commit]:
        """Select the commits to compact.

        Start at the first commit no larger than all newer ones combined, or else take the last two.
        """
        sizes = [files.size(self.spark, commit.path) for commit in commits]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return commits[next(start_indices, -2) :]

    def _fold(self, commits: list[Commit]) -> None:
        oldest, newest = commits[0], commits[-1]
        self._write(self._merged(commits), oldest.first, newest.last, newest.label)

    def _write(self, rows: DataFrame, first: int, last: int, label: str | None) -> None:
        name = f"{first:08d}-{last:08d}.{label or 'write'}.{uuid4().hex[:8]}"
        write_complete(
            rows.to(self.schema), f"{self.path}/{name}", self.partition_by, self.key
        )
        self._own_folders.append(f"{self.path}/{name}")


class KeyedStore(Store):
    """A store with last-write-wins semantics per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, f"{schema}, revision BIGINT", self._latest, key=keys[0]
        )
        self.keys = keys

    def read(self) -> DataFrame:
        return super().read().drop("revision")

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or overwrite by key. The rows must have distinct keys."""
        self.add(rows, label)

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*rows.columns), "revision")
        return rows.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")

    def _write(self, rows: DataFrame, first: int, last: int, label: str | None) -> None:
        super()._write(rows.withColumn("revision", F.lit(last)), first, last, label)


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows as a new version of the table at `path` and read that version back."""
    table = Store(rows.sparkSession, path, rows.schema, partition_by=partition_by)
    table.replace(rows)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by `save`."""
    commits = list_current_commits(spark, path)
    if len(commits) != 1:
        raise ValueError(
            f"{path} holds {len(commits)} current commits, not one saved table"
        )
    return configure(spark).read.parquet(commits[0].path)


def write_complete(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    key: str | None = None,
) -> None:
    """Write Parquet to a new folder, followed by the `_SUCCESS` marker that `is_complete` checks."""
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
    if key:
        rows = rows.sortWithinPartitions(key)
        options["parquet.page.row.count.limit"] = PAGE_ROWS
        options[f"parquet.bloom.filter.enabled#{key}"] = True
        options["parquet.bloom.filter.adaptive.enabled"] = True
    rows.write.options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/_SUCCESS")


def list_current_commits(spark: SparkSession, path: str) -> list[Commit]:
    """Return the complete commits under `path` that have not been superseded, oldest first."""
    current: list[Commit] = []
    for commit in sorted(
        _list_all_commits(spark, path), key=lambda c: (-c.last, c.first, c.path)
    ):
        if not current or commit.last < current[0].first:
            if is_complete(spark, commit.path):
                current.insert(0, commit)
        elif commit.rivals(current[0]) and is_complete(spark, commit.path):
            raise RuntimeError(
                f"Two writers collided: {commit.path} and {current[0].path}"
            )
    return current


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the replaced, compacted or aborted commit folders that new readers do not need."""
    current = list_current_commits(spark, path)
    return sorted(
        commit.path
        for commit in _list_all_commits(spark, path)
        if commit not in current
        and any(
            active.first <= commit.first and commit.last <= active.last
            for active in current
        )
    )


def _list_all_commits(spark: SparkSession, path: str) -> list[Commit]:
    matches = filter(None, map(_COMMIT_NAME.fullmatch, files.children(spark, path)))
    return [
        Commit(int(match[1]), int(match[2]), match[3], f"{path}/{match[0]}")
        for match in matches
    ]
