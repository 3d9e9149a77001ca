"""Skew-resistant window aggregates that spread hot keys across tasks.

A window partitioned by customer or transaction id is skewed by the guest account or a placeholder
id. `KeyOrder.split` detects hot keys in a sample and range-partitions their rows into slices.
`KeyOrder.scan` evaluates the window within each slice and combines the result with carry-over
values from the key's other slices. Sampling affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.sources.scratch import checkpoint

# Session config: the approximate row count at or above which a key is split.
HOT_KEY_ROWS = "spark.tillstream.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Only the most frequent keys are split. Any key past this cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLED_PER_HOT_KEY = 50
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """A per-key window function that can be evaluated in slices and then combined."""

    value: Column | str
    # Evaluates the function over an ordered window of rows or slice summaries.
    over: Callable[[Column | str, WindowSpec], Column]
    # Aggregates a slice into one summary, given the value and the sort key.
    summarise: Callable[[Column | str, Column], Column]
    # Merges the within-slice result with the carry-over from other slices, which may be null.
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum the preceding rows, returning 0 for the first row."""
    return WindowAggregate(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_frame(window)), F.lit(0)
        ),
        summarise=lambda v, _: F.sum(v),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def count_before() -> WindowAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: Column | str) -> WindowAggregate:
    """Take the minimum value over the preceding rows."""
    return WindowAggregate(
        value,
        over=lambda v, window: F.min(v).over(_preceding_frame(window)),
        summarise=lambda v, _: F.min(v),
        combine=F.least,
    )


def last_before(value: Column | str) -> WindowAggregate:
    """Take the last non-null value from the preceding rows."""
    return WindowAggregate(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda v, sort_key: F.max_by(v, F.when(F.isnotnull(v), sort_key)),
        combine=F.coalesce,
    )


def next_value(value: Column | str) -> WindowAggregate:
    """Take the next row's value, or null for the last row. Input values must not be null."""
    return WindowAggregate(
        value,
        over=lambda v, window: F.lead(v).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Return a sample just large enough to detect hot keys."""
    return rows.sample(_get_sample_fraction(rows), seed=0)


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    `sample` must come from `sample_for_hot_keys`.
    """
    key_hash = F.xxhash64(F.lit(0), *keys)
    counts = sample.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = counts.filter(
        F.col("count") >= _get_hot_key_threshold(sample) * _get_sample_fraction(sample)
    )
    hashes = [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return key_hash.isin(hashes) if hashes else None


@dataclass(frozen=True)
class KeyOrder:
    """A window partitioned by `keys` and sorted ascending by `order`, which must have no ties.

    With no keys, the whole table is one group, which is split like any hot key if large enough.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, rows: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Split hot keys into slices for one or more `scan` calls.

        Rows may be filtered and columns added between scans.

        `sample` must come from `sample_for_hot_keys` and include the key columns. Sampling the
        raw input avoids parsing or shuffling the full dataset twice.
        """
        rows = rows.drop(_SLICE)
        is_hot = find_hot_keys(
            sample_for_hot_keys(rows) if sample is None else sample, self.keys
        )
        if is_hot is None:
            return rows
        rows = checkpoint(rows)
        sliced = self.split_all(rows.filter(is_hot))
        return sliced.unionByName(rows.filter(~is_hot), allowMissingColumns=True)

    def split_all(self, rows: DataFrame) -> DataFrame:
        """Split all rows into slices, treating every key as hot."""
        # Spark resamples range boundaries for each plan, so checkpoint to keep the slices stable.
        return checkpoint(
            self._in_ranges(rows).withColumn(_SLICE, F.spark_partition_id())
        )

    def scan(self, rows: DataFrame, **columns: WindowAggregate) -> DataFrame:
        """Add window aggregate columns to rows prepared by `split`."""
        if _SLICE not in rows.columns:
            return self._within(rows, self.keys, columns)
        slice_keys = [*self.keys, _SLICE]
        partials = self._within(rows, slice_keys, columns)
        # Safe to broadcast: at most one row per hot key plus one per range partition.
        joined = lookup_join(
            partials, F.broadcast(self._carries(rows, columns)), slice_keys
        )
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, agg in columns.items()
        }
        return joined.withColumns(combined_cols).drop("_carried")

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            # The table can be any size, so let AQE choose the partition count.
            return rows.repartitionByRange(*self.order)
        # Use several ranges per core, as the window's hash partitioning spreads them unevenly.
        spark = rows.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
        return rows.repartitionByRange(num_ranges, *self.keys, *self.order)

    def _within(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        columns: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return rows.withColumns(
            {name: agg.over(agg.value, window) for name, agg in columns.items()}
        )

    def _carries(
        self, rows: DataFrame, columns: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each hot-key slice's carry-over values from the key's other slices."""
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        summaries, carry_cols = [], []
        for name, agg in columns.items():
            summaries.append(agg.summarise(agg.value, sort_key).alias(name))
            carry_cols.append(agg.over(name, slice_window).alias(name))
        by_slice = (
            rows.filter(F.isnotnull(_SLICE)).groupBy(*self.keys, _SLICE).agg(*summaries)
        )
        return by_slice.select(
            *self.keys, _SLICE, F.struct(*carry_cols).alias("_carried")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def _get_sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLED_PER_HOT_KEY / _get_hot_key_threshold(rows))
