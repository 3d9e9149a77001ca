"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import MAX_PUSHED_KEYS

# About 64 MB of hashes.
MAX_BROADCAST_KEYS = 8_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise
    splits the skewed partitions of `rows`. It cannot split a join that reuses the partitioning of
    an aggregate on the same key; null-safe keys hash differently, which also prevents that reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a large table to rows matching the single-column `keys`.

    Small key sets use predicate pushdown, which reads one page per key from a store sorted by that
    key. Larger sets, up to `MAX_BROADCAST_KEYS`, use `filter_by_key_hash` to scan the table without
    shuffling it. Beyond that, the filter falls back to a regular semi-join.
    """
    (key,) = keys.columns
    key_count = keys.count()
    if key_count <= MAX_PUSHED_KEYS:
        values = {value for (value,) in keys.collect()}
        matches_key = F.col(key).isin(sorted(values - {None}))
        return lambda table: table.filter(
            matches_key | F.isnull(key) if None in values else matches_key
        )
    if key_count <= MAX_BROADCAST_KEYS:
        return lambda table: filter_by_key_hash(table, keys, "left_semi")
    return lambda table: lookup_join(table, keys.distinct(), [key], "left_semi")


def filter_by_key_hash(table: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `table` to the broadcast hashes of at most `MAX_BROADCAST_KEYS` keys.

    Hash collisions cause false positives: all rows of a colliding key count as matches.
    """
    key_hash = F.xxhash64(*keys.columns)
    broadcast_hashes = F.broadcast(keys.select(key_hash.alias("_wanted")))
    return table.join(broadcast_hashes, key_hash == F.col("_wanted"), how)
