"""Track consumer offsets, filter messages by offset and compute consumer lag."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import ordered
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import KeyOrder
from tillstream.sources.scratch import stage

# Offsets are unique within a partition, so a block never has more messages than this.
BLOCK_SIZE = 65_536
# Maximum number of offset bounds in the scan filter. Above this, similar offsets share a bound.
MAX_FILTER_POSITIONS = 64


def offset_block_sql(offset_col: str) -> str:
    """Build SQL that rounds an offset down to the start of its block."""
    return f"{offset_col} - pmod({offset_col}, {BLOCK_SIZE})"


def get_committed_offsets(commits: DataFrame, reader_group: str) -> DataFrame:
    """Return a consumer group's latest (not highest) committed `next_offset` per partition."""
    latest_offset = F.max_by("next_offset", F.struct("committed_at", "next_offset"))
    group_commits = commits.filter(F.col("reader_group") == reader_group)
    return group_commits.groupBy("msg_partition").agg(
        latest_offset.alias("next_offset")
    )


def advance_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the next offset per partition after consuming `messages`."""
    new_offsets = messages.selectExpr("msg_partition", "msg_offset + 1 AS next_offset")
    by_partition = new_offsets.unionByName(positions).groupBy("msg_partition")
    return by_partition.agg(F.max("next_offset").alias("next_offset"))


def unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's messages from `next_offset` onward, or all if it has no offset."""
    return _filter_by_offsets(messages, positions, read=False)


def already_read(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the messages before their partition's `next_offset`."""
    return _filter_by_offsets(messages, positions, read=True)


def reader_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the committed offset, lag and rewind count per consumer group and partition.

    Messages are pre-aggregated by offset block to avoid scanning the topic once per group. Lag
    is the unread part of the group's current block plus all later blocks.
    """
    lag_keys = ["reader_group", "msg_partition"]
    offsets = messages.withColumn("block", F.expr(offset_block_sql("msg_offset")))
    block_stats = stage(
        offsets.groupBy("msg_partition", "block").agg(
            F.count("*").alias("pending"), F.min("arrived_at").alias("arrived_at")
        )
    )
    # Consumer groups are deployed applications, so there are few regardless of topic size.
    groups = commits.agg(F.collect_set("reader_group")).scalar()
    consumers = stage(
        block_stats.select("msg_partition")
        .distinct()
        .withColumn("groups", groups)
        .selectExpr("explode(groups) AS reader_group", "msg_partition")
        .join(_summarize_commits(commits), lag_keys, "left")
        .withColumn("own_block", F.expr(offset_block_sql("next_offset")))
    )
    unread_blocks = lookup_join(
        block_stats, consumers, ["msg_partition"], "inner"
    ).filter("own_block IS NULL OR block > own_block")
    current_block = (
        offsets.join(
            consumers.withColumnRenamed("own_block", "block"),
            ["msg_partition", "block"],
        )
        .filter("msg_offset >= next_offset")
        .selectExpr(*lag_keys, "1L AS pending", "arrived_at")
    )
    backlog = (
        current_block.unionByName(unread_blocks.select(current_block.columns))
        .groupBy(*lag_keys)
        .agg(
            F.sum("pending").alias("pending"),
            F.min("arrived_at").alias("oldest_pending_at"),
        )
    )
    return consumers.join(backlog, lag_keys, "left").selectExpr(
        *lag_keys,
        "next_offset",
        "coalesce(pending, 0) AS pending",
        "oldest_pending_at",
        "coalesce(rewinds, 0) AS rewinds",
    )


def _summarize_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset and rewind count per consumer group and partition."""
    by_consumer = KeyOrder(
        ["reader_group", "msg_partition"], ["committed_at", "next_offset"]
    )
    sliced = by_consumer.split(
        commits.distinct(), sample=ordered.sample_for_hot_keys(commits)
    )
    return (
        by_consumer.scan(sliced, previous=ordered.last_before("next_offset"))
        .groupBy(*by_consumer.keys)
        .agg(
            F.max_by("next_offset", F.struct(*by_consumer.order)).alias("next_offset"),
            F.expr("count_if(next_offset < previous) AS rewinds"),
        )
    )


def _filter_by_offsets(
    messages: DataFrame, positions: DataFrame, read: bool
) -> DataFrame:
    """Filter by offset bounds for Parquet row group pruning, joining only if bounds are shared."""
    # Safe to collect: there is one row per topic partition.
    offset_rows = sorted(positions.select("next_offset", "msg_partition").collect())
    chunk_size = max(1, math.ceil(len(offset_rows) / MAX_FILTER_POSITIONS))
    predicates = []
    for start in range(0, len(offset_rows), chunk_size):
        offsets, partitions = zip(*offset_rows[start : start + chunk_size], strict=True)
        bound = f"< {offsets[-1]}" if read else f">= {offsets[0]}"
        predicates.append(
            f"msg_partition IN ({_to_sql_list(partitions)}) AND msg_offset {bound}"
        )
    if not read:
        predicates.append(
            _exclude_partitions_sql([partition for _, partition in offset_rows])
        )
    prefiltered = messages.filter(" OR ".join(predicates) or "false")
    if chunk_size == 1:
        return prefiltered
    was_read = F.expr("coalesce(msg_offset < next_offset, false)")
    joined = lookup_join(prefiltered, stage(positions), ["msg_partition"])
    return joined.filter(was_read if read else ~was_read).drop("next_offset")


def _exclude_partitions_sql(partitions: list[int]) -> str:
    """Build a SQL predicate excluding `partitions`, using ranges if possible for data skipping."""
    if not partitions:
        return "true"
    if max(partitions) - min(partitions) < len(partitions):
        return f"msg_partition < {min(partitions)} OR msg_partition > {max(partitions)}"
    return f"msg_partition NOT IN ({_to_sql_list(partitions)})"


def _to_sql_list(values: Sequence[int]) -> str:
    return ", ".join(map(str, values))
