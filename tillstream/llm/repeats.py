"""Shared logic for the two passage-level deduplication methods.

Both split documents into fragments: a few consecutive windows packed as one string, under a key
shared by every occurrence of those windows. This module shuffles the fragments by key, finds the
windows that have an earlier occurrence, and removes them from the texts.

A passage may appear in a third of all documents, so no step holds all fragments of a key. Identical
fragments within a batch are deduplicated before the shuffle, hot keys are salted, and tasks process
rows in bounded chunks. A chunk that holds only part of a key deduplicates locally, and forwards its
first occurrence of each window to a second, much smaller pass.

A fragment's partition depends on the others in its batch, so a retried task must form the same
batches. Fragments are therefore built from rows in a deterministic order, as produced by a file
scan or a sort-merge join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_results,
    bind_once,
    text_or_empty,
)
from tillstream.llm.runtime import Stage, keep, map_partitions, get_shuffle_partitions

# `start` and `end` are byte offsets in the document. A null `packed` marks a known repeat.
FRAGMENTS = "key long, id long, tag long, start int, end int, packed binary"
CHUNK_BYTES = 2 * 2**20
MAX_HOT_KEYS = 100_000
SAMPLE_FRACTION = 0.01


class Windows(NamedTuple):
    """Ordered byte ranges within fragments. Windows share a label if and only if they are equal."""

    fragment: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


@dataclass(frozen=True)
class MatchStrategy:
    """Defines when two windows are equal and which occurrence takes precedence."""

    label: Callable[[pa.Array], Windows]
    # Normalises equal windows to the same bytes, for the second pass.
    canonical: Callable[[Column], Column]
    # Whether repeats within a document count, or only repeats of a document with a lower id.
    within_documents: bool


def pack_fragments(
    batch: pa.RecordBatch,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    within_documents: bool,
):
    """Build the `FRAGMENTS` columns from ascending byte ranges of a batch's concatenated texts."""
    data, offsets = arrays.to_byte_buffers(batch["text"])
    ids = batch["id"].to_numpy()
    tags = batch["tag"].to_numpy()
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    packed = arrays.copy_slices(data, starts, ends)
    starts, ends = starts - offsets[doc_idx], ends - offsets[doc_idx]

    if within_documents:
        precedence = arrays.dense_ranks(ids, tags)[doc_idx] << 32 | starts
    else:
        precedence = ids[doc_idx]
    is_repeat = _has_earlier_occurrence(
        packed.dictionary_encode().indices.to_numpy(), precedence
    )
    repeat_ranges = _merge_sorted_ranges(
        doc_idx[is_repeat], starts[is_repeat], ends[is_repeat]
    )
    repeat_keys = arrays.mix64(
        (ids[repeat_ranges[0]] + (repeat_ranges[1] << 32)).view(np.uint64)
    )
    doc_idx, starts, ends = (
        np.concatenate([values[~is_repeat], repeat_values])
        for values, repeat_values in zip((doc_idx, starts, ends), repeat_ranges)
    )
    return (
        np.concatenate([keys[~is_repeat], repeat_keys]).view(np.int64),
        *(ids[doc_idx], tags[doc_idx], starts, ends),
        pa.concat_arrays(
            [packed.filter(~is_repeat), pa.nulls(len(repeat_keys), packed.type)]
        ),
    )


def find_repeated_spans(
    shards: list[DataFrame],
    sample: DataFrame,
    strategy: MatchStrategy,
    stage: Stage,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return, per `DOC_KEY_COLUMNS`, the merged byte `spans` of windows that occurred earlier.

    `shards` are fragment tables with disjoint keys, shuffled one at a time. The fragments in
    `sample` are used only to detect which keys to salt.
    """
    hot_keys = F.broadcast(
        stage(_find_hot_keys(stage(sample.groupBy("key").count()), len(shards)))
    )

    def find_shard_repeats(fragments: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), F.col("salts"))
        partitioned = (
            fragments.join(hot_keys, "key", "left")
            .repartition(F.col("key"), salt)
            .sortWithinPartitions("key")
        )
        return stage(
            map_partitions(
                partitioned,
                lambda batches: (
                    _find_chunk_repeats(*chunk, strategy)
                    for chunk in _iter_chunks(batches, chunk_bytes)
                ),
                "id long, tag long, start int, end int, window binary",
            )
        )

    first_pass = reduce(DataFrame.union, map(find_shard_repeats, shards))
    order_columns = [*DOC_KEY_COLUMNS, "start"] if strategy.within_documents else ["id"]
    rank = F.rank().over(
        Window.partitionBy(strategy.canonical(F.col("window"))).orderBy(*order_columns)
    )
    second_pass_repeats = (
        first_pass.filter("window IS NOT NULL")
        .withColumn("rank", rank)
        .filter("rank > 1")
    )
    repeats = first_pass.filter("window IS NULL").union(
        second_pass_repeats.drop("rank")
    )
    ranges = F.collect_set(F.struct("start", "end"))
    return keep(
        repeats.groupBy(*DOC_KEY_COLUMNS).agg(_merge_ranges(ranges).alias("spans"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each `row` with its `spans`, and the text bytes outside those spans as `kept`."""
    text = text_or_empty("row.text").cast("binary")
    removed_spans = F.col("spans")

    def strip_spans(data: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(removed_spans["end"], 0),
            F.array_append(removed_spans["start"], F.octet_length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    return join_results(docs, spans).select(
        "row",
        F.when(removed_spans.isNull(), text)
        .otherwise(bind_once(text, strip_spans))
        .alias("kept"),
        F.coalesce(removed_spans, F.array()).alias("spans"),
    )


def _find_hot_keys(key_counts: DataFrame, num_shards: int) -> DataFrame:
    """Return the keys that would fill over half a partition, with enough `salts` to avoid that."""
    total = key_counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        8.0, total / (2 * num_shards * get_shuffle_partitions(key_counts.sparkSession))
    )
    hot_keys = (
        key_counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select("key", F.ceil(F.col("count") / threshold).alias("salts"))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup key-sorted rows into chunks, yielding each with the keys split across chunks."""
    pending, split_keys = None, []
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        keys = rows["key"].to_numpy()
        end = keys.searchsorted(keys[-1])
        if rows.slice(end).nbytes > chunk_bytes:
            end = len(keys)
            split_keys = [*split_keys[-1:], keys[-1]]
        if end:
            yield rows.slice(0, end), split_keys
        pending = rows.slice(end)
    if pending:
        yield pending, split_keys


def _find_chunk_repeats(
    chunk: pa.Table, split_keys: list[int], strategy: MatchStrategy
):
    """Return the confirmed repeat ranges, followed by candidate windows for the second pass."""
    keys = chunk["key"].to_numpy()
    is_packed = chunk["packed"].is_valid().to_numpy()
    is_partial = chunk["salts"].is_valid().to_numpy() | np.isin(keys, split_keys)
    is_run_start = arrays.changes(keys)
    is_singleton = is_run_start & np.append(is_run_start[1:], True)
    repeat_rows = np.flatnonzero(~is_packed)
    candidate_rows = np.flatnonzero(is_packed & (is_partial | ~is_singleton))
    ids, tags, starts, ends = (
        chunk[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start", "end")
    )

    packed = chunk["packed"].take(candidate_rows).combine_chunks()
    fragment_idx, start, end, labels = strategy.label(packed)
    if strategy.within_documents:
        precedence = (
            arrays.dense_ranks(
                ids[candidate_rows], tags[candidate_rows], starts[candidate_rows]
            )[fragment_idx]
            << 32
            | start
        )
    else:
        precedence = ids[candidate_rows][fragment_idx]
    is_repeat = _has_earlier_occurrence(labels, precedence)
    unresolved = np.flatnonzero(~is_repeat & is_partial[candidate_rows][fragment_idx])
    data, offsets = arrays.to_byte_buffers(packed)
    base_offsets = offsets[fragment_idx[unresolved]]
    windows = arrays.copy_slices(
        data, base_offsets + start[unresolved], base_offsets + end[unresolved]
    )

    repeat_ranges = _merge_sorted_ranges(
        fragment_idx[is_repeat], start[is_repeat], end[is_repeat]
    )
    fragment_idx, start, end = (
        np.concatenate([repeat_values, values[unresolved]])
        for repeat_values, values in zip(repeat_ranges, (fragment_idx, start, end))
    )
    row_idx = candidate_rows[fragment_idx]
    return (
        np.concatenate([ids[repeat_rows], ids[row_idx]]),
        np.concatenate([tags[repeat_rows], tags[row_idx]]),
        np.concatenate([starts[repeat_rows], starts[row_idx] + start]),
        np.concatenate([ends[repeat_rows], starts[row_idx] + end]),
        pa.concat_arrays(
            [pa.nulls(len(repeat_rows) + len(repeat_ranges[0]), windows.type), windows]
        ),
    )


def _has_earlier_occurrence(labels: np.ndarray, precedence: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose label has a strictly earlier occurrence."""
    earliest = np.full(labels.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, labels, precedence)
    return precedence > earliest[labels]


def _merge_sorted_ranges(group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Merge overlapping or adjacent ranges within each group. Input must be sorted ascending."""
    is_run_start = arrays.changes(group_ids)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    run_offsets = arrays.run_offsets(is_run_start)
    return (
        group_ids[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        ends[run_offsets[1:] - 1],
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    With starts and ends sorted separately, there is a gap wherever an end precedes the next start.
    """
    starts = F.sort_array(ranges["start"])
    ends = F.sort_array(ranges["end"])
    candidate_gaps = F.zip_with(
        F.array_prepend(ends, F.lit(None).cast("int")),
        starts,
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )
    return bind_once(
        F.filter(
            candidate_gaps,
            lambda gap: F.coalesce(gap["end"] < gap["start"], F.lit(True)),
        ),
        lambda gaps: F.zip_with(
            F.array_compact(gaps["start"]),
            F.array_compact(gaps["end"]),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        ),
    )
