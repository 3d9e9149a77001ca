"""Pack tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into
groups of a few thousand, so no source or cluster of duplicates can skew a task, and each group is
packed into bins of nearly equal length.
"""

import heapq
import itertools
import math
import random
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.bpe import Vocabulary
from tillstream.llm.corpus import measure_corpus_size, text_or_empty
from tillstream.llm.runtime import map_batches, map_groups

PIECES_PER_GROUP = 2048
# Rebalancing rounds before more bins are added. Higher values trade compute for less padding.
ROUNDS_PER_WINDOW = 32

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BYTES_PER_TOKEN = 3


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 2048,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and assign its pieces to sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its `ids` as little-endian 32-bit integers, and its `sequence_id` and `offset` in
    that sequence. A sequence has no gaps and at most `capacity` tokens. Sequence ids are not
    consecutive.

    Null or empty text produces only the EOS token, and long text is split into as many pieces as
    needed. Every row is packed, including duplicates and rows with a null id. Pieces of equal
    length are ordered by id and content, so the result doesn't depend on partitioning. Other
    columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    num_rows, num_bytes = measure_corpus_size(texts)
    num_groups = max(
        1,
        math.ceil((num_rows + num_bytes / _BYTES_PER_TOKEN / capacity) / group_pieces),
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    pieces = map_batches(
        texts,
        lambda batch: _split_into_pieces(
            batch["doc_id"],
            broadcast_vocab.value.encode(batch["text"]),
            eos_id,
            capacity,
        ),
        _PIECE_SCHEMA,
    )
    bucketed = pieces.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_groups))
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return map_groups(
        bucketed, ["group"], partial(_assign_sequences, capacity=capacity), schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens` and `ids`.

    `ids` keeps its binary encoding and is padded to `capacity` unless `n_tokens` is a power of two.
    """
    hex_parts = F.sort_array(
        F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))
    )["ids"]
    num_tokens = F.sum("length")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)
    return pieces.groupBy("sequence_id").agg(
        num_tokens.alias("n_tokens"),
        F.unhex(F.concat(F.array_join(hex_parts, ""), padding)).alias("ids"),
    )


def bin_pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into as few bins as the differencing heuristic can achieve.

    Starts from a lower bound on the bin count. Each round rebalances every overfull bin against one
    with spare capacity. Bins are added if any is still overfull after `ROUNDS_PER_WINDOW` rounds.
    """
    min_bins = max(
        math.ceil(sum(lengths) / capacity), sum(2 * n > capacity for n in lengths)
    )
    bins, rng = difference(lengths, range(len(lengths)), min_bins), random.Random(0)
    for attempt in itertools.count(1):
        overfull = [i for i, (load, _) in enumerate(bins) if load > capacity]
        if not overfull:
            return [items for _, items in bins if items]
        if attempt % ROUNDS_PER_WINDOW == 0:
            excess = sum(bins[i][0] - capacity for i in overfull)
            bins += [(0, []) for _ in range(max(1, excess // (4 * capacity)))]
        weights = [max(capacity - load, 0) ** 2 for load, _ in bins]
        for source, target in zip(
            overfull, rng.choices(range(len(bins)), weights, k=len(overfull))
        ):
            rebalanced = difference(lengths, bins[source][1] + bins[target][1], 2)
            if max(rebalanced)[0] <= max(bins[source], bins[target])[0]:
                bins[source], bins[target] = rebalanced


def difference(
    lengths: list[int], items: Iterable[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Balance items across `num_bins` bins, returned as (load, items) pairs.

    Every item starts as its own partition. The two most unbalanced partitions are merged, pairing
    the fullest bin of one with the emptiest of the other, until one remains. A partition stores
    only its non-empty bins, as a heap, so the cost of a merge scales with the smaller partition.
    """
    queue = [
        (-lengths[item], item, lengths[item], [(lengths[item], [item])])
        for item in items
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        num_empty = num_bins - len(larger)
        merged = smaller[:num_empty]
        for source_load, source_items in smaller[num_empty:]:
            target_load, target_items = heapq.heappop(larger)
            merged.append((source_load + target_load, target_items + source_items))
        for merged_bin in merged:
            heapq.heappush(larger, merged_bin)
        max_load = max(max_load, other_max_load, max(merged)[0])
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return queue[0][3] if queue else []


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
):
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts), eos_id
    )
    piece_counts = token_counts // capacity + 1
    doc_idx = arrays.counts_to_run_ids(piece_counts)
    start = capacity * arrays.concat_ranges(0, piece_counts)
    doc_tokens = token_counts[doc_idx] + 1
    length = np.minimum(doc_tokens - start, capacity)
    packed = arrays.to_binary_array(token_ids, arrays.counts_to_offsets(length))
    return doc_ids.take(doc_idx), start, length, doc_tokens, packed


def _assign_sequences(pieces: pa.Table, capacity: int):
    """Give each full-length piece its own sequence and bin-pack the rest, longest first."""
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
    lengths = pieces["length"].to_numpy()
    num_full = np.count_nonzero(lengths == capacity)
    bins = bin_pack(lengths[num_full:].tolist(), capacity)
    order = np.array(
        [*range(num_full), *(num_full + item for items in bins for item in items)]
    )
    bin_idx = arrays.counts_to_run_ids([1] * num_full + [len(items) for items in bins])
    group_offsets = arrays.counts_to_offsets(lengths[order])[:-1]
    offsets = group_offsets - group_offsets[arrays.changes(bin_idx)][bin_idx]
    sequence_ids = pieces["group"][0].as_py() << 32 | bin_idx
    return *pieces.drop_columns("group").take(order).columns, sequence_ids, offsets
