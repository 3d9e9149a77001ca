"""Prefix filter that prunes sets with no possible match other than their exact duplicates.

A sketch holds a set's smallest hashes: as many as a matching set may lack, plus a margin. The
smallest hashes common to two matching sets fill the margin of both sketches. A set therefore has
no match if its sketch shares fewer hashes than that with all other sketches combined, which is
true of most web text.

Each hash is shuffled as one eight-byte entry, regardless of bucket count: 32 bits of the hash, then
its set's fingerprint (`mark`). Collisions in either cause false positives, never false negatives.
"""

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays, sharing
from tillstream.llm.corpus import DOC_KEY_COLUMNS
from tillstream.llm.runtime import map_batches, map_groups, get_shuffle_partitions

FINGERPRINT_BITS = 32

_FINGERPRINT_MASK = 2**FINGERPRINT_BITS - 1


def build_sketches(texts: DataFrame, hasher: sharing.Hasher, percent: int) -> DataFrame:
    """Return each row's `DOC_KEY_COLUMNS`, set `size`, `digest` and inputs to `find_candidates`.

    Identical sets have the same digest, except that empty sets are never treated as duplicates.
    """
    schema = "id long, tag long, size long, digest binary, mark long, needed long, sketch binary"
    return map_batches(
        texts, partial(_sketch_batch, hasher=hasher, percent=percent), schema
    )


def find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the `digest` of each set that may match a different set. Stage `sketches` first."""
    num_entries = sketches.agg(F.sum(F.octet_length("sketch")) / 8).first()[0] or 0
    buckets = math.ceil(num_entries / sharing.BUCKET_HASHES)
    partition_batch = partial(
        _partition_entries,
        buckets=max(buckets, get_shuffle_partitions(sketches.sparkSession)),
    )
    bucketed_df = map_batches(
        sketches.select("mark", "sketch"),
        partition_batch,
        "bucket long, entries binary",
    )
    shared_counts = (
        map_groups(
            bucketed_df, ["bucket"], _count_shared_hashes, "mark long, found long"
        )
        .groupBy("mark")
        .agg(F.sum("found").alias("found"))
    )
    # Distinct sets with colliding fingerprints were counted as duplicates, so cannot be pruned.
    candidates = (
        sketches.groupBy("mark")
        .agg(
            F.sum("needed").alias("needed"),
            F.expr("min(digest) < max(digest) AS is_ambiguous"),
        )
        .join(shared_counts.hint("merge"), "mark", "left")
        .filter("found >= needed OR is_ambiguous")
    )
    digests = sketches.filter("size > 0").select("mark", "digest").distinct()
    return digests.join(candidates.hint("merge"), "mark", "left_semi").select("digest")


def _compute_margin(sizes: np.ndarray) -> np.ndarray:
    """Return the sketch margin. Any margin non-decreasing in set size is exact; wider prunes more."""
    return sizes // 6 + 4


def _sketch_batch(batch: pa.RecordBatch, hasher: sharing.Hasher, percent: int):
    hashes, doc_indices = sharing.get_distinct_hashes(batch["text"], hasher)
    ids, tags = (batch[name].to_numpy() for name in DOC_KEY_COLUMNS)
    sizes = np.bincount(doc_indices, minlength=len(ids))
    offsets = arrays.counts_to_offsets(sizes)
    keys = np.column_stack([ids, tags])
    digests = [
        (
            hashlib.sha256(hashes[start:end]).digest()[:16]
            if start < end
            else b"/" + key.tobytes()
        )
        for start, end, key in zip(offsets, offsets[1:], keys)
    ]
    fingerprints = [
        int.from_bytes(digest[-12:-4]) % _FINGERPRINT_MASK for digest in digests
    ]
    # The minimum overlap for a match is also the minimum size of a matching set.
    min_overlaps = (percent * sizes + 99) // 100
    prefix_lengths = np.minimum(sizes - min_overlaps + _compute_margin(sizes), sizes)
    sketches = arrays.to_binary_array(
        hashes[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
        arrays.counts_to_offsets(prefix_lengths),
    )
    return (
        ids,
        tags,
        sizes,
        digests,
        fingerprints,
        np.minimum(_compute_margin(min_overlaps), min_overlaps),
        sketches,
    )


def _partition_entries(batch: pa.RecordBatch, buckets: int):
    """Pack a batch's sketch entries by bucket.

    To limit skew, only the minimum and maximum fingerprint of each hash go to that hash's bucket.
    The remaining entries count as shared, and are bucketed by fingerprint with their hash zeroed.
    """
    hashes, counts = sharing.flatten_tokens(batch["sketch"])
    entries = hashes << FINGERPRINT_BITS | np.repeat(batch["mark"].to_numpy(), counts)
    order = np.argsort(entries)
    hashes, entries = hashes[order], entries[order]
    is_run_start = arrays.changes(hashes)
    interior = np.flatnonzero(~(is_run_start | np.roll(is_run_start, -1)))
    hashes[interior] = entries[interior] = entries[interior] & _FINGERPRINT_MASK
    bucket_ids = (arrays.mix64(hashes.view(np.uint64)) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    counts = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(counts)
    order = np.argsort(bucket_ids, kind="stable")
    return nonempty_buckets, arrays.to_binary_array(
        entries[order], arrays.counts_to_offsets(counts[nonempty_buckets])
    )


def _count_shared_hashes(parcels: pa.Table):
    """Count the hashes that each fingerprint in a bucket shares with another fingerprint."""
    entries = np.sort(sharing.flatten_tokens(parcels["entries"])[0])
    hashes = entries >> FINGERPRINT_BITS
    fingerprints = entries & _FINGERPRINT_MASK
    run_offsets = arrays.run_offsets(arrays.changes(hashes))
    is_shared = (
        fingerprints[run_offsets[:-1]] != fingerprints[run_offsets[1:] - 1]
    ) | (hashes[run_offsets[:-1]] == 0)
    return np.unique(
        fingerprints[np.repeat(is_shared, np.diff(run_offsets))], return_counts=True
    )
