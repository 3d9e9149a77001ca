"""Find the hashes each document shares with others, and their approximate document frequencies.

Most shingles and phrases in web text are unique, so deduplication operators can skip them.
Frequencies are corpus-wide. Hashes are shuffled to hash buckets and back to their documents as
packed arrays, which costs little more than eight bytes per hash.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.corpus import measure_corpus_size
from tillstream.llm.runtime import (
    Stage,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)

# A token is a hash with log2(document frequency) in the high bits, so rarer tokens sort first.
HASH_BITS = 58
HASH_MASK = 2**HASH_BITS - 1
BUCKET_HASHES = 2_000_000
MAX_HOT_HASHES = 1_000_000

# Maps a batch of texts to a flat array of hashes and the hash count per text.
Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_HOT_RANK = 31
# Sentinel hash emitted for every document, so those with no shared hashes stay in the output.
_RECEIPT = 0
_SENDER = np.dtype([("id", "<i8"), ("tag", "<i8"), ("size", "<i4"), ("count", "<i4")])
# `senders` holds document headers, each covering the next `count` entries in `hashes`.
_PARCELS = "bucket long, senders binary, hashes binary"


def shared_tokens(
    texts: DataFrame,
    hasher: Hasher,
    bytes_per_hash: float,
    stage: Stage,
    passes: int = 1,
    bucket_hashes: int = BUCKET_HASHES,
) -> DataFrame:
    """Return each document's `DOC_KEY_COLUMNS`, distinct hash count (`size`) and shared `tokens`.

    Tokens are sorted and packed; decode them with `flatten_tokens`. The bucket count scales with
    the corpus to keep about `bucket_hashes` hashes per bucket. Counting runs in `passes` passes,
    each of which rescans the texts and uses only its fraction of the shuffle space.
    """
    spark = texts.sparkSession
    num_rows, total_bytes = measure_corpus_size(texts)
    buckets = max(
        math.ceil(total_bytes / bytes_per_hash / bucket_hashes),
        get_shuffle_partitions(spark),
    )
    hot_hashes = spark.sparkContext.broadcast(
        _find_hot_hashes(texts, hasher, num_rows, bucket_hashes // 4)
    )

    def run_pass(turn: int) -> DataFrame:
        bucketed_df = map_batches(
            texts,
            lambda batch: _partition_hashes(
                batch, hasher, hot_hashes.value, buckets, turn, passes
            ),
            _PARCELS,
        )
        return map_groups(
            bucketed_df,
            ["bucket"],
            lambda group: _count_shared_hashes(group, hot_hashes.value, buckets),
            _PARCELS,
        )

    tokens_df = reduce(
        DataFrame.union, (stage(run_pass(pass_index)) for pass_index in range(passes))
    )
    return map_groups(
        tokens_df,
        ["bucket"],
        _group_tokens_by_document,
        "id long, tag long, size long, tokens binary",
    )


def flatten_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed tokens into a flat array and the token count per row."""
    data, offsets = arrays.to_byte_buffers(tokens)
    return data.view(np.int64), np.diff(offsets) // 8


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to the low bits stored in a token, avoiding the sentinel value."""
    return np.maximum(hashes & HASH_MASK, _RECEIPT + 1).view(np.int64)


def get_distinct_hashes(
    texts: pa.Array, hasher: Hasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes, concatenated, and the text index of each hash."""
    hashes, counts = hasher(texts)
    hashes = truncate_hashes(hashes)
    is_distinct = arrays.sort_runs(hashes, counts)
    return hashes[is_distinct], arrays.counts_to_run_ids(counts)[is_distinct]


def _find_hot_hashes(
    texts: DataFrame, hasher: Hasher, rows: int, min_docs: int
) -> np.ndarray:
    """Find hashes that occur in roughly `min_docs` documents or more and would skew their bucket.

    They are detected by sampling. Since they are known to be shared, they need no shuffle by hash.
    """
    if rows <= min_docs:
        return np.array([_RECEIPT])
    fraction = min(1.0, 50 / min_docs)
    sampled_hashes = map_batches(
        texts.sample(fraction, seed=0),
        lambda batch: get_distinct_hashes(batch["text"], hasher)[:1],
        "hash long",
    )
    hot_hashes = (
        sampled_hashes.groupBy("hash")
        .count()
        .where(F.col("count") >= max(2.0, fraction * min_docs))
    )
    top_hashes = (
        hot_hashes.orderBy(F.desc("count"), "hash").limit(MAX_HOT_HASHES).toArrow()
    )
    return np.append(top_hashes["hash"].to_numpy(), _RECEIPT)


def _partition_hashes(
    batch, hasher: Hasher, hot_hashes: np.ndarray, buckets: int, turn: int, passes: int
):
    """Deduplicate a batch's rows and pack the hashes for pass `turn` by bucket."""
    keys = arrays.dense_ranks(batch["id"].to_numpy(), batch["tag"].to_numpy())
    batch = batch.take(np.unique(keys, return_index=True)[1])
    hashes, doc_indices = get_distinct_hashes(batch["text"], hasher)
    docs = np.zeros(batch.num_rows, _SENDER)
    docs["id"], docs["tag"] = batch["id"].to_numpy(), batch["tag"].to_numpy()
    docs["size"] = np.bincount(doc_indices, minlength=len(docs))
    hashes = np.append(hashes, np.full(len(docs), _RECEIPT))
    doc_indices = np.append(doc_indices, np.arange(len(docs)))

    bucket_ids = hashes - hashes // buckets * buckets
    hot_indices = np.flatnonzero(np.isin(hashes, hot_hashes))
    bucket_ids[hot_indices] = _assign_document_buckets(docs, buckets)[
        doc_indices[hot_indices]
    ]
    selected = np.flatnonzero(bucket_ids * passes // buckets == turn)
    return _pack_buckets(
        bucket_ids[selected], docs, doc_indices[selected], hashes[selected]
    )


def _count_shared_hashes(parcels: pa.Table, hot_hashes: np.ndarray, buckets: int):
    """Count one bucket's hashes and emit the shared ones as tokens, bucketed by document."""
    headers, hashes = _unpack_buckets(parcels)
    sorted_hashes = np.sort(np.concatenate([hashes, hot_hashes]))
    shared_hashes, duplicate_counts = np.unique(
        sorted_hashes[~arrays.changes(sorted_hashes)], return_counts=True
    )
    ranks = np.where(
        np.isin(shared_hashes, hot_hashes),
        _HOT_RANK,
        np.log2(duplicate_counts + 1).astype(np.int64),
    )
    shared_indices = pd.Index(shared_hashes).get_indexer(hashes)
    matched = np.flatnonzero(shared_indices >= 0)
    header_indices = arrays.counts_to_run_ids(headers["count"])[matched]
    tokens = (ranks << HASH_BITS | shared_hashes)[shared_indices[matched]]
    return _pack_buckets(
        _assign_document_buckets(headers, buckets)[header_indices],
        headers,
        header_indices,
        tokens,
    )


def _group_tokens_by_document(parcels: pa.Table):
    """Group one bucket's tokens by document and drop the sentinels."""
    headers, tokens = _unpack_buckets(parcels)
    doc_indices = arrays.dense_ranks(headers["id"], headers["tag"])
    order = np.argsort(doc_indices)
    starts = arrays.counts_to_offsets(headers["count"])[order]
    counts = headers["count"][order]
    tokens = tokens[arrays.concat_ranges(starts, counts)]
    token_doc_indices = np.repeat(doc_indices[order], counts)
    counts = np.bincount(token_doc_indices)
    keep_mask = arrays.sort_runs(tokens, counts) & (tokens & HASH_MASK != _RECEIPT)
    packed = arrays.to_binary_array(
        tokens[keep_mask],
        arrays.counts_to_offsets(keep_mask)[arrays.counts_to_offsets(counts)],
    )
    docs = headers[order[arrays.changes(doc_indices[order])]]
    return *(docs[name].copy() for name in ("id", "tag", "size")), packed


def _assign_document_buckets(docs: np.ndarray, buckets: int) -> np.ndarray:
    return (
        truncate_hashes(arrays.mix64((docs["id"] ^ docs["tag"]).view(np.uint64)))
        % buckets
    )


def _pack_buckets(
    bucket_ids: np.ndarray,
    docs: np.ndarray,
    doc_indices: np.ndarray,
    hashes: np.ndarray,
):
    """Build the `_PARCELS` columns from each hash's bucket id and index into `docs`."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    doc_indices = doc_indices[order]
    doc_offsets = arrays.run_offsets(arrays.changes(bucket_ids, doc_indices))
    headers = docs[doc_indices[doc_offsets[:-1]]]
    bucket_ids = bucket_ids[doc_offsets[:-1]]
    headers["count"] = np.diff(doc_offsets)
    bucket_offsets = arrays.run_offsets(arrays.changes(bucket_ids))
    payloads = arrays.to_binary_array(headers, bucket_offsets), arrays.to_binary_array(
        hashes[order], doc_offsets[bucket_offsets]
    )
    return bucket_ids[bucket_offsets[:-1]], *payloads


def _unpack_buckets(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        arrays.to_byte_buffers(parcels["senders"])[0].view(_SENDER),
        flatten_tokens(parcels["hashes"])[0],
    )
