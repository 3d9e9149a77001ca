"""Exact BM25 top-k search over a sharded inverted index.

Each shard is one row holding the posting lists of several thousand documents from one partition,
so frequent terms cause no skew. Queries are indexed in the same format, in blocks. Blocks are
cross joined with shards, and each pair runs block-max WAND with corpus-wide statistics, so scores
are comparable across shards and merge exactly. `partition_documents` reduces the number and cost
of these pairs.

Shards are searched in waves, each four times larger than the last. The current k-th score is the
next wave's initial threshold, so later shards prune more and emit few hits per query and wave.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.corpus import NULL_ID_SENTINEL, select_keyed_texts
from tillstream.llm.runtime import keep, map_batches, map_partitions, staging
from tillstream.llm.wand import Shard
from tillstream.operators.joins import lookup_join

SHARD_DOCS = 16384
SHARD_BYTES = 32 * 2**20

# `terms` is space-delimited. The other binary columns are packed arrays: `counts` is the number of
# postings per term, and each posting has a shard-local document index and a term frequency.
INDEX = (
    "ids array<long>, lengths array<long>, terms binary, counts binary, docs binary,"
    " frequencies binary, wave int"
)

# Query blocks per task. Each task deserializes a shard once and reuses it for all its blocks.
_BLOCKS_PER_TASK = 4
# `sizes` is the number of `asked` entries per query. Each entry indexes `terms` and `weights`.
_BLOCKS = "block long, ids array<long>, terms binary, sizes binary, asked binary, weights binary"
_HITS = "block long, slot long, query_id long, doc_id long, score double"
_NOT_A_TERM = r"[^\pL\pM\pN]+"
# Tokenizing uses many times the input size in memory, so process shards in chunks of this size.
_SPLIT_BYTES = 5 * 2**20
# Target partition size as a fraction of shard capacity, leaving headroom for random variation.
_FILL = 0.95
# The product of these bounds the number of cluster keys, regardless of corpus size.
_WORD_BINS, _SIZE_CLASSES = 256, 96


def partition_documents(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Repartition `doc_id` and `text` into shard-sized partitions of similar documents.

    Every query term has a per-shard cost, so shards should be full. Clustering by language and
    length also tightens block-max bounds, and queries in other languages match few posting lists.
    This costs one scan and one shuffle, and does not affect search results.
    """
    docs_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs_df = map_batches(
        docs_df, _add_cluster_keys, "doc_id long, text string, size long, kind long"
    )
    load = F.greatest(F.col("size") / SHARD_BYTES, F.lit(1 / shard_docs)) / _FILL
    # Give each cluster a contiguous, fractional range of partitions, and hash its rows across it.
    cluster_ranges = (
        docs_df.groupBy("kind").agg(F.sum(load).alias("load")).toArrow().sort_by("kind")
    )
    starts = np.append(0, np.cumsum(cluster_ranges["load"].to_numpy()))
    cluster_ranges = docs.sparkSession.createDataFrame(
        cluster_ranges.append_column("start", [starts[:-1]])
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id", "text"), 2**32) / 2**32
    partition_id = F.coalesce(
        F.col("start") + hash_fraction * F.col("load"), F.lit(0)
    ).cast("int")
    return (
        docs_df.join(F.broadcast(cluster_ranges), "kind", "left")
        .repartitionById(max(1, math.ceil(starts[-1])), partition_id)
        .select("doc_id", "text")
    )


def build_index(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Build an inverted index with schema `INDEX`, to be written or appended with `store_index`.

    Terms are lowercased alphanumeric runs from the full text. Every row counts as a document,
    including duplicates and rows with null or empty text. Only `doc_id` and `text` are read.
    Shards follow the input partitioning; call `partition_documents` first for heavy query loads.
    """
    if not 0 < shard_docs <= 2**16:
        raise ValueError("A shard numbers its documents with 16 bits.")
    return map_partitions(
        select_keyed_texts(docs).drop("tag"),
        partial(_build_shards, most=shard_docs),
        INDEX,
    )


def store_index(index: DataFrame, path: str) -> DataFrame:
    """Append shards to the index at `path`, one file per shard, and return the full index."""
    writer = index.write.option("maxRecordsPerFile", 1)
    writer.parquet(path, mode="append", partitionBy="wave", compression="zstd")
    return index.sparkSession.read.schema(INDEX).parquet(path)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and `score`.

    A query is identified by its `doc_id` and consists of the distinct terms in its full `text`.
    The IDF weight is ln(1 + (N - df + 0.5) / (df + 0.5)). A hit must match at least one term, so a
    null or empty query, or an empty index, returns no rows. Scores are rounded to six decimals,
    with ties broken by ascending id, nulls last. Duplicate queries each get results. Other columns
    are ignored. The index is scanned several times, so it should come from `store_index`.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    shard_length = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    num_docs, total_length, waves = index.agg(
        F.sum(F.size("ids")), F.sum(shard_length), F.sort_array(F.collect_set("wave"))
    ).first()
    top_hits = index.sparkSession.createDataFrame([], f"{_HITS}, rank int").limit(0)
    if total_length:
        search_partition = partial(
            _search_shards, k=k, k1=k1, b=b, mean_length=total_length / num_docs
        )
        with staging(index.sparkSession) as stage:
            blocks = stage(
                _add_term_weights(stage(_build_query_blocks(queries)), index, num_docs),
                maxRecordsPerFile=1,
            )
            num_tasks = max(1, math.ceil(blocks.count() / _BLOCKS_PER_TASK))
            for wave in waves:
                wave_blocks = stage(
                    blocks.join(_get_score_thresholds(top_hits, k), "block", "left"),
                    maxRecordsPerFile=1,
                )
                shards = index.filter(F.col("wave") == wave).select(
                    F.struct("*").alias("shard")
                )
                pairs = shards.join(
                    wave_blocks.coalesce(num_tasks).hint("shuffle_replicate_nl")
                )
                hits = map_partitions(pairs, search_partition, _HITS).union(
                    top_hits.drop("rank")
                )
                top_hits = (keep if wave == waves[-1] else stage)(_get_top_k(hits, k))
    nullable_ids = {
        name: F.nullif(F.col(name), F.lit(NULL_ID_SENTINEL))
        for name in ("query_id", "doc_id")
    }
    return top_hits.withColumns(nullable_ids).select(
        "query_id", "rank", "doc_id", "score"
    )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's vocabulary, each token's vocabulary index, and the token count per text."""
    data, offsets = arrays.to_byte_buffers(texts)
    data = arrays.lower_ascii(data)
    is_term_byte = (
        (data >= 128) | (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
    )
    spans = arrays.split_words(np.where(is_term_byte, data, np.uint8(32)), offsets)
    raw_tokens = arrays.to_binary_array(
        data[is_term_byte], arrays.counts_to_offsets(spans.ends - spans.starts)
    )
    raw_tokens = raw_tokens.dictionary_encode()
    # Handle non-ASCII characters after dictionary encoding, once per distinct raw token.
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(arrays.decode_utf8(raw_tokens.dictionary)), _NOT_A_TERM
    )
    is_nonempty = pc.not_equal(subtokens.flatten(), "")
    terms = subtokens.flatten().filter(is_nonempty).dictionary_encode()
    term_offsets = arrays.counts_to_offsets(np.asarray(is_nonempty))[subtokens.offsets]
    term_ids = pa.LargeListArray.from_arrays(term_offsets, terms.indices).take(
        raw_tokens.indices
    )
    text_offsets = term_ids.offsets.to_numpy()[arrays.counts_to_offsets(spans.counts)]
    return terms.dictionary, term_ids.flatten().to_numpy(), np.diff(text_offsets)


def _add_cluster_keys(batch: pa.RecordBatch):
    """Add each text's size and cluster key (most frequent word-hash bin, then log-scale size)."""
    data, offsets = arrays.to_byte_buffers(batch["text"])
    words = arrays.split_words(data, offsets)
    sizes = np.diff(offsets)
    bins = (arrays.hash_slices(data, words.starts, words.ends) % _WORD_BINS).view(
        np.int64
    )
    flat_bins = arrays.counts_to_run_ids(words.counts) * _WORD_BINS + bins
    counts = np.bincount(flat_bins, minlength=len(sizes) * _WORD_BINS).reshape(
        -1, _WORD_BINS
    )
    size_classes = np.minimum(4 * np.log2(sizes + 1), _SIZE_CLASSES - 1).astype(
        np.int64
    )
    return *batch.columns, sizes, counts.argmax(axis=1) * _SIZE_CLASSES + size_classes


def _build_shards(batches: Iterator[pa.RecordBatch], most: int):
    """Build shards, scheduling every 4th one wave earlier, every 16th two waves, and so on."""
    first_shard_number = 7 * TaskContext.get().partitionId() + 1
    for shard_number, rows in enumerate(
        _rebatch(batches, most, SHARD_BYTES), first_shard_number
    ):
        wave_offset = ((shard_number & -shard_number).bit_length() - 1) // 2
        yield [[value] for value in (*_build_inverted_index(rows), -wave_offset)]


def _rebatch(
    batches: Iterable[pa.RecordBatch], most: int, size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= most or (buffer and buffer.nbytes >= size):
            yield buffer.slice(0, most)
            buffer = buffer.slice(most)
    if buffer:
        yield buffer


def _build_postings(
    rows: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, sorted (term, row) postings, term frequencies and document lengths."""
    chunks = _rebatch(rows.to_batches(), rows.num_rows, _SPLIT_BYTES)
    terms, term_ids, lengths = zip(*(tokenize(chunk["text"]) for chunk in chunks))
    tokens = pa.chunked_array(map(pa.DictionaryArray.from_arrays, term_ids, terms))
    tokens = tokens.unify_dictionaries().combine_chunks()
    pa.default_memory_pool().release_unused()
    lengths = np.concatenate(lengths)
    postings = tokens.indices.to_numpy().astype(np.int64)
    postings <<= 16
    postings |= np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    postings.sort()
    run_offsets = arrays.run_offsets(arrays.changes(postings))
    postings = postings[run_offsets[:-1]]
    return tokens.dictionary, postings, np.diff(run_offsets), lengths


def _build_inverted_index(rows: pa.Table):
    terms, postings, frequencies, lengths = _build_postings(rows)
    term_ids = (postings >> 16).astype(np.int32)
    doc_indices = postings.astype(np.uint16)
    # Order documents by most frequent term (a proxy for language), then by length. Giving similar
    # documents adjacent indices keeps block-max bounds tight.
    top_terms = np.zeros(len(lengths), np.int64)
    np.maximum.at(top_terms, doc_indices, frequencies << 32 | term_ids)
    order = np.lexsort((-lengths, top_terms & 0xFFFFFFFF))
    term_list = pa.ListArray.from_arrays([0, len(terms)], terms.cast(pa.binary()))
    return (
        rows["id"].to_numpy()[order],
        lengths[order],
        pc.binary_join(term_list, b" ")[0].as_py(),
        np.bincount(term_ids).astype("<i4").tobytes(),
        np.argsort(order).astype("<u2")[doc_indices].tobytes(),
        frequencies.astype("<i4").tobytes(),
    )


def _build_query_blocks(queries: DataFrame) -> DataFrame:
    blocks = build_index(partition_documents(queries)).select(
        "ids", "terms", "counts", "docs"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _add_term_weights(blocks: DataFrame, index: DataFrame, num_docs: int) -> DataFrame:
    """Add corpus-wide IDF `weights` to each query block and group its postings by query."""
    doc_frequencies = (
        _explode_terms(index.withColumn("block", F.lit(0)))
        .groupBy("term")
        .agg(F.sum("count").alias("df"))
    )
    idf = F.log1p((num_docs - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight")
    weights = (
        lookup_join(_explode_terms(blocks), doc_frequencies, ["term"], "inner")
        .groupBy("block")
        .agg(F.collect_list(F.struct("position", idf)).alias("weights"))
    )

    def serialize_blocks(batch: pa.RecordBatch):
        packed = zip(*map(_group_postings_by_query, batch.to_struct_array()))
        return batch["block"], batch["ids"], batch["terms"], *packed

    return map_batches(blocks.join(weights, "block"), serialize_blocks, _BLOCKS)


def _group_postings_by_query(block: pa.StructScalar) -> tuple[bytes, bytes, bytes]:
    """Precompute a block's `sizes`, `asked` and `weights` for reuse across all shards."""
    counts = _decode_counts(block)
    query_indices = _decode_docs(block)
    return (
        np.bincount(query_indices, minlength=len(block["ids"])).astype("<i4").tobytes(),
        arrays.counts_to_run_ids(counts)
        .astype("<i4")[np.argsort(query_indices, kind="stable")]
        .tobytes(),
        _to_dense_array(block["weights"], len(counts)).tobytes(),
    )


def _explode_terms(shards: DataFrame) -> DataFrame:
    """Explode each shard or query block into one row per term."""

    def explode_partition(batches: Iterator[pa.RecordBatch]):
        for row in _iter_rows(batches):
            counts = _decode_counts(row)
            yield pa.repeat(row["block"], len(counts)), np.arange(
                len(counts)
            ), _decode_terms(row), counts

    schema = "block long, position int, term binary, count int"
    return map_partitions(
        shards.select("block", "terms", "counts"), explode_partition, schema
    )


def _get_score_thresholds(top_hits: DataFrame, k: int) -> DataFrame:
    """Collect, per block, the current k-th score of each query that has `k` hits."""
    thresholds = F.collect_list(F.struct("slot", "score")).alias("floors")
    return top_hits.filter(F.col("rank") == k).groupBy("block").agg(thresholds)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, k1: float, b: float, mean_length: float
):
    for shard_row, blocks in itertools.groupby(
        _iter_rows(batches), itemgetter("shard")
    ):
        yield from _search_query_blocks(
            _deserialize_shard(shard_row, k1, b, mean_length),
            _decode_terms(shard_row),
            blocks,
            k,
        )


def _deserialize_shard(
    shard_row: pa.StructScalar, k1: float, b: float, mean_length: float
) -> Shard:
    doc_indices = _decode_docs(shard_row)
    frequencies = np.frombuffer(shard_row["frequencies"].as_buffer(), "<i4")
    length_norms = k1 * (
        1 - b + b * shard_row["lengths"].values.to_numpy() / mean_length
    )
    impacts = (k1 + 1) * frequencies / (frequencies + length_norms[doc_indices])
    return Shard(
        shard_row["ids"].values.to_numpy(),
        _decode_counts(shard_row),
        doc_indices,
        impacts,
    )


def _search_query_blocks(
    shard: Shard, terms: pa.Array, blocks: Iterator[pa.StructScalar], k: int
):
    for block in blocks:
        query_ids = block["ids"].values.to_numpy()
        thresholds = _to_dense_array(block["floors"], len(query_ids))
        for query_indices, doc_ids, scores in shard.top(
            *_build_cursors(block, terms), thresholds, k
        ):
            yield pa.repeat(
                block["block"], len(query_indices)
            ), query_indices, query_ids[query_indices], doc_ids, scores


def _build_cursors(
    block: pa.StructScalar, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's query offsets, each query's indices into `terms`, and per-term weights."""
    term_ids = pc.index_in(_decode_terms(block), terms).fill_null(-1).to_numpy()
    weights = np.zeros(len(terms))
    weights[term_ids[term_ids >= 0]] = np.frombuffer(block["weights"].as_buffer())[
        term_ids >= 0
    ]
    query_terms = term_ids.take(np.frombuffer(block["asked"].as_buffer(), "<i4"))
    offsets = arrays.counts_to_offsets(np.frombuffer(block["sizes"].as_buffer(), "<i4"))
    return (
        offsets - np.searchsorted(np.flatnonzero(query_terms < 0), offsets),
        query_terms[query_terms >= 0],
        weights,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_terms(shard: pa.StructScalar) -> pa.Array:
    terms = pc.split_pattern(pa.repeat(shard["terms"], 1), " ").flatten()
    return terms if shard["terms"].as_buffer().size else terms[:0]


def _decode_counts(shard: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(shard["counts"].as_buffer(), "<i4")


def _decode_docs(shard: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(shard["docs"].as_buffer(), "<u2")


def _to_dense_array(entries: pa.ListScalar, size: int) -> np.ndarray:
    """Convert sparse (position, value) pairs to a zero-filled dense array."""
    dense = np.zeros(size)
    if entries.is_valid:
        positions, values = entries.values.flatten()
        dense[positions.to_numpy()] = values.to_numpy()
    return dense


def _get_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("block", "slot").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
