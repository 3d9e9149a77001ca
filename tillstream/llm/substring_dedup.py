"""Deduplicate word sequences across documents using super-k-mer partitioning.

A window's minimiser is its smallest n-gram hash, so identical windows always share a minimiser and
adjacent windows usually do. Consecutive windows with the same minimiser are shuffled as one string,
a super-k-mer, which keeps shuffle volume at about three times the text size for any window length.
Each minimiser bucket then unpacks its windows and counts them exactly by sorting.

Very frequent n-grams rank last as minimisers. A window that only partly overlaps a heavily
duplicated passage is then partitioned by its surrounding text, while windows inside the passage
produce the same super-k-mers in every document.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays, repeats
from tillstream.llm.corpus import (
    bind_once,
    restore_columns,
    squeeze,
    select_keyed_texts,
)
from tillstream.llm.runtime import (
    Stage,
    ensure_deterministic_order,
    map_batches,
    get_shuffle_partitions,
    staging,
)

MINIMISER_WORDS = 4
MAX_COMMON_SEQUENCES = 1_000_000
# Longer runs, as found in highly repetitive text, are split into multiple fragments.
_WINDOWS_PER_FRAGMENT = 1024


def annotate_repeated_words(
    docs: DataFrame,
    window_size: int = 50,
    passes: int = 2,
    chunk_bytes: int = repeats.CHUNK_BYTES,
) -> DataFrame:
    """Add `kept_text`, `n_removed` and `removed_spans` (byte ranges) to every row.

    A word is removed if it is in a window of `window_size` words that also occurs in a document
    with a lower id, ignoring whitespace differences. Windows are matched on the original input,
    and the remaining text keeps its formatting. Minimisers are processed in `passes` passes, each
    of which rescans the texts and uses only its fraction of the shuffle space.

    Null text is treated as empty, and texts are not truncated. Null ids sort last. Rows with the
    same id, including duplicates, are not deduplicated against each other. Other columns pass
    through unless an output column has the same name. Empty input produces empty output.
    """
    return restore_columns(
        _remove_repeated_spans(docs, window_size, passes, chunk_bytes),
        kept_text=F.col("kept").cast("string"),
        n_removed=bind_once(F.col("row.text").cast("binary"), _count_removed_words),
        removed_spans=F.col("spans"),
    )


def drop_repeated_words(
    docs: DataFrame, window_size: int = 50, passes: int = 2
) -> DataFrame:
    """Replace `text` with the `kept_text` of `annotate_repeated_words`, preserving other columns.

    Rows with all words removed are dropped. Rows with none removed, including those with null or
    empty text, are unchanged.
    """
    deduplicated_text = F.col("kept").cast("string")
    is_unchanged = F.size("spans") == 0
    deduplicated_df = _remove_repeated_spans(
        docs, window_size, passes, repeats.CHUNK_BYTES
    )
    deduplicated_df = deduplicated_df.where(
        is_unchanged | deduplicated_text.rlike(r"[^ \t-\r]")
    )
    return restore_columns(
        deduplicated_df,
        text=F.when(is_unchanged, F.col("row.text")).otherwise(deduplicated_text),
    )


def extract_super_kmers(
    batch: pa.RecordBatch, width: int, hot_minimisers: pd.Index, turn: int, passes: int
):
    """Extract a batch's super-k-mer fragments whose minimisers are assigned to pass `turn`."""
    words, hashes = _hash_ngrams(batch["text"], width)
    if len(hot_minimisers):
        hashes[hot_minimisers.get_indexer(hashes.view(np.int64)) >= 0] |= np.uint64(
            2**63
        )
    window_starts, counts = arrays.window_starts(words.counts, width)
    minimisers = arrays.sliding_min(hashes, _ngrams_per_window(width))[window_starts]
    is_run_start = arrays.changes(minimisers)
    is_run_start[arrays.counts_to_offsets(counts)[:-1][counts > 0]] = True
    is_run_start[::_WINDOWS_PER_FRAGMENT] = True
    run_offsets = arrays.run_offsets(is_run_start)
    selected = np.flatnonzero(minimisers[run_offsets[:-1]] % passes == turn)
    first = run_offsets[selected]
    last = run_offsets[selected + 1] - 1
    starts = words.starts[window_starts[first]]
    ends = words.ends[window_starts[last] + width - 1]
    return repeats.pack_fragments(
        batch, minimisers[first], starts, ends, within_documents=False
    )


def sort_windows(packed: pa.Array, width: int) -> repeats.Windows:
    """Unpack super-k-mers and rank their windows by prefix doubling.

    Words are dictionary-encoded, so their ids are collision-free. Each iteration sorts pairs of
    the previous iteration's ranks, doubling the number of words that a rank covers.
    """
    data, offsets = arrays.to_byte_buffers(packed)
    words = arrays.split_words(data, offsets)
    # Segments alternate between words and separators.
    segments = arrays.to_binary_array(
        data, np.append(np.column_stack(words[:2]), len(data))
    )
    encoded_words = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
    ranks = encoded_words.indices.to_numpy().astype(np.int64)
    prefix_length = 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = arrays.dense_ranks(ranks[:-step] << 32 | ranks[step:])
        prefix_length += step
    window_starts, counts = arrays.window_starts(words.counts, width)
    fragment_indices = arrays.counts_to_run_ids(counts)
    fragment_offsets = offsets[fragment_indices]
    return repeats.Windows(
        fragment_indices,
        words.starts[window_starts] - fragment_offsets,
        words.ends[window_starts + width - 1] - fragment_offsets,
        ranks[window_starts],
    )


def _remove_repeated_spans(
    docs: DataFrame, window_size: int, passes: int, chunk_bytes: int
) -> DataFrame:
    if window_size < 1 or passes < 1:
        raise ValueError("A window needs a word, and the work needs a pass.")
    strategy = repeats.MatchStrategy(
        label=partial(sort_windows, width=window_size),
        canonical=lambda window: squeeze(window.cast("string")),
        within_documents=False,
    )
    with staging(docs.sparkSession) as stage:
        texts = ensure_deterministic_order(select_keyed_texts(docs), stage)
        sample = stage(texts.sample(repeats.SAMPLE_FRACTION, seed=0))
        hot_minimisers = docs.sparkSession.sparkContext.broadcast(
            _find_hot_minimisers(sample, window_size, passes, stage)
        )

        def extract_fragments(df: DataFrame, turn: int, num_passes: int) -> DataFrame:
            return map_batches(
                df,
                lambda batch: extract_super_kmers(
                    batch, window_size, hot_minimisers.value, turn, num_passes
                ),
                repeats.FRAGMENTS,
            )

        fragments_by_pass = [
            extract_fragments(texts, pass_index, passes) for pass_index in range(passes)
        ]
        spans = repeats.find_repeated_spans(
            fragments_by_pass,
            extract_fragments(sample, 0, 1),
            strategy,
            stage,
            chunk_bytes,
        )
    return repeats.remove_spans(docs, spans)


def _ngrams_per_window(width: int) -> int:
    """Return the number of n-grams in a window of `width` words."""
    return max(width - MINIMISER_WORDS, 0) + 1


def _hash_ngrams(texts: pa.Array, width: int) -> tuple[arrays.WordSpans, np.ndarray]:
    """Return a batch's word spans and a 63-bit hash of the n-gram starting at each word."""
    data, offsets = arrays.to_byte_buffers(texts)
    words = arrays.split_words(data, offsets)
    hashes = arrays.hash_slices(data, words.starts, words.ends)
    return words, arrays.hash_windows(hashes, min(MINIMISER_WORDS, width)) >> 1


def _find_hot_minimisers(
    sample: DataFrame, width: int, passes: int, stage: Stage
) -> pd.Index:
    """Find n-gram hashes that, as minimisers, would fill about an eighth of a partition or more."""
    sampled_hashes = map_batches(
        sample, lambda batch: _hash_ngrams(batch["text"], width)[1:], "hash long"
    )
    counts = stage(sampled_hashes.groupBy("hash").count())
    estimated_fragments = (
        2
        * (counts.agg(F.sum("count")).first()[0] or 0)
        / (_ngrams_per_window(width) + 1)
    )
    threshold = max(
        8.0,
        estimated_fragments
        / (8 * passes * get_shuffle_partitions(sample.sparkSession)),
    )
    hot_hashes = counts.where(F.col("count") > threshold).orderBy(
        F.desc("count"), "hash"
    )
    return pd.Index(hot_hashes.limit(MAX_COMMON_SEQUENCES).toArrow()["hash"].to_numpy())


def _count_removed_words(data: Column) -> Column:
    def add_word_count(acc: Column, span: Column) -> Column:
        removed_text = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        return acc + F.regexp_count(removed_text.cast("string"), F.lit(r"[^ \t-\r]+"))

    return F.aggregate("spans", F.lit(0).cast("long"), add_word_count)
