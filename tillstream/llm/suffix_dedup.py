"""Remove repeated byte strings with a suffix array built by prefix-free parsing.

A rolling hash selects some windows of the text as triggers, and a phrase runs from the second byte
of one trigger to the end of the next. No suffix of a phrase that includes its trigger is a prefix
of another. The text's suffixes can therefore be sorted by their phrase suffix, and then by what
follows the phrase in the parse (Boucher et al., "Prefix-free parsing for building big BWTs",
2019). A phrase's suffixes are sorted once, however often the phrase occurs.

Suffixes with a common prefix of `length` bytes have the same first trigger. The suffix array is
therefore partitioned by trigger and built a few triggers at a time, comparing only `length` bytes.
Triggers that occur once in the corpus cannot be part of a duplicate, so they are skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays, repeats, sharing
from tillstream.llm.corpus import join_by_key, restore_columns, select_keyed_texts
from tillstream.llm.runtime import map_batches, staging

_GRAM_BYTES = 4
# An odd multiplier, so that different n-grams have different hashes.
_GRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def annotate_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    passes: int = 2,
    chunk_bytes: int = repeats.CHUNK_BYTES,
) -> DataFrame:
    """Add `kept_bytes` and the maximal byte ranges `removed_spans` to every row.

    A byte of the UTF-8 text is removed if it lies in a substring of `length` bytes that also occurs
    earlier: in a document with a lower id, or at a lower offset in the same one. Matches are found
    in the original input and never cross documents. Removal may split a multibyte character, so
    `kept_bytes` is binary. Triggers are divided among `passes` passes to limit peak shuffle space.

    Null text is treated as empty, and texts are read in full. Null ids sort last, and different
    texts with the same id are ordered by hash. Duplicate rows count as one document, and each gets
    its result. Other columns pass through, unless an output column has the same name. Empty input
    produces empty output.
    """
    parser = PrefixFreeParser(length)
    texts = select_keyed_texts(docs)
    strategy = repeats.MatchStrategy(
        parser.sort_suffixes, lambda window: window, within_documents=True
    )
    with staging(docs.sparkSession) as stage:
        triggers_with_size = sharing.shared_tokens(
            texts, parser.trigger_hashes, parser.reach / 2, stage
        )
        shared_triggers = stage(triggers_with_size.drop("size"))

        def extract_phrases(
            df: DataFrame, pass_index: int, num_passes: int
        ) -> DataFrame:
            parse = partial(parser.phrases, turn=pass_index, passes=num_passes)
            return map_batches(
                join_by_key(df, shared_triggers), parse, repeats.FRAGMENTS
            )

        sample = extract_phrases(texts.sample(repeats.SAMPLE_FRACTION, seed=0), 0, 1)
        phrases_by_pass = [
            extract_phrases(texts, pass_index, passes) for pass_index in range(passes)
        ]
        spans = repeats.find_repeated_spans(
            phrases_by_pass, sample, strategy, stage, chunk_bytes
        )
    return restore_columns(
        repeats.remove_spans(docs, spans),
        kept_bytes=F.col("kept"),
        removed_spans=F.col("spans"),
    )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser that guarantees a complete trigger in every string of `length` bytes."""

    length: int

    def __post_init__(self):
        if self.length <= _GRAM_BYTES:
            raise ValueError(f"Repeats must be longer than {_GRAM_BYTES} bytes.")

    @property
    def width(self) -> int:
        """The size of a trigger in bytes."""
        return (self.length + _GRAM_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return self.width - _GRAM_BYTES

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger.

        A window is a trigger if its minimum rolling hash falls on its first or last four bytes.
        This depends only on the window's contents and, unlike a modulo test, leaves no gaps.
        """
        gram_hashes = arrays.sliding_integers(data, "<u4") * _GRAM_HASH_MULTIPLIER
        min_hashes = arrays.sliding_min(gram_hashes, self.reach + 1)
        starts = np.flatnonzero(
            np.minimum(gram_hashes[: len(min_hashes)], gram_hashes[self.reach :])
            == min_hashes
        )
        text_idx = arrays.counts_to_run_ids(np.diff(np.searchsorted(starts, offsets)))
        in_bounds = starts + self.width <= offsets[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]

    def trigger_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_byte_buffers(texts)
        starts, text_idx = self.triggers(data, offsets)
        hashes = arrays.hash_slices(data, starts, starts + self.width)
        return hashes, np.bincount(text_idx, minlength=len(texts))

    def phrases(self, batch: pa.RecordBatch, turn: int, passes: int):
        """Extract phrases with a repeated trigger for pass `turn`, plus the lookahead they need."""
        data, offsets = arrays.to_byte_buffers(batch["text"])
        triggers, text_idx = self.triggers(data, offsets)
        keys = sharing.truncate_hashes(
            arrays.hash_slices(data, triggers, triggers + self.width)
        )
        starts = np.maximum(np.append(-1, triggers)[:-1] + 1, offsets[text_idx])
        ends = np.minimum(triggers + self.length, offsets[text_idx + 1])

        shared_keys = sharing.flatten_tokens(batch["tokens"])[0] & sharing.HASH_MASK
        ranks = arrays.dense_ranks(np.concatenate([keys, shared_keys]))
        selected = (np.bincount(ranks)[ranks[: len(keys)]] > 1) & (
            ends - starts >= self.length
        )
        selected &= keys % passes == turn
        return repeats.pack_fragments(
            batch,
            keys[selected].view(np.uint64),
            starts[selected],
            ends[selected],
            within_documents=True,
        )

    def sort_suffixes(self, fragments: pa.Array) -> repeats.Windows:
        """Rank the suffixes that start in these phrases by their first `length` bytes."""
        data, offsets = arrays.to_byte_buffers(fragments)
        triggers = self.triggers(data, offsets)[0]
        phrase_ends = triggers[np.searchsorted(triggers, offsets[:-1])] + self.width
        phrases = arrays.copy_slices(
            data, offsets[:-1], phrase_ends
        ).dictionary_encode()
        suffix_ranks, suffix_offsets = self._sort_dictionary(phrases.dictionary)
        parse_ranks, prefix_ranks = self._sort_parse(data, phrase_ends, offsets[1:])

        counts = np.diff(offsets) - self.length + 1
        occurrence = arrays.counts_to_run_ids(counts)
        start = arrays.concat_ranges(0, counts)
        dictionary_ranks = suffix_ranks[
            suffix_offsets[phrases.indices.to_numpy()][occurrence] + start
        ]
        lookahead_bytes = (
            start + (self.length - (phrase_ends - offsets[:-1]))[occurrence]
        )
        lookahead_ranks = prefix_ranks[parse_ranks[occurrence], lookahead_bytes]
        ranks = arrays.dense_ranks(dictionary_ranks << 32 | lookahead_ranks)
        return repeats.Windows(occurrence, start, start + self.length, ranks)

    def _sort_dictionary(self, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary's suffix ranks, grouped by phrase, and the offset of each group."""
        data, offsets = arrays.to_byte_buffers(phrases)
        starts, counts = arrays.window_starts(np.diff(offsets), self.width)
        # A short prefix is enough to order most suffixes. Only ties are compared in full.
        prefixes = arrays.sliding_integers(data, ">u8")[starts] >> 8 * max(
            8 - self.width, 0
        )
        ranks = arrays.dense_ranks(prefixes)
        tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        suffixes = arrays.copy_slices(
            data, starts[tied], np.repeat(offsets[1:], counts)[tied]
        )
        ranks <<= 32
        ranks[tied] |= pc.rank(suffixes, tiebreaker="dense").to_numpy().view(np.int64)
        return arrays.dense_ranks(ranks), arrays.counts_to_offsets(counts)

    def _sort_parse(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's suffix ranks and a lookup table of ranks by prefix length.

        Phrases are prefix-free, so suffixes of the parse sort like the text they represent.
        `table[rank, depth]` is equal for suffixes that share their first `depth` bytes.
        """
        depths = np.arange(self.length - self.width + 1)
        positions = starts[:, None] + depths
        symbols = data.take(positions, mode="clip") + np.uint16(1)
        symbols = np.where(positions < ends[:, None], symbols, 0).astype(">u2")
        sort_keys = symbols.view(f"S{2 * len(depths)}").ravel()
        _, unique_idx, ranks = np.unique(
            sort_keys, return_index=True, return_inverse=True
        )
        sorted_symbols = symbols[unique_idx]
        lcp = np.zeros(len(sorted_symbols), np.int64)
        lcp[1:] = (sorted_symbols[1:] != sorted_symbols[:-1]).argmax(axis=1)
        return ranks, np.cumsum(lcp[:, None] < depths, axis=0, dtype=np.int32)
