"""Language-agnostic, document-level features that separate prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tillstream.llm import arrays

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "punctuation": _PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": bytes(
        sorted(set(string.punctuation.encode()) - set(f"{_PUNCTUATION}!?".encode()))
    ),
    "controls": bytes([*range(9), *range(14, 32), 127]),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)

# All are ratios from 0 to 1: byte classes are normalised by byte count, the rest by word count.
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "stutter",
    "commonest_word",
    "brevity",
)


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. For empty text, all but `brevity` are zero."""
    data, offsets = arrays.to_byte_buffers(texts)
    byte_class_counts = np.array(
        [
            np.bincount(text, minlength=256) @ _BYTE_CLASS_MATRIX
            for text in np.split(data, offsets[1:-1])
        ]
    )
    words = arrays.split_words(data, offsets)
    word_counts = words.counts
    text_idx = arrays.counts_to_run_ids(words.counts)
    word_lengths = words.ends - words.starts
    word_hashes = arrays.hash_slices(arrays.lower_ascii(data), words.starts, words.ends)

    def count_per_text(
        mask: np.ndarray, item_counts: np.ndarray = word_counts
    ) -> np.ndarray:
        return np.diff(
            np.flatnonzero(mask).searchsorted(arrays.counts_to_offsets(item_counts))
        )

    def count_repeated_ngrams(n: int) -> np.ndarray:
        starts, ngram_counts = arrays.window_starts(word_counts, n)
        ngram_hashes = arrays.hash_windows(word_hashes, n)[starts]
        return count_per_text(
            ~arrays.sort_runs(ngram_hashes, ngram_counts), ngram_counts
        )

    bigram_repeats = count_repeated_ngrams(2)
    fivegram_repeats = count_repeated_ngrams(5)
    adjacent_repeats = count_per_text(~arrays.changes(text_idx, word_hashes))
    is_run_start = arrays.sort_runs(word_hashes, word_counts)
    top_word_repeats = np.zeros(len(word_counts), np.int64)
    np.maximum.at(
        top_word_repeats,
        text_idx[is_run_start],
        np.diff(arrays.run_offsets(is_run_start)) - 1,
    )
    word_stats = [
        count_per_text(word_lengths <= 3),
        count_per_text(word_lengths > 20),
        count_per_text(~is_run_start),
    ]
    word_stats += [
        bigram_repeats,
        fivegram_repeats,
        adjacent_repeats,
        top_word_repeats,
        np.ones(len(word_counts)),
    ]
    return np.hstack(
        [
            byte_class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.column_stack(word_stats) / np.maximum(word_counts, 1)[:, None],
        ]
    )
