"""NumPy helpers for batches of variable-length values stored in a contiguous buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte ranges of all words in a batch, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def to_byte_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values`, split at the given element offsets."""
    buffers = [offsets.astype(np.int64) * values.itemsize, values.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = [value.decode(errors="replace") for value in values.to_pylist()]
        return pa.array(texts, pa.large_string())


def copy_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy non-empty, possibly overlapping byte ranges into a binary array."""
    return copy_views(data, make_binary_views(data, starts, ends))


def make_binary_views(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build Arrow binary views of non-empty byte ranges, one row per range.

    A view holds the length and a four-byte prefix, followed by the value's offset or, for values
    of up to twelve bytes, the remaining bytes inline.
    """
    lanes = sliding_integers(data, "<u8")
    lengths = ends - starts
    prefixes = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 4)]
    views = np.column_stack([lengths | prefixes.view(np.int64) << 32, starts << 32])
    inline_idx = np.flatnonzero(lengths <= 12)
    suffixes = lanes[np.minimum(starts[inline_idx] + 4, len(data) - 1)]
    views[inline_idx, 1] = (
        suffixes & _LOW_BYTE_MASKS[np.maximum(lengths[inline_idx] - 4, 0)]
    ).view(np.int64)
    return views


def copy_views(data: np.ndarray, views: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
        pa.large_binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def dense_ranks(*keys: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks, with the first key as the primary sort key."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changes(*(key[order] for key in keys))) - 1
    return ranks


def sort_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort each run in place and return a mask of each value's first occurrence in its run."""
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[:-1][counts > 0]] = True
    return is_first


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text on ASCII whitespace and return the word spans."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return WordSpans(starts, ends, np.diff(np.searchsorted(starts, offsets)))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer of type `dtype` at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    lanes = sliding_integers(data, "<u8")
    lengths = ends - starts
    hashes = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * _GOLDEN_GAMMA
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        extra_block_counts = (lengths[long_idx] - 1) // 8
        slice_idx = np.repeat(long_idx, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            lanes[starts[slice_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - block_offsets, 8)]
        )
        blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            blocks, counts_to_offsets(extra_block_counts)[:-1]
        )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + num_windows]
    return mix64(combined)


def window_starts(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all windows that fit within one run, and the window count per run."""
    window_counts = np.maximum(counts - width + 1, 0)
    return concat_ranges(counts_to_offsets(counts)[:-1], window_counts), window_counts
