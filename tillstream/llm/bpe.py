"""Encode and decode a corpus with a byte-level BPE vocabulary, exactly as `tokenizers` would.

Each task splits its texts into chunks at boundaries that no token can span, and encodes only the
distinct chunks that aren't cached. `tokenizers` normalises and pre-tokenizes those chunks; the
token ids come from the dynamic programming algorithm in `merges`.
"""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillstream.llm import arrays
from tillstream.llm.corpus import restore_columns
from tillstream.llm.merges import WORD_END, MergeTable
from tillstream.llm.runtime import map_batches

# Memory budget per Python worker for the cache of encoded chunks.
CACHE_BYTES = 48 * 2**20
_CACHE_ENTRY_BYTES = 150

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_BYTE = {code: code for code in _PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)
# Pre-tokenizer pattern for vocabularies with an end-of-word suffix. Others use ByteLevel's regex.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def encode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Tokenize `text` into an `ids` column, without adding special tokens, truncating or padding.

    Null text is treated as empty and yields no ids; invalid UTF-8 is replaced with U+FFFD. Rows
    are encoded independently, including duplicates. Other columns, which may be null, pass
    through, but an existing `ids` is replaced. No shuffle is needed. Empty input gives empty output.
    """
    return _with_converted_column(
        docs, "text", Vocabulary.encode, vocabulary, "ids array<int>"
    )


def decode(df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode each row's `ids`, including special tokens, into a `decoded` column.

    A null array decodes to an empty string, and null or unknown ids are skipped. Other columns
    pass through, but an existing `decoded` is replaced.
    """
    return _with_converted_column(
        df, "ids", Vocabulary.decode, vocabulary, "decoded string"
    )


def read_vocabulary(spark: SparkSession, path: str) -> "Vocabulary":
    """Load a `tokenizers` JSON file from any file system that Spark can read."""
    return _parse_vocabulary(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


@lru_cache(maxsize=2)
def _parse_vocabulary(content: bytes) -> "Vocabulary":
    return Vocabulary(json.loads(content))


def _with_converted_column(
    df: DataFrame, input_col: str, convert, vocabulary: "Vocabulary", output_ddl: str
) -> DataFrame:
    """Add the column defined by `output_ddl`. The vocabulary has a fixed size, so it is broadcast."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    df = df.select(F.struct("*").alias("row"))
    output_field = StructType.fromDDL(output_ddl)[0]
    converted = map_batches(
        df,
        lambda batch: (
            batch["row"],
            convert(broadcast_vocab.value, batch["row"].field(input_col)),
        ),
        StructType([df.schema["row"], output_field]),
    )
    return restore_columns(converted, **{output_field.name: F.col(output_field.name)})


class Vocabulary:
    """A byte-level BPE model in `tokenizers` format, with an optional end-of-word suffix."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        token_to_id = config["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        tokens = alphabet + [char + suffix for char in alphabet]
        token_to_index = {token: tokens.index(token) for token in tokens}
        merge_pairs = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    "Each merge must make a new token of two earlier ones."
                )
            merge_pairs.append((token_to_index[left], token_to_index[right]))
            token_to_index[left + right] = len(tokens)
            tokens.append(left + right)
        self.merges = MergeTable(merge_pairs)
        self.marks_ends = bool(suffix)
        self.ids = np.array([token_to_id[token] for token in tokens], np.int32)

        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        empty_model_config = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.splitter = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self.lowers, self.drops_spaces = self._words("A") == [b"a"], not self._words(
            " "
        )
        self.cache, self.cache_bytes = {}, 0

        self.joins_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.added).items()
        }
        ordered_tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self.spellings = pa.array(
            [token and self._spell(token) for token in ordered_tokens], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts into lists of token ids."""
        data, offsets = arrays.to_byte_buffers(texts)
        boundaries = self._cuts(data, offsets)
        chunks = arrays.to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._remembered(chunks.dictionary).take(chunks.indices)
        id_bytes, id_offsets = arrays.to_byte_buffers(encoded)
        return pa.ListArray.from_arrays(
            id_offsets[boundaries.searchsorted(offsets)] // 4, id_bytes.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists into texts."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        tokens = self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.flatnonzero(tokens.is_null()).searchsorted(offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        return arrays.decode_utf8(
            pc.binary_join(token_lists, b"" if self.joins_bytes else b" ")
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: where whitespace starts, or punctuation or a digit follows a letter."""
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        maybe_space = is_space.copy()
        # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
        maybe_space[1:] |= (data[1:] >= 128) & _byte_membership_mask(
            data[:-1], b"\xc2\x80\x81\x9a"
        )
        is_letter = (data | np.uint8(32)) - np.uint8(97) < 26
        delimiters = set(string.punctuation + string.digits).difference(*self.added)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_space[1:] > maybe_space[:-1]) | (
            is_letter[:-1]
            & _byte_membership_mask(data[1:], "".join(delimiters).encode())
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remembered(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding only cache misses."""
        keys = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self.cache.get, keys)), pa.large_binary())
        is_miss = cached.is_null()
        uncached = chunks.filter(is_miss)
        encoded = self._encode_chunks(arrays.decode_utf8(uncached))
        if self.cache_bytes < CACHE_BYTES:
            values = encoded.to_numpy(zero_copy_only=False)
            self.cache.update(zip(keys[np.flatnonzero(is_miss)], values))
            self.cache_bytes += (
                uncached.nbytes + encoded.nbytes + _CACHE_ENTRY_BYTES * len(uncached)
            )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks as packed ids, skipping pre-tokenization for single words of Latin-1 letters."""
        prefix_pattern = r"[ \t-\r]*" if self.drops_spaces else " ?"
        is_simple = pc.match_substring_regex(
            chunks, f"^{prefix_pattern}[A-Za-zÀ-ÖØ-öø-ÿ]+$"
        )
        simple_idx = np.flatnonzero(is_simple)
        complex_idx = np.flatnonzero(pc.invert(is_simple))
        words = chunks.take(simple_idx)
        words = pc.ascii_ltrim_whitespace(words) if self.drops_spaces else words
        words = (pc.utf8_lower(words) if self.lowers else words).cast(pa.large_binary())

        split_chunks = [
            self._split(chunk) for chunk in chunks.take(complex_idx).to_pylist()
        ]
        pieces = [piece for chunk in split_chunks for piece in chunk]
        # Encode each added token as a one-byte placeholder, then substitute its real id.
        piece_bytes = [b"?" if isinstance(piece, int) else piece for piece in pieces]
        added_ids = [-1] * len(simple_idx) + [
            piece if isinstance(piece, int) else -1 for piece in pieces
        ]
        chunk_idx = np.append(
            simple_idx,
            np.repeat(complex_idx, np.fromiter(map(len, split_chunks), np.int64)),
        )
        order = np.argsort(chunk_idx, kind="stable")
        words = pa.concat_arrays([words, pa.array(piece_bytes, words.type)]).take(order)

        data, offsets = arrays.to_byte_buffers(words)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += WORD_END * self.marks_ends
        tokens, offsets = self.merges.encode(symbols, offsets)
        ids = self.ids[tokens]
        added_ids = np.array(added_ids, np.int32)[order]
        ids[offsets[:-1][added_ids >= 0]] = added_ids[added_ids >= 0]
        return arrays.to_binary_array(
            ids, offsets[chunk_idx[order].searchsorted(np.arange(len(chunks) + 1))]
        )

    def _split(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into words and added-token ids, in text order."""
        if not any(token in chunk for token in self.added):
            return self._words(chunk)
        pieces = []
        for piece in regex.split(r"(\L<added>)", chunk, added=list(self.added)):
            pieces += [self.added[piece]] if piece in self.added else self._words(piece)
        return pieces

    def _words(self, text: str) -> list[bytes]:
        if (normaliser := self.splitter.normalizer) is not None:
            text = normaliser.normalize_str(text)
        words = self.splitter.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for word, _ in words
            if word
        ]

    def _spell(self, token: str) -> bytes:
        if self.joins_bytes and all(ord(char) in _CODEPOINT_TO_BYTE for char in token):
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        return token.encode()


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _check_supported(config: dict) -> None:
    """Raise ValueError for tokenizer settings under which chunking could change the token ids."""
    model = config["model"]
    normaliser = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split_config = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    uses_builtin_regex = byte_level.get("use_regex", True)
    normaliser_steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    checks = {
        "model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(step in _NORMALISERS for step in normaliser_steps),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and split_steps
        == ([] if uses_builtin_regex else [{"type": "Split", **word_split_config}]),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and normaliser_steps)
            or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"Unsupported in this tokenizer: {', '.join(unsupported)}.")
