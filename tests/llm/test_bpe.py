import hashlib
import json
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    collect,
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    read_table_rows,
    tokenizer_path,
)
from tillstream.llm import arrays, bpe, jobs, merges

EDGE_CASE_STRINGS = [
    *"aAsStdm'.,!<|>07 \t\n\r\x0b\x1c\x85  　᠎éÉßİΣς×µ́漢🙂\x00",
    *(
        "'re",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "  ",
        "the",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    """Return a `bpe.Vocabulary` and the equivalent reference tokenizer from `tokenizers`."""
    spec_json = Path(tokenizer_path(request.param)).read_text()
    return bpe.Vocabulary(json.loads(spec_json)), Tokenizer.from_str(spec_json)


def assert_matches_reference_tokenizer(pair, texts):
    vocabulary, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids).to_pylist() == decoded


def merge_by_rank(word: list[int], pairs: list[tuple]) -> list[int]:
    while ranked := [
        (pairs.index(p), pos) for pos, p in enumerate(pairwise(word)) if p in pairs
    ]:
        rank, pos = min(ranked)
        word = [*word[:pos], merges.SYMBOLS + rank, *word[pos + 2 :]]
    return word


def test_matches_reference_on_edge_case_characters(pair):
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        pair, ["".join(rng.choices(EDGE_CASE_STRINGS, k=n % 25)) for n in range(5000)]
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_matches_reference_on_arbitrary_unicode(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_matches_reference_on_latin_letters_and_long_words(pair):
    letters = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    assert_matches_reference_tokenizer(
        pair, [letters, "a" * 20_001, *(f"x{chr(c)}y" for c in range(600))]
    )


@pytest.mark.parametrize("lockstep", [1, 30, 10**6])
@pytest.mark.parametrize("seed", range(5))
def test_merge_table_matches_rank_order_merging(monkeypatch, seed, lockstep):
    monkeypatch.setattr(merges, "LOCKSTEP_WORDS", lockstep)
    rng = random.Random(seed)
    tokens = [0, 1]
    pairs = []
    while len(pairs) < 25:
        if (merge := tuple(rng.choices(tokens[:8], k=2))) not in pairs:
            tokens.append(merges.SYMBOLS + len(pairs))
            pairs.append(merge)
    words = [rng.choices([0, 1], k=n % 30) for n in range(150)]
    offsets = arrays.counts_to_offsets(np.array([len(word) for word in words]))
    token_ids, token_offsets = merges.MergeTable(pairs).encode(
        np.array(sum(words, [])), offsets
    )
    encoded = [part.tolist() for part in np.split(token_ids, token_offsets[1:-1])]
    assert encoded == [merge_by_rank(word, pairs) for word in words]


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(pair):
    vocabulary, reference = pair
    decoded = vocabulary.decode(pa.array([[127, None, 999_999, -1, 300], None, []]))
    assert decoded.to_pylist() == [reference.decode([127, 300]), "", ""]


def test_encodes_invalid_utf8_as_replacement_character(pair):
    # Intentionally invalid UTF-8.
    ids = pair[0].encode(pa.array([b"caf\xe9 ok"]))
    assert ids == pair[0].encode(pa.array(["caf� ok"]))


def test_rejects_unsupported_normalizer():
    spec = json.loads(Path(tokenizer_path()).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary(spec)


def test_handles_edge_case_rows(spark, vocabulary):
    ids, texts = zip(*edge_case_rows())
    decode = Tokenizer.from_file(tokenizer_path()).decode
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, edge_case_rows()), vocabulary), vocabulary
    )
    assert collect(result, "doc_id", "ids", "decoded") == Counter(
        (doc_id, tuple(tokens), decode(tokens))
        for doc_id, tokens in zip(ids, reference_token_ids(texts))
    )


def test_handles_empty_input(spark, vocabulary):
    encoded = bpe.encode(make_documents_df(spark, [], ("ids", "decoded")), vocabulary)
    assert bpe.decode(encoded, vocabulary).collect() == []


def test_job_matches_reference_tokenizer(spark, small_corpus):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids, texts = zip(*read_table_rows(small_corpus, "documents", "doc_id", "text"))
    decode = Tokenizer.from_file(tokenizer_path()).decode
    assert Counter(
        map(tuple, jobs.token_round_trip(spark, small_corpus).collect())
    ) == Counter(
        (
            doc_id,
            len(tokens),
            digest(" ".join(map(str, tokens))),
            digest(decode(tokens, False)),
        )
        for doc_id, tokens in zip(ids, reference_token_ids(texts))
    )
