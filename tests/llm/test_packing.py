import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    read_table_rows,
)
from tillstream.llm import jobs
from tillstream.llm.packing import (
    assemble_sequences,
    difference,
    bin_pack,
    pack_documents,
)


def expected_pieces(rows, capacity) -> list[tuple]:
    ids, texts = zip(*rows)
    return [
        (doc_id, start, len(doc_tokens), doc_tokens[start : start + capacity].tobytes())
        for doc_id, tokens in zip(ids, reference_token_ids(texts))
        for doc_tokens in [np.array([*tokens, 1], "<u4")]
        for start in range(0, len(doc_tokens), capacity)
    ]


def validated_sequence_lengths(pieces, capacity) -> dict[int, int]:
    """Assert that each sequence is contiguous and within capacity, and return lengths by ID."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_karmarkar_karp_differencing_matches_known_partitions():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(load for load, _ in difference(lengths, range(5), 2)) == [14, 16]
    assert sorted(load for load, _ in difference(lengths, range(5), 3)) == [8, 11, 11]


@pytest.mark.parametrize(
    "lengths, windows",
    [([], 0), ([10], 1), ([4] * 5, 3), ([4] * 400, 200), ([6, 4] * 9, 9)],
)
def test_adds_bins_only_on_overflow(lengths, windows):
    assert len(bin_pack(lengths, 10)) == windows


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = bin_pack(lengths, 50)
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 50 for items in bins)


def test_realistic_document_lengths_need_little_padding():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2047 + 1 for _ in range(2000)]
    assert len(bin_pack(lengths, 2048)) <= math.ceil(1.01 * sum(lengths) / 2048)


def test_packs_edge_case_rows_across_groups_regardless_of_partitioning(
    spark, vocabulary
):
    docs = make_documents_df(
        spark, edge_case_rows(), ("ids", "group", "start", "offset")
    )
    pieces, coalesced_pieces = (
        pack_documents(df, vocabulary, 1, 500, group_pieces=100).collect()
        for df in (docs, docs.coalesce(1))
    )
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    )
    assert actual == Counter(expected_pieces(edge_case_rows(), 500))
    assert len(validated_sequence_lengths(pieces, 500)) < len(pieces) and Counter(
        pieces
    ) == Counter(coalesced_pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c d")]), vocabulary, 1, 6
    )
    rows = assemble_sequences(pieces, pad_id=7, capacity=6).sort("n_tokens").collect()
    [token_ids] = reference_token_ids(["a b c d"])
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [*token_ids[:3], 1],
        [*token_ids, 1, 7],
    ]


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 1).collect() == []


def test_job_packs_every_token_exactly_once(spark, corpus):
    pieces = jobs.packed_sequences(spark, corpus).collect()
    expected = expected_pieces(
        read_table_rows(corpus, "documents", "doc_id", "text"), 2048
    )
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == Counter((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    sequence_lengths = validated_sequence_lengths(pieces, 2048)
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
