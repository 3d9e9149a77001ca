import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    collect,
    make_documents_df,
    nulls_last_key,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import arrays, jobs, repeats
from tillstream.llm.suffix_dedup import PrefixFreeParser, annotate_repeated_bytes

COLUMNS = ("doc_id", "kept_bytes", "removed_spans")


def brute_force(rows, min_length) -> Counter:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        data = (row[1] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[row] = (
            row[0],
            kept_bytes,
            tuple(match.span() for match in re.finditer(b"\1+", removed_mask)),
        )
    return Counter(map(results.get, rows))


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = [
        (1, "abcabcabc"),
        (2, "01234"),
        (3, "56789"),
        (4, "-234567-cabcab-"),
        (5, "abcab"),
    ]
    assert collect(
        annotate_repeated_bytes(make_documents_df(spark, rows), 6), *COLUMNS
    ) == Counter(
        [
            (1, b"abc", ((3, 9),)),
            (2, b"01234", ()),
            (3, b"56789", ()),
            (4, b"-234567--", ((8, 14),)),
            (5, b"abcab", ()),
        ]
    )


def test_edge_case_rows(spark):
    # The last two texts share a prefix that ends inside a multibyte character.
    rows = [
        *edge_case_rows(),
        (4, generate_text(9, 50)),
        (20, generate_text(8, 40) + "é"),
        (21, generate_text(8, 40) + "è"),
    ]
    assert collect(
        annotate_repeated_bytes(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force(rows, 100)


def test_hot_triggers_are_salted_and_chunked_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("tillstream.llm.runtime.BATCH_BYTES", 2000)
    rows = [
        (n, f"{generate_text(n, 3, 9)} one very common line {generate_text(-n, 3, 9)}")
        for n in range(600)
    ]
    annotated_df = annotate_repeated_bytes(
        make_documents_df(spark, rows), 30, chunk_bytes=300
    )
    assert collect(annotated_df, *COLUMNS) == brute_force(rows, 30)


def test_empty_input(spark):
    assert (
        annotate_repeated_bytes(make_documents_df(spark, [], ("kept_bytes",))).collect()
        == []
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\0", min_size=12, max_size=80), min_size=1), st.integers(5, 12)
)
def test_prefix_free_parse_ranks_suffixes_lexicographically(texts, length):
    parser, (data, offsets) = PrefixFreeParser(length), arrays.to_byte_buffers(
        pa.array(texts)
    )
    triggers, text_indices = parser.triggers(data, offsets)
    starts = np.maximum(np.append(-1, triggers)[:-1] + 1, offsets[text_indices])
    ends = np.minimum(triggers + length, offsets[text_indices + 1])
    phrases = arrays.copy_slices(
        data, *(bounds[ends - starts >= length] for bounds in (starts, ends))
    )
    substrings = [
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    ]
    ranks = {substring: rank for rank, substring in enumerate(sorted(set(substrings)))}
    assert parser.sort_suffixes(phrases).label.tolist() == [
        ranks[substring] for substring in substrings
    ]


def test_job_matches_brute_force(spark, small_corpus):
    rows = read_table_rows(small_corpus, "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in brute_force(rows, 100)
        for n_removed in [sum(end - start for start, end in spans)]
    )
    assert (
        Counter(map(tuple, jobs.repeated_bytes(spark, small_corpus).collect()))
        == expected
    )
