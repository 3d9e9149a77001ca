import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.samples import (
    collect,
    make_documents_df,
    nulls_last_key,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import jobs, repeats
from tillstream.llm.substring_dedup import (
    annotate_repeated_words,
    drop_repeated_words,
    extract_super_kmers,
)


def brute_force(rows, width) -> list[tuple]:
    """Return the document id, removed word count and remaining text for each row."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram, result = {}, []
    for doc_id, words in sorted(tokenized, key=lambda row: nulls_last_key(row[0])):
        removed_mask = np.zeros(len(words), bool)
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                != doc_id
            ):
                removed_mask[start : start + width] = True
        kept_text = b" ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        result.append((doc_id, int(removed_mask.sum()), kept_text))
    return result


def collect_dedup_results(annotated_df) -> Counter:
    rows = collect(annotated_df, "doc_id", "n_removed", "kept_text").elements()
    return Counter(
        (doc_id, n, b" ".join(kept_text.encode().split()))
        for doc_id, n, kept_text in rows
    )


def test_removes_only_passages_seen_in_lower_id_and_preserves_whitespace(spark):
    rows = [
        (2, "x\n\na  b\tc d\ny a b"),
        (1, "a b c d a b c"),
        (3, "A b c"),
        (1, "q a b c"),
    ]
    annotated_df = annotate_repeated_words(make_documents_df(spark, rows), 3)
    assert collect(
        annotated_df, "doc_id", "kept_text", "n_removed", "removed_spans"
    ) == Counter(
        [
            (2, "x\n\n\ny a b", 4, ((3, 11),)),
            (1, "a b c d a b c", 0, ()),
            (3, "A b c", 0, ()),
            (1, "q a b c", 0, ()),
        ]
    )


def test_edge_case_rows(spark):
    annotated_df = annotate_repeated_words(
        make_documents_df(spark, edge_case_rows()), 13
    )
    assert collect_dedup_results(annotated_df) == Counter(
        brute_force(edge_case_rows(), 13)
    )


@pytest.mark.parametrize("demoted", [0, 1000])
def test_hot_minimizers_are_demoted_salted_and_chunked_without_data_loss(
    spark, monkeypatch, demoted
):
    monkeypatch.setattr("tillstream.llm.substring_dedup.MAX_COMMON_SEQUENCES", demoted)
    monkeypatch.setattr(repeats, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("tillstream.llm.runtime.BATCH_BYTES", 2000)
    common_line = generate_text(1, 7)
    rows = [
        (
            n,
            f"{generate_text(n, 3, 6)}{' ' * (1 + n % 3)}{common_line} {generate_text(-n, 3, 9)}",
        )
        for n in range(600)
    ]
    annotated_df = annotate_repeated_words(
        make_documents_df(spark, rows), 10, passes=1, chunk_bytes=300
    )
    assert collect_dedup_results(annotated_df) == Counter(brute_force(rows, 10))


def test_drop_repeated_words_changes_only_text_and_removes_emptied_rows(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " a b c\n"), (3, "a b c d"), (4, None), (5, " ")]
    )
    deduped_df = drop_repeated_words(docs_df, 3)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a b c"), (3, " d"), (4, None), (5, " ")]
    assert collect(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input(spark):
    assert (
        annotate_repeated_words(make_documents_df(spark, [], ("kept_text",))).collect()
        == []
    )


def test_super_kmers_cover_each_window_once_with_bounded_size():
    text = " ".join(f"w{i}" for i in range(5000))
    batch = pa.record_batch({"id": [1], "tag": [1], "text": [text]})
    super_kmers = extract_super_kmers(batch, 13, pd.Index([]), turn=0, passes=1)[-1]
    assert (
        sum(len(super_kmer.split()) - 12 for super_kmer in super_kmers.to_pylist())
        == 5000 - 12
    )
    assert super_kmers.nbytes < 4 * len(text)


def test_job_matches_brute_force(spark, corpus):
    expected = Counter(
        (
            doc_id,
            n_removed + len(re.findall(b"[^ ]+", kept_text)),
            n_removed,
            hashlib.sha256(kept_text).hexdigest(),
        )
        for doc_id, n_removed, kept_text in brute_force(
            read_table_rows(corpus, "documents", "doc_id", "text"), 13
        )
    )
    assert (
        Counter(map(tuple, jobs.repeated_passages(spark, corpus).collect())) == expected
    )
