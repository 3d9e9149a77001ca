import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect,
    make_documents_df,
    nulls_last_key,
    edge_case_rows,
)
from tillstream.llm.exact_dedup import drop_exact_duplicates, mark_duplicates, md5_bytes

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def test_collapses_whitespace_without_trimming_or_case_folding(spark):
    rows = [
        (5, "a  b"),
        (3, "a\tb"),
        (4, "a \r\n b"),
        (6, "A b"),
        (7, "a b "),
        (8, "a b"),
    ]
    assert collect(
        mark_duplicates(make_documents_df(spark, rows)), *COLUMNS
    ) == Counter(
        [(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False)]
        + [(doc_id, doc_id, 1, True) for doc_id in (6, 7, 8)]
    )


@pytest.mark.parametrize(
    "digest", [md5_bytes, lambda content: F.octet_length(content) % 2]
)
def test_handles_edge_case_rows_and_hash_collisions(spark, digest):
    rows = [
        *edge_case_rows(),
        (4, "another text under a taken id"),
        (None, "nameless"),
        (None, None),
    ]
    marked_df = mark_duplicates(make_documents_df(spark, rows), digest=digest)
    assert collect(marked_df, *COLUMNS) == brute_force(rows)


def test_deduplicates_large_group_and_preserves_columns(spark):
    rows = [(doc_id, "same") for doc_id in range(10, 3000)] + [
        (10, "same"),
        (1, "other"),
    ]
    docs = make_documents_df(
        spark, rows, (*CONFLICTING_COLUMNS, "kept", "keep_id", "content")
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect(deduped_df, "doc_id", "kept") == Counter([(1, "kept"), (10, "kept")])


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    marked_df = mark_duplicates(make_documents_df(spark, [], ("kept",)))
    assert marked_df.collect() == [] and dict(marked_df.dtypes)["kept"] == "boolean"
    assert not re.search(
        "Python|Pandas|InArrow", marked_df._jdf.queryExecution().toString()
    )
