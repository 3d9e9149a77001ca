import math
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.samples import (
    make_documents_df,
    nulls_last_key,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import jobs, wand
from tillstream.llm.search import partition_documents, build_index, search, store_index
from tillstream.session import overridden


def count_terms(text) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force(rows, queries, k) -> list[tuple]:
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in docs) / len(docs)
    result = []
    idf = {
        t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t, n in doc_freq.items()
    }
    for query_id, text in queries:
        query_terms, hits = count_terms(text).keys(), []
        for doc_id, counts in docs:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
            matched_terms = query_terms & counts.keys()
            if score := sum(
                idf[t] * 2.2 * counts[t] / (counts[t] + length_norm)
                for t in matched_terms
            ):
                hits.append((doc_id, round(score, 6)))
        hits.sort(key=lambda hit: (-hit[1], nulls_last_key(hit[0])))
        result += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return result


def assert_same_hits(hits_df, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=repr) for rows in (hits_df.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=2e-6
    )


def make_shard(impacts: np.ndarray) -> wand.Shard:
    """Build a shard from an impact matrix: one posting list per row, one document per column."""
    term_ids, doc_indices = np.nonzero(impacts)
    ids = np.arange(impacts.shape[1])
    counts = np.count_nonzero(impacts, axis=1)
    return wand.Shard(
        ids, counts, doc_indices.astype(np.uint16), impacts[term_ids, doc_indices]
    )


def test_search_handles_edge_cases_and_ties_across_shards_and_waves(spark, out):
    rows = edge_case_rows() + [
        (100 + n, generate_text(n % 150, 5 + n % 150, 400)) for n in range(600)
    ]
    queries = [
        *edge_case_rows(),
        *rows[20::25],
        (None, "Naïve, CAFÉ!"),
        (7, "unheard-of"),
    ]
    store_index(build_index(make_documents_df(spark, rows[:50])), out)
    index_df = store_index(
        build_index(make_documents_df(spark, rows[50:]), shard_docs=70), out
    )
    assert index_df.select("wave").distinct().count() > 2
    hits_df = search(index_df, make_documents_df(spark, queries), k=3)
    assert_same_hits(hits_df, brute_force(rows, queries, 3))


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_hits(spark, out, rows, queries):
    hits_df = search(
        store_index(build_index(make_documents_df(spark, rows)), out),
        make_documents_df(spark, queries),
    )
    assert (
        hits_df.columns == ["query_id", "rank", "doc_id", "score"]
        and hits_df.collect() == []
    )


def test_skips_blocks_without_pivot():
    # One term occurs in all 4,096 documents; a rare, high-weight term occurs in only four.
    postings = np.concatenate([np.arange(4096), [3, 5, 8, 4000]]).astype(np.uint16)
    shard = wand.Shard(np.arange(4096), np.array([4096, 4]), postings, np.ones(4100))
    query = np.array([0, 2]), np.array([0, 1]), np.array([0.1, 7.0]), np.zeros(1)
    [(_, ids, scores)] = shard.top(*query, k=3)
    assert ids.tolist() == [3, 5, 8] and scores.tolist() == [7.1] * 3
    assert (shard.opened_blocks, shard.blocks) == (2, 64)


def test_skips_block_when_no_single_document_reaches_threshold():
    # The first document has all eight terms and the rest have one each, so every block has all eight.
    term_mask = (np.arange(4096) % 8 == np.arange(8)[:, None]) | (np.arange(4096) == 0)
    shard = make_shard(term_mask.astype(float))
    [(_, ids, scores)] = shard.top(
        np.array([0, 8]), np.arange(8), np.ones(8), np.zeros(1), k=1
    )
    assert ids.tolist() == [0] and scores.tolist() == [8.0]
    assert (shard.opened_blocks, shard.blocks) == (1, 64)


@pytest.mark.parametrize("docs, queries", [(1, 3), (65, 300), (3000, 700), (2**16, 20)])
@pytest.mark.parametrize("spread", [1.0, 2.0**-14, 0.0])
def test_shard_ranking_is_exact_for_close_scores(docs, queries, spread):
    rng = np.random.default_rng(docs)
    term_probs = 1 / np.arange(1, 61)
    term_mask = rng.random((60, docs)) < term_probs[:, None]
    impacts = term_mask * (1 + spread * rng.integers(64, size=term_mask.shape) / 64)
    query_mask = rng.random((queries, 60)) < term_probs / 2
    weights = rng.integers(1, 9, 60) / 2
    query_mask[::2] = np.arange(60) == 0
    query_mask[-1] = False
    scores = (query_mask * weights @ impacts).round(6)
    top_docs = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (q, d, scores[q, d])
        for q in range(queries)
        for d in top_docs[q]
        if scores[q, d]
    ]

    offsets = np.append(0, query_mask.sum(axis=1).cumsum())
    term_ids = np.flatnonzero(query_mask) % 60
    hits = make_shard(impacts).top(offsets, term_ids, weights, np.zeros(queries), k=5)
    assert [hit for batch in hits for hit in zip(*batch)] == expected


def test_shard_without_terms_returns_no_hits(spark, out):
    rows = [(1, None), (2, "?"), (3, "a b"), (4, "b")]
    queries = [(5, "b c"), (6, "")]
    store_index(build_index(make_documents_df(spark, rows[:2])), out)
    index_df = store_index(build_index(make_documents_df(spark, rows[2:])), out)
    assert_same_hits(
        search(index_df, make_documents_df(spark, queries)),
        brute_force(rows, queries, 10),
    )


def test_partitioning_fills_shards_with_similar_documents(spark):
    # Two synthetic languages at two document lengths, spread round-robin over many small partitions.
    texts = [f"{word} " * length for word in ("the", "der") for length in (5, 200)]
    rows = [(n, f"{texts[n % 4]} w{n}") for n in range(4000)]
    docs_df = partition_documents(
        make_documents_df(spark, rows).repartition(40), shard_docs=500
    )
    shards = [
        row.ids for row in build_index(docs_df, shard_docs=500).select("ids").collect()
    ]
    assert sorted(doc_id for ids in shards for doc_id in ids) == list(range(4000))
    assert len(shards) <= 11
    assert sum(len({doc_id % 4 for doc_id in ids}) > 1 for ids in shards) <= 3


def test_partitioning_balances_long_duplicates_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr("tillstream.llm.search.SHARD_BYTES", 2**18)
    rows = [(n, "tiny" if n % 2 else "long " * 200) for n in range(4000)]
    docs_df = partition_documents(make_documents_df(spark, rows))
    sizes = docs_df.selectExpr(
        "spark_partition_id() AS part", "octet_length(text) AS size"
    )
    sizes = [size for _, size in sizes.groupBy("part").sum("size").collect()]
    assert sum(sizes) == 2000 * 1004 and max(sizes) < 1.2 * 2**18


@pytest.mark.parametrize("rows", [[], [(None, None)] * 2, edge_case_rows()])
def test_partitioning_preserves_all_rows(spark, rows):
    partitioned_df = partition_documents(make_documents_df(spark, rows), shard_docs=4)
    assert Counter(map(tuple, partitioned_df.collect())) == Counter(rows)


def test_shard_built_in_chunks_has_one_posting_list_per_term(spark, out):
    rows = [(n, generate_text(n, 30) * (n > 9) + " " * 2**20) for n in range(28)]
    index_df = store_index(
        build_index(make_documents_df(spark, rows).sort("doc_id").coalesce(1)), out
    )
    queries = [(n, generate_text(n, 30)) for n in (10, 27)]
    assert index_df.count() == 1
    assert_same_hits(
        search(index_df, make_documents_df(spark, queries)),
        brute_force(rows, queries, 10),
    )


def test_job_fills_shards_regardless_of_input_partitioning(spark, out, monkeypatch):
    shard_counts = []

    def search_spy(index, queries, k):
        shard_counts.append(index.count())
        return search(index, queries, k)

    monkeypatch.setattr(jobs.search, "search", search_spy)
    rows = [(n, generate_text(n, 20)) for n in range(200)]
    make_documents_df(spark, rows).repartition(12).write.parquet(
        f"{out}/documents.parquet"
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "12"}):
        assert_same_hits(
            jobs.similar_documents(spark, out), brute_force(rows, rows[::20], 10)
        )
    assert shard_counts == [1]


def test_job_matches_brute_force(spark, corpus):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    expected = brute_force(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_hits(jobs.similar_documents(spark, corpus), expected)
