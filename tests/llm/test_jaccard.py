import itertools
import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    collect,
    make_documents_df,
    nulls_last_key,
    mutate,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import jaccard, jobs, sharing, sieve, signature_tree
from tillstream.llm.corpus import select_keyed_texts
from tillstream.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    shingle_hashes,
)
from tillstream.llm.runtime import staging

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def make_shingles(text, width) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def is_similar(a: set, b: set, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force(rows, width, percent) -> Counter:
    distinct = sorted(set(rows), key=lambda row: nulls_last_key(row[0]))
    sets = [make_shingles(text, width) for _, text in distinct]
    component, degrees = list(range(len(sets))), Counter()
    for a, b in itertools.combinations(range(len(sets)), 2):
        if is_similar(sets[a], sets[b], percent):
            degrees.update([a, b])
            low, high = sorted([component[a], component[b]])
            component = [low if label == high else label for label in component]
    return Counter(
        (row[0], len(sets[idx]), distinct[component[idx]][0], degrees[idx])
        for row in rows
        for idx in [distinct.index(row)]
    )


def near_duplicate_rows() -> list[tuple]:
    """Return a large cluster near the similarity threshold, a transitive chain, and short texts."""
    base, texts = generate_text(1, 150), []
    texts += [mutate(base, seed, seed % 7) for seed in range(150)]
    texts += itertools.accumulate(
        range(30),
        lambda text, seed: mutate(text, seed, 2),
        initial=generate_text(2, 150),
    )
    texts += [generate_text(seed, seed % 9, vocabulary=3) for seed in range(120)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 8, 10**6)}" for seed in range(10)
    ] + [generate_text(3, 60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(20)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17]).upper()),
        (3, " ".join(words[4:])),
    ]
    assert collect(
        cluster_near_duplicates(make_documents_df(spark, rows), 1, 85), *COLUMNS
    ) == Counter([(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)])


def test_handles_edge_case_rows_and_groups_split_across_trees(spark):
    rows = edge_case_rows() + [
        (100 + doc_id, text) for doc_id, text in near_duplicate_rows()
    ]
    rows += [(6, generate_text(77, 40)), (None, generate_text(78, 40))]
    clustered_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 4, 85, tree_sets=16
    )
    assert collect(clustered_df, *COLUMNS) == brute_force(rows, 4, 85)


def test_dedup_keeps_lowest_id_per_component(spark):
    rows = edge_case_rows() + [
        (100 + doc_id, text) for doc_id, text in near_duplicate_rows()
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs, tree_sets=16)
    assert deduped_df.columns == docs.columns
    expected = brute_force(rows, 5, 80).elements()
    assert collect(deduped_df, "doc_id") == Counter(
        (row[0],) for row in expected if row[0] == row[2]
    )


def test_empty_trees_add_no_edges(spark):
    rows = [(n, mutate(generate_text(n // 3, 200), n, 1)) for n in range(60)]
    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows), tree_sets=1)
    assert collect(clustered_df, *COLUMNS) == brute_force(rows, 5, 80)


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(make_documents_df(spark, [], ("n_links",))).collect()
        == []
    )


def test_job_matches_brute_force(spark, small_corpus):
    result = Counter(
        map(tuple, jobs.near_duplicate_components(spark, small_corpus).collect())
    )
    assert result == brute_force(
        read_table_rows(small_corpus, "documents", "doc_id", "text"), 4, 85
    )


def test_full_shingle_count_runs_only_on_deduplicated_candidates(spark, monkeypatch):
    counted_ids = []
    shared_tokens = sharing.shared_tokens

    def spy_shared_tokens(texts, *args, **kwargs):
        counted_ids.extend(row.id for row in texts.collect())
        return shared_tokens(texts, *args, **kwargs)

    monkeypatch.setattr(sharing, "shared_tokens", spy_shared_tokens)
    texts = [
        f"{generate_text(0, 12)} {generate_text(seed, 200, 10**6)}"
        for seed in range(1, 61)
    ]
    rows = list(enumerate([*texts, mutate(texts[0], 1, 1), *[texts[0]] * 20, texts[1]]))
    clustered_df = cluster_near_duplicates(make_documents_df(spark, rows), 4, 85)
    assert collect(clustered_df, *COLUMNS) == brute_force(rows, 4, 85)
    assert sorted(counted_ids) == [0, 60]


@pytest.mark.parametrize(("percent", "mark"), [(30, "mark"), (85, "mark"), (85, "7L")])
def test_candidate_filter_keeps_similar_pairs_whose_smallest_hashes_differ(
    spark, percent, mark
):
    hasher = partial(shingle_hashes, width=1)
    texts = []
    for size in range(7, 150):
        words = np.array([f"s{size}w{number}" for number in range(size)])
        words = words[np.argsort(sharing.truncate_hashes(hasher(pa.array(words))[0]))]
        texts += [" ".join(words), " ".join(words[size * (100 - percent) // 100 :])]
    rows = list(enumerate(texts + texts[::3] * 3))
    with staging(spark) as stage:
        sketches = stage(
            sieve.build_sketches(
                select_keyed_texts(make_documents_df(spark, rows)), hasher, percent
            )
        )
        assert sieve.find_candidates(
            sketches.withColumn("mark", F.expr(mark))
        ).count() == len(texts)


def test_large_near_duplicate_group_is_delta_encoded(spark, monkeypatch):
    avg_token_counts, traverse = [], jaccard._traverse

    def spy_traverse(assignments_df, percent):
        avg_token_counts.append(
            assignments_df.selectExpr("avg(size(tokens))").first()[0]
        )
        return traverse(assignments_df, percent)

    monkeypatch.setattr(jaccard, "_traverse", spy_traverse)
    rows = [(n, mutate(generate_text(1, 400), n % 180, n % 6)) for n in range(200)]
    clustered_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 4, 85, tree_sets=16
    )
    assert collect(clustered_df, *COLUMNS) == brute_force(rows, 4, 85)
    assert avg_token_counts[0] < 40


def test_hot_shingle_is_detected_as_shared_without_bucket_skew(spark):
    rows = [(n, f"everywhere pair{n // 2} own{n}") for n in range(400)]
    with staging(spark) as stage:
        texts = select_keyed_texts(make_documents_df(spark, rows))
        hasher = partial(shingle_hashes, width=1)
        shared = sharing.shared_tokens(
            texts, hasher, 8, stage, bucket_hashes=100
        ).toArrow()
    tokens, counts = sharing.flatten_tokens(shared["tokens"])
    assert shared["size"].to_pylist() == [3] * 400 and counts.tolist() == [2] * 400
    assert Counter((tokens >> sharing.HASH_BITS).tolist()) == {1: 400, 31: 400}


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 40),
    st.sampled_from([30, 50, 85, 100]),
)
def test_traversal_finds_same_pairs_as_brute_force(sets, split, percent):
    split, sizes = min(split, len(sets)), np.array(
        [len(token_set) for token_set in sets]
    )
    tokens = np.array([token for token_set in sets for token in token_set])
    pairs = signature_tree.find_similar_pairs(tokens, sizes, sizes, split, percent)
    assert sorted(zip(*pairs)) == [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if (split == len(sets) or a < split <= b)
        and is_similar(sets[a], sets[b], percent)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 23), max_size=5), min_size=1, max_size=40),
    st.integers(1, 40),
    st.sampled_from([50, 70, 85, 100]),
)
def test_guaranteed_matches_and_traversal_count_each_edge_once(deltas, split, percent):
    core = set(range(20))
    split = min(split, len(deltas))
    sets = [core ^ delta for delta in deltas]
    sizes, credits = np.array([(len(s), len(s & core) - len(core - s)) for s in sets]).T
    required_overlaps = signature_tree.compute_overlap_requirements(
        sizes, credits, percent
    )
    is_right = np.arange(len(sets)) >= split
    order = np.lexsort((required_overlaps, is_right))
    tokens = np.array([token for idx in order for token in deltas[idx]], np.int64)
    counts = np.array([len(deltas[idx]) for idx in order])
    pairs = signature_tree.find_similar_pairs(
        tokens, counts, sizes[order], split, percent, credits[order]
    )
    degrees, _ = signature_tree.summarize_guaranteed_matches(
        required_overlaps[order], np.ones_like(required_overlaps), split
    )
    np.add.at(degrees, np.concatenate(pairs), 1)
    candidate_mask = (
        is_right[:, None] != is_right
        if is_right.any()
        else ~np.eye(len(sets), dtype=bool)
    )
    assert degrees.tolist() == [
        sum(
            is_similar(sets[a], sets[b], percent)
            for b in np.flatnonzero(candidate_mask[a])
        )
        for a in order
    ]


def test_prunes_dissimilar_subtrees_before_reaching_leaves(monkeypatch):
    comparison_counts = []
    may_link = signature_tree.may_link

    def spy_may_link(left_level, left_indices, *args):
        comparison_counts.append(len(left_indices))
        return may_link(left_level, left_indices, *args)

    monkeypatch.setattr(signature_tree, "may_link", spy_may_link)
    tokens = np.array(
        [10 * (leaf // 2) + token for leaf in range(1024) for token in range(10)]
    )
    sizes = np.full(1024, 10)
    left_indices, _ = signature_tree.find_similar_pairs(tokens, sizes, sizes, 1024, 80)
    assert len(left_indices) == 512 and sum(comparison_counts) < 4 * 1024


@pytest.mark.parametrize("setting", [{"words": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        cluster_near_duplicates(make_documents_df(spark, []), **setting)
