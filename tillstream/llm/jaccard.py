"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Prefilter most documents and keep one representative per group of exact duplicates. Compute
   shingle frequencies over the candidates and prune those with too many unique shingles to match.
2. Group documents that are equally similar to every other document into an equivalence class.
3. Apply prefix filtering: similar sets must share one of their rarest tokens. Bucket each class by
   one prefix token (the `home` column) and split each bucket into trees of bounded size.
4. Join two trees in a task if their buckets share a prefix token and pass the size filter. A
   dual-tree traversal finds similar pairs (links), and the task emits only a spanning forest and
   link counts. Sets in a large bucket are shuffled as deltas from its core tokens and linked in bulk.
5. Merge the forests into connected components.

Document pairs are never materialised outside a task. Shingles are compared by 58-bit hashes.
"""

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import arrays, sharing, sieve
from tillstream.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    restore_columns,
    select_keyed_texts,
)
from tillstream.llm.runtime import Stage, keep, map_batches, map_groups, staging
from tillstream.llm.signature_tree import (
    compute_overlap_requirements,
    find_similar_pairs,
    summarize_guaranteed_matches,
)
from tillstream.operators.graphs import find_connected_components
from tillstream.operators.joins import lookup_join

# Upper bounds on the average number of sets and tokens per tree.
TREE_SETS = 1024
TREE_TOKENS = 400_000

_BYTES_PER_WORD = 6

# A host bucket's own trees are numbered first and joined with all trees. Guest trees, which hold
# sets routed from other buckets, are joined only with the host's trees.
_TREE = "IF(home = host, pmod(xxhash64(class), trees), trees + pmod(xxhash64(class), guest_trees))"
_TREES_TO_MEET = "IF(home = host, trees + guest_trees, trees)"
_LACKING = "array_except(core, tokens)"
_CREDIT = f"IF(core IS NULL, 0L, size(core) - 2L * size({_LACKING}))"
_DIFFERENCES = (
    f"IF(core IS NULL, tokens, concat({_LACKING}, array_except(tokens, core)))"
)


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    tree_sets: int = TREE_SETS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and, if `count_links` is set, `n_links` to every row.

    Each document is represented by its distinct shingles of `words` words, with A-Z lowercased; a
    shorter text is one shingle. Two documents are linked if 100 * intersection >= `percent` * union.
    `component_id` is the minimum id in the connected component, and `n_links` is the number of
    directly linked documents. Counting links requires joining every tree pair in a large
    near-duplicate cluster; the components are exact either way.

    A null or blank text has no shingles and no links. Texts are never truncated. Null ids sort
    last, so `component_id` is null only if the component has no other id. Duplicate rows count as
    one document and all receive its result. Other columns are preserved unless an output column
    has the same name. Empty input produces empty output.
    """
    return restore_columns(
        join_results(
            docs,
            _find_connected_components(docs, words, percent, count_links, tree_sets),
        ),
        n_shingles=F.col("size"),
        component_id=F.nullif(F.col("first.id"), F.lit(NULL_ID_SENTINEL)),
        **({"n_links": F.col("links")} if count_links else {}),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, tree_sets: int = TREE_SETS
) -> DataFrame:
    """Return the lowest-id document of each `cluster_near_duplicates` component, unchanged.

    Ties between different texts with the same id are broken by text hash. Duplicate rows are
    either all kept or all dropped.
    """
    components = _find_connected_components(
        docs, words, percent, count_links=False, tree_sets=tree_sets
    )
    return restore_columns(
        join_results(docs, components).filter(
            F.struct(*DOC_KEY_COLUMNS) == F.col("first")
        )
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of a batch and the shingle count per text."""
    data, offsets = arrays.to_byte_buffers(texts)
    words = arrays.split_words(data, offsets)
    hashes = arrays.hash_slices(arrays.lower_ascii(data), words.starts, words.ends)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    starts, counts = arrays.window_starts(words.counts + padding, width)
    return arrays.hash_windows(hashes, width)[starts], counts


def _find_connected_components(
    docs: DataFrame, words: int, percent: int, count_links: bool, tree_sets: int
) -> DataFrame:
    """Return the set `size`, `links` count and minimum component key (`first`) per document key."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity lies between 1 and 100."
        )
    with staging(docs.sparkSession) as stage:
        texts, hasher = select_keyed_texts(docs), partial(shingle_hashes, width=words)
        sketches = stage(sieve.build_sketches(texts, hasher, percent))
        doc_digests = sketches.select(*DOC_KEY_COLUMNS, "size", "digest").distinct()
        unique_docs = stage(
            doc_digests.groupBy("digest")
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
                F.count("*").alias("members"),
            )
            .select("digest", "first.*", "members")
        )
        candidates = stage(
            unique_docs.join(sieve.find_candidates(sketches).hint("merge"), "digest")
        )
        texts = stage(
            lookup_join(
                texts, candidates.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left_semi"
            )
        )
        shared_tokens = sharing.shared_tokens(
            texts, hasher, _BYTES_PER_WORD, stage, passes=2
        )
        sets = stage(
            map_batches(
                stage(shared_tokens),
                partial(_compute_set_metadata, percent=percent),
                "id long, tag long, size long, class binary, home long, prefix int,"
                " tokens array<long>",
            )
        )
        candidate_sets = sets.filter("class IS NOT NULL")
        unique_docs = stage(
            unique_docs.join(
                candidate_sets.select(*DOC_KEY_COLUMNS, "class").hint("merge"),
                DOC_KEY_COLUMNS,
                "left",
            )
        )
        classes = stage(_build_equivalence_classes(candidate_sets, unique_docs))
        forests = []
        if not count_links:
            classes, forests = _precluster_skewed_buckets(
                classes, percent, tree_sets, stage
            )
        forest = reduce(
            DataFrame.union, forests, _join_trees(classes, percent, tree_sets, stage)
        )
        candidate_docs = unique_docs.filter("class IS NOT NULL")
        pruned_docs = unique_docs.filter("class IS NULL")
        clustered_docs = lookup_join(
            candidate_docs, _merge_forests(classes, forest), ["class"]
        )
        results = clustered_docs.select("digest", "first", "links").union(
            pruned_docs.select(
                "digest", F.struct(*DOC_KEY_COLUMNS), F.col("members") - 1
            )
        )
        return keep(
            lookup_join(doc_digests, results.hint("merge"), ["digest"]).drop("digest")
        )


def _compute_set_metadata(batch: pa.RecordBatch, percent: int):
    """Compute the equivalence class, bucket, prefix length and tokens of each candidate document."""
    tokens, counts = sharing.flatten_tokens(batch["tokens"])
    ids, tags, sizes = (batch[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "size"))
    # Unique shingles have the lowest frequency, so they occupy the start of the prefix.
    prefix_lengths = counts - (percent * sizes + 99) // 100 + 1
    is_candidate = (prefix_lengths > 0) & (sizes > 0)
    tokens = tokens[np.repeat(is_candidate, counts)]
    offsets = arrays.counts_to_offsets(counts * is_candidate)
    classes = [None] * len(sizes)
    buckets = np.zeros(len(sizes), np.int64)
    for row in np.flatnonzero(is_candidate):
        doc_tokens = tokens[offsets[row] : offsets[row + 1]]
        # Bucket by the first of the most frequent prefix tokens; near-duplicates usually share it.
        buckets[row] = doc_tokens[
            doc_tokens.searchsorted(
                doc_tokens[prefix_lengths[row] - 1] & ~sharing.HASH_MASK
            )
        ]
        class_key = doc_tokens.tobytes() + sizes[row].tobytes()
        if 100 * len(doc_tokens) < percent * (2 * sizes[row] - len(doc_tokens)):
            # Such documents have the same matches but do not match each other, so separate them.
            class_key += b"/" + ids[row].tobytes() + tags[row].tobytes()
        classes[row] = hashlib.blake2b(class_key, digest_size=16).digest()
    return (
        ids,
        tags,
        sizes,
        classes,
        buckets,
        prefix_lengths,
        pa.ListArray.from_arrays(offsets, tokens),
    )


def _build_equivalence_classes(sets: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Return each class with its `node` id, token set, minimum key (`first`) and `members` count."""
    class_stats = unique_docs.groupBy("class").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
        F.sum("members").alias("members"),
    )
    return (
        sets.groupBy("class")
        .agg(
            *(
                F.any_value(name).alias(name)
                for name in ("home", "prefix", "size", "tokens")
            )
        )
        .join(class_stats.hint("merge"), "class")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _precluster_skewed_buckets(
    classes: DataFrame, percent: int, tree_sets: int, stage: Stage
) -> tuple[DataFrame, list[DataFrame]]:
    """Pre-cluster skewed buckets in linear time, using a ring of overlapping trees.

    Each large component found becomes a bucket with a negative id, whose trees need not be joined
    with each other. Returns the classes with their updated buckets and the spanning forests.
    """
    skewed_buckets = stage(_compute_bucket_sizes(classes, tree_sets).filter("load > 2"))
    if skewed_buckets.isEmpty():
        return classes, []
    slot_expr = "pmod(xxhash64(class), 2 * trees)"
    ring = lookup_join(classes, skewed_buckets, ["home"], "inner").selectExpr(
        "*",
        "home AS host",
        f"explode(array({slot_expr}, ({slot_expr} + 1) % (2 * trees))) AS tree",
    )
    forest = stage(
        _traverse(ring.selectExpr("*", "tree AS other", "0L AS credit"), percent)
    )
    with_roots = classes.join(_find_roots(forest), "node", "left")
    new_buckets = with_roots.select(
        "node", "size", F.expr("-1 - coalesce(parent, node) AS home")
    )
    new_buckets = lookup_join(
        new_buckets,
        _compute_bucket_sizes(new_buckets, tree_sets).filter("load > 1"),
        ["home"],
        "left_semi",
    )
    rebucketed = classes.join(
        new_buckets.selectExpr("node", "home AS crowd"), "node", "left"
    )
    return stage(rebucketed.withColumn("home", F.coalesce("crowd", "home"))), [forest]


def _join_trees(
    classes: DataFrame, percent: int, tree_sets: int, stage: Stage
) -> DataFrame:
    """Join each bucket's trees with each other and with the trees of buckets routed to it.

    In each candidate pair, the smaller bucket (guest) is routed to the larger (host). All guests
    of a host share the same trees, so a large bucket is not shuffled once per small bucket.
    """
    buckets = _compute_bucket_sizes(classes, tree_sets)
    host_loads = buckets.selectExpr("home AS host", "load AS host_load")
    guest_routes = stage(
        lookup_join(
            lookup_join(
                _find_candidate_bucket_pairs(classes, percent), buckets, ["home"]
            ),
            host_loads,
            ["host"],
        )
        .filter("load < host_load OR load = host_load AND home < host")
        .select("home", "host", "load")
    )
    guest_tree_counts = guest_routes.groupBy("host").agg(
        F.ceil(F.sum("load")).alias("guest_trees")
    )
    hosts = stage(
        buckets.withColumnRenamed("home", "host")
        .join(guest_tree_counts, "host", "left")
        .filter("sets > 1 OR guest_trees > 0")
        .join(_find_core_tokens(classes, buckets), "host", "left")
        .selectExpr("host", "trees", "zeroifnull(guest_trees) AS guest_trees", "core")
    )
    routes = guest_routes.select("home", "host").union(hosts.select("host", "host"))
    tree_assignments = (
        lookup_join(classes, lookup_join(routes, hosts, ["host"]), ["home"], "inner")
        .withColumns({"credit": F.expr(_CREDIT), "tokens": F.expr(_DIFFERENCES)})
        .withColumn("tree", F.expr(_TREE))
        .withColumn("other", F.expr(f"explode(sequence(0L, {_TREES_TO_MEET} - 1))"))
    )
    return stage(_traverse(tree_assignments, percent))


def _compute_bucket_sizes(classes: DataFrame, tree_sets: int) -> DataFrame:
    """Return each bucket's `sets` count, fractional tree count (`load`) and its ceiling (`trees`)."""
    load = F.greatest(F.count("*") / tree_sets, F.sum("size") / TREE_TOKENS)
    return classes.groupBy("home").agg(
        F.count("*").alias("sets"), load.alias("load"), F.ceil(load).alias("trees")
    )


def _find_core_tokens(classes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the tokens (`core`) present in over half the sets of each multi-tree bucket (`host`)."""
    return (
        lookup_join(classes, buckets.filter("trees > 1"), ["home"], "inner")
        .selectExpr("home AS host", "sets", "explode(tokens) AS token")
        .groupBy("host", "sets", "token")
        .count()
        .filter("2 * count > sets")
        .groupBy("host")
        .agg(F.collect_list("token").alias("core"))
    )


def _find_candidate_bucket_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Return the bucket pairs (`home`, `host`) that share a prefix token and pass the size filter."""
    postings = (
        classes.selectExpr("home", "size", "explode(slice(tokens, 1, prefix)) AS token")
        .groupBy("token", "home")
        .agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    host_postings = postings.toDF("token", "host", "host_least", "host_most")
    size_filter = (
        f"100 * most >= {percent} * host_least AND 100 * host_most >= {percent} * least"
    )
    pairs = lookup_join(postings, host_postings, ["token"], "inner").filter(
        f"home != host AND {size_filter}"
    )
    return pairs.select("home", "host").distinct()


def _traverse(seats: DataFrame, percent: int) -> DataFrame:
    """Join each (`tree`, `other`) pair and return the spanning forest (`node`, `parent`, `links`)."""
    tree_pairs = seats.selectExpr(
        *("host", "least(tree, other) AS left", "greatest(tree, other) AS right"),
        *("tree", "node", "members", "size", "credit", "tokens"),
    )
    schema = "node long, parent long, links long"
    return map_groups(
        tree_pairs,
        ["host", "left", "right"],
        partial(_join_tree_pair, percent=percent),
        schema,
    )


def _join_tree_pair(sets: pa.Table, percent: int):
    """Join two trees or self-join one. Sort leaves by required overlap to keep ranges narrow."""
    required_overlaps = compute_overlap_requirements(
        sets["size"].to_numpy(), sets["credit"].to_numpy(), percent
    )
    order = np.lexsort((required_overlaps, sets["tree"].to_numpy()))
    sets, required_overlaps = sets.take(order), required_overlaps[order]
    split = np.count_nonzero(sets["tree"].to_numpy() == sets["left"].to_numpy())
    if sets["left"][0] != sets["right"][0] and split in (0, sets.num_rows):
        return [], [], []
    nodes, member_counts, sizes = (
        sets[name].to_numpy() for name in ("node", "members", "size")
    )
    token_lists = sets["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    counts = token_lists.value_lengths().to_numpy()
    src, dst = find_similar_pairs(
        tokens, counts, sizes, split, percent, sets["credit"].to_numpy()
    )
    link_counts, matches = summarize_guaranteed_matches(
        required_overlaps, member_counts, split
    )
    np.add.at(link_counts, src, member_counts[dst])
    np.add.at(link_counts, dst, member_counts[src])
    rank = arrays.dense_ranks(nodes)
    edges = np.append(rank[src], rank), np.append(rank[dst], rank[matches])
    parents = np.sort(nodes)[_min_component_labels(len(nodes), *edges)[rank]]
    return (
        nodes[link_counts > 0],
        parents[link_counts > 0],
        link_counts[link_counts > 0],
    )


def _min_component_labels(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the minimum vertex id in its connected component."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _find_roots(forest: DataFrame) -> DataFrame:
    return find_connected_components(
        forest.filter("node > parent").select("node", "parent")
    )


def _merge_forests(classes: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the per-member `links` count and minimum component key (`first`) of each `class`."""
    nodes = (
        classes.selectExpr("node", "class", "first", "members - 1 AS links")
        .unionByName(forest.drop("parent"), allowMissingColumns=True)
        .unionByName(_find_roots(forest), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("class", "first")),
            F.sum("links").alias("links"),
            F.coalesce(F.min("parent"), "node").alias("root"),
        )
    )
    min_keys = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(nodes.drop("first"), min_keys, ["root"]).select(
        "class", "first", "links"
    )
