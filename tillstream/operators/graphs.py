"""Graph analysis of customers linked by shared transactions or identical purchases.

A group of n linked customers is represented with O(n) edges rather than one edge per pair.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.operators.decoding import get_accepted_messages
from tillstream.operators.joins import lookup_join
from tillstream.operators.sales import HAS_CUSTOMER_AND_TIME, verdicts
from tillstream.sources.scratch import make_rolling_stage, stage, within

# Pruning rewrites the edge table, which costs about as much as traversing two hops.
HOPS_PER_PRUNING = 4


def linked_accounts(messages: DataFrame) -> DataFrame:
    """Assign each account to a connected component, linking accounts that share a transaction."""
    account_transactions = stage(
        get_accepted_messages(messages, "id", "customer")
        .selectExpr("nullif(id_transacao, '') AS id_transacao", "customer.text AS node")
        .filter("node IS NOT NULL")
    )
    shared_transactions = (
        account_transactions.filter("id_transacao IS NOT NULL")
        .groupBy("id_transacao")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter("parent < last")
    )
    edges = lookup_join(
        account_transactions, shared_transactions, ["id_transacao"], "inner"
    ).filter("node > parent")
    roots = find_connected_components(edges.select("node", "parent"))
    child_counts = roots.groupBy(F.col("parent").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    accounts = (
        account_transactions.select("node").distinct().join(roots, "node", "left")
    )
    account_groups = accounts.selectExpr(
        "node AS id_cliente", "coalesce(parent, node) AS group_id"
    )
    return lookup_join(account_groups, child_counts, ["group_id"]).selectExpr(
        "id_cliente", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's minimum. Input edges must have `parent < node`.

    This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Long chains converge in few iterations, and the
    number of edges never grows.
    """
    rolling_stage = make_rolling_stage(edges.sparkSession)
    edges = rolling_stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = rolling_stage(_small_star(_large_star(edges)))
    return edges


def compute_fraud_distances(
    purchases: DataFrame, reviews: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute each customer's hop count to confirmed fraud via identical high-value purchases."""
    fraud_ids = verdicts(reviews).filter("fraude").select("id_transacao")
    customer_purchases = purchases.filter("id_cliente IS NOT NULL")
    sources = lookup_join(
        customer_purchases, fraud_ids, ["id_transacao"], "left_semi"
    ).selectExpr("id_cliente AS node")
    eligible_purchases = purchases.filter(
        f"{HAS_CUSTOMER_AND_TIME} AND categoria IS NOT NULL"
    )
    memberships = eligible_purchases.filter(
        F.col("valor_total") > threshold
    ).selectExpr(
        "id_cliente AS node",
        "concat_ws('/', valor_total, date_trunc('minute', vendido_em), categoria) AS circle",
    )
    shared_groups = (
        memberships.groupBy("circle")
        .agg(F.expr("min(node) < max(node) AS is_shared"))
        .filter("is_shared")
    )
    edges = lookup_join(memberships, shared_groups, ["circle"], "left_semi")
    return find_nearest_sources(edges, sources).selectExpr(
        "node AS id_cliente", "hops", "source AS nearest_source"
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search; nodes in the same group (`circle`) are adjacent.

    Returns each reachable `node` with its distance in `hops` and the smallest `source` at that
    distance. Every few hops, visited nodes (and thus fully explored groups) are pruned from the
    edges, and their levels are compacted into one table.
    """
    rolling_stage = make_rolling_stage(memberships.sparkSession, _stage_in_folder)
    edges = rolling_stage(memberships.distinct())
    levels = [
        stage(sources.distinct().selectExpr("node", "0 AS hops", "node AS source"))
    ]
    visited = []
    for hops in itertools.count(1):
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, visited + levels)
        if len(levels) > HOPS_PER_PRUNING:
            visited.append(stage(reduce(DataFrame.unionByName, levels[:-1])))
            edges = rolling_stage(
                lookup_join(edges, visited[-1], ["node"], "left_anti")
            )
            levels = levels[-1:]
        frontier_groups = (
            lookup_join(edges, levels[-1], ["node"], "inner")
            .groupBy("circle")
            .agg(F.min("source").alias("source"))
        )
        neighbours = lookup_join(
            edges, frontier_groups, ["circle"], "inner"
        ).selectExpr("node", f"{hops} AS hops", "source")
        # Neighbours of the frontier can only be in the previous, current or next level.
        reached = (
            reduce(DataFrame.unionByName, levels[-2:], neighbours)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
        )
        levels.append(stage(reached.filter(f"hops = {hops}")))


def _stage_in_folder(rows: DataFrame, folder: str) -> DataFrame:
    with within(folder):
        return stage(rows)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .toDF("parent", "least")
    )
    with_grandparent = lookup_join(edges, grandparents, ["parent"])
    return with_grandparent.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        lookup_join(edges, min_parents, ["node"], "inner")
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = F.expr("any(has_parent) AND count(*) > 1 AS unfinished")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unfinished").isEmpty()
