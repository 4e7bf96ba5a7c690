"""Connected components and the 2-core of the user-article graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.matrix import (
    PAIR_COLUMNS,
    known_users,
    pair_counts,
    with_pair_count,
)
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize, release

# Leaf pruning usually converges in a few iterations; needing this many indicates dangling chains.
PASSES_PER_CHAIN_PRUNE = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for the endpoints of edges `(a, b)`, labelled by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest hash within two hops. A star contracts in one iteration, and each iteration
    removes a constant fraction of the other nodes, so even a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = materialize(edges.filter("a != b").distinct())
    while not mappings or not edges.isEmpty():
        min_hash_node = F.expr(
            f"min_by(component, xxhash64(component, {len(mappings)})) AS component"
        )
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
        neighbor_labels = adjacency.withColumn(
            "component", F.explode(F.array("node", "neighbor"))
        )
        neighbor_labels = neighbor_labels.groupBy("neighbor").agg(min_hash_node)
        mapping = materialize(
            skew_safe_join(adjacency, neighbor_labels, "neighbor")
            .groupBy("node")
            .agg(min_hash_node)
        )
        mappings.append(mapping)
        contracted = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        release(edges)
        edges = contracted

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def audience_components(pairs: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared articles.

    Returns `(user_id, component_id, component_users, component_articles)`, where `component_id` is
    the lowest user id in the component.
    """
    min_readers = materialize(
        pairs.groupBy("article_id").agg(F.min("user_id").alias("first"))
    )
    edges = pairs.join(min_readers, "article_id").selectExpr(
        "user_id AS a", "first AS b"
    )
    article_counts = min_readers.groupBy(F.col("first").alias("user_id")).count()
    members = materialize(
        known_users(pairs)
        .join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
        .join(article_counts, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("user_id").alias("component_id"),
        F.count("*").alias("component_users"),
        F.sum("count").alias("component_articles"),
    )
    return skew_safe_join(members, component_stats, "component").drop(
        "component", "count"
    )


def two_core(pairs: DataFrame) -> DataFrame:
    """Return the largest subset of pairs where every node has degree >= 2, with degree columns."""
    edges = _with_degrees(pairs)
    is_leaf_edge = F.least("user_pairs", "article_pairs") < 2
    for iteration in count(1):
        if edges.filter(is_leaf_edge).isEmpty():
            return edges
        remaining = edges.filter(~is_leaf_edge).select(*PAIR_COLUMNS)
        if iteration % PASSES_PER_CHAIN_PRUNE == 0:
            remaining = remaining.join(
                materialize(_dangling_chains(edges)), PAIR_COLUMNS, "left_anti"
            )
        previous, edges = edges, _with_degrees(remaining)
        release(previous)


def _with_degrees(pairs: DataFrame) -> DataFrame:
    with_user_degree = with_pair_count(pairs, "user_id", "user_pairs")
    with_degrees = skew_safe_join(
        with_user_degree,
        pair_counts(pairs, "article_id", "article_pairs"),
        "article_id",
    )
    return materialize(
        with_degrees.select(*PAIR_COLUMNS, "user_pairs", "article_pairs")
    )


def _dangling_chains(edges: DataFrame) -> DataFrame:
    """Return the pairs in unbranched chains that end in a leaf.

    Leaf pruning alone would remove these one edge per iteration.
    """
    unbranched = edges.filter("user_pairs <= 2 AND article_pairs <= 2")
    chains = unbranched.join(audience_components(unbranched), "user_id")
    dangling = chains.filter("user_pairs = 1 OR article_pairs = 1").select(
        "component_id"
    )
    return skew_safe_join(chains, dangling.distinct(), "component_id").select(
        *PAIR_COLUMNS
    )
