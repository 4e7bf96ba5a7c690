"""Extract root-to-leaf paths from reply trees using pointer-doubling self-joins.

Only ids and scores are joined, never message text. After `k` joins each message has a pointer to
its ancestor `2 ** k` levels up and the total score along that path, so the number of joins is
logarithmic in tree depth. The same jump tables then expand the selected paths, largest jump first.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import join_findings
from shelfwise.llm.storage import step
from shelfwise.plans.ranking import top_n_per_group, with_row_number

# Null turn numbers sort first.
NULL_TURN_SENTINEL = -(2**63)


def select_best_branches(edges: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return `(tree_id, branch, score, depth, message_id)` for messages on each tree's best paths.

    `edges` has `tree_id`, `message_id`, `parent_id` and `score`. A path runs from a root, at depth
    0, to a leaf, and its score is the mean of its message scores. `branch` ranks a tree's paths
    from 1 by that score; ties go to the longer path, then to the lower leaf id.

    A message whose parent is null, unknown or itself is a root. Null and NaN scores count as 0, and
    null tree or message ids are treated as ordinary ids. Rows with the same ids are deduplicated,
    keeping the lowest parent and highest score. Messages in a cycle have no root and are excluded.
    Other columns are ignored, and empty input returns no rows.
    """
    jump_tables = _build_jump_tables(_init_paths(edges))
    rooted = reduce(
        DataFrame.union, (table.filter("up IS NULL") for table in jump_tables)
    )
    # Use an outer join because Spark would repeat an anti join for every input of the union.
    parents = jump_tables[0].selectExpr("up AS node", "true AS answered").distinct()
    leaves = join_findings(rooted, parents, "left", ["node"]).filter("answered IS NULL")
    leaves = leaves.selectExpr(
        "node.tree_id", "node", "length", "total / length AS score"
    )
    order = [F.desc("score"), F.desc("length"), "node"]
    top_leaves = step(top_n_per_group(leaves, ["tree_id"], order, per_tree, "branch"))
    top_leaves = top_leaves.selectExpr("branch", "score", "length - 1 AS depth", "node")
    return _expand_ancestors(top_leaves, jump_tables[:-1]).select(
        "node.tree_id", "branch", "score", "depth", "node.message_id"
    )


def turns_to_chains(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert flat `(conv_id, turn, role, text)` rows to the edges and messages of linear trees.

    Each turn's parent is the turn with the next lower number. Null turn numbers sort first.
    """
    message_id = F.coalesce(
        F.col("turn").cast("long"), F.lit(NULL_TURN_SENTINEL)
    ).alias("message_id")
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), message_id, "role", "text"
    )
    ids = messages.select(F.struct("tree_id").alias("tree"), "message_id").distinct()
    numbered = step(with_row_number(ids, ["tree"], ["message_id"], "place"))
    parents = numbered.selectExpr(
        "tree", "place + 1 AS place", "message_id AS parent_id"
    )
    edges = join_findings(numbered, parents, "left", ["place", "tree"])
    return (
        edges.selectExpr("tree.tree_id", "message_id", "parent_id", "0D AS score"),
        messages,
    )


def _init_paths(edges: DataFrame) -> DataFrame:
    """Return single-message paths as `(node, up, length, total)`, where `up` is the parent node."""

    def build_node_key(id_col: str) -> Column:
        message_id = F.col(id_col).cast(edges.select("message_id").schema[0].dataType)
        return F.struct("tree_id", message_id.alias("message_id"))

    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    return (
        edges.groupBy("tree_id", "message_id")
        .agg(
            F.min(F.nullif("parent_id", "message_id")).alias("up"),
            F.max(score).alias("total"),
        )
        .select(
            build_node_key("message_id").alias("node"),
            F.when(F.col("up").isNotNull(), build_node_key("up")).alias("up"),
            F.lit(1).cast("long").alias("length"),
            "total",
        )
    )


def _build_jump_tables(initial_paths: DataFrame) -> list[DataFrame]:
    """Build jump tables: table `k` has paths of up to `2 ** k` messages for nodes not yet rooted."""
    tables = [step(initial_paths)]
    prev_pending_count = None
    # Each join resolves at least one node if any can reach a root, so stop when progress stalls.
    while (pending_count := tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_pending_count,
    ):
        *earlier, latest = tables
        known_paths = reduce(
            DataFrame.union, (table.filter("up IS NULL") for table in earlier), latest
        )
        ancestor_paths = known_paths.selectExpr(
            "node AS up", "struct(up, length, total) AS above"
        )
        extended_paths = join_findings(
            latest.filter("up IS NOT NULL"), ancestor_paths, "left", ["up"]
        ).selectExpr(
            "node",
            "above.up",
            "length + coalesce(above.length, 0) AS length",
            "total + coalesce(above.total, 0) AS total",
        )
        tables.append(step(extended_paths))
        prev_pending_count = pending_count
    return tables


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per node on its path, joining only the jump tables it needs."""
    paths, depth = leaves.limit(0), F.col("depth")
    for level, table in reversed(list(enumerate(jump_tables))):
        jump_size = 2**level
        paths = paths.union(leaves.filter(depth.between(jump_size, 2 * jump_size - 1)))
        stack_expr = f"stack(2, depth, node, depth - {jump_size}, up) AS (depth, node)"
        paths = join_findings(paths, table.select("node", "up"), "left", ["node"])
        paths = paths.selectExpr("branch", "score", stack_expr).filter(depth >= 0)
    return paths.union(leaves.filter(depth == 0))
