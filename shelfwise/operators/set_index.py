"""Encode sets as arrays of item codes, rarest item first.

The input is distinct `(id, item)` rows: users and their articles, or articles and their readers.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.four_cycles import join_on_item
from shelfwise.plans.joins import skew_safe_join
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.ranking import top_n_per_group

# Maximum array length. Larger sets keep their most frequent items and count the rest as `hidden`.
MAX_ITEMS = 1000

# The bits of a code above these encode the item's frequency, bucketed by powers of sqrt(2).
_SERIAL_BITS = 56


class SetIndex:
    """An index whose `rows` hold one `(id, size, items, hidden)` record per set.

    `items` excludes items that cannot contribute to an overlap: those in no other set and, if the
    ids of `query_sets` are given, those in no query set. `size` counts all items.
    """

    def __init__(self, sets: DataFrame, query_sets: DataFrame | None = None):
        items = (
            sets.groupBy("item")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        if query_sets is not None:
            query_items = (
                sets.join(query_sets, "id", "left_semi").select("item").distinct()
            )
            items = items.join(query_items, "item")
        frequency_bits = F.shiftleft(F.ceil(2 * F.log2("holders")), _SERIAL_BITS)
        items, oversized_sets = materialize_all(
            items.withColumn("code", frequency_bits + F.monotonically_increasing_id()),
            sets.groupBy("id").count().filter(F.col("count") > MAX_ITEMS),
        )
        set_items = sets.join(items, "item", "left").withColumn("hidden", F.lit(False))
        self._cells = None
        if not oversized_sets.isEmpty():
            visible = top_n_per_group(
                set_items.join(oversized_sets, "id"),
                ["id"],
                [F.desc("code")],
                MAX_ITEMS,
            )
            cutoffs = materialize(visible.groupBy("id").agg(F.min("code").alias("cut")))
            set_items = self._cells = materialize(
                set_items.join(cutoffs, "id", "left").selectExpr(
                    "id", "code", "holders", "coalesce(code < cut, false) AS hidden"
                )
            )
        self.rows = materialize(
            set_items.groupBy("id").agg(
                F.count("*").alias("size"),
                F.expr(
                    "sort_array(collect_list(code) FILTER (WHERE NOT hidden)) AS items"
                ),
                F.count_if("hidden").alias("hidden"),
            )
        )

    def hidden_overlaps(self, members: DataFrame) -> DataFrame | None:
        """Return `(id, quota, other, other_size, similarity)` for pairs that share hidden items.

        The arrays alone undercount these overlaps. `members` are index `rows`: queries if they
        have a `quota`, and candidates if `offered`. Hidden items are a set's rarest, so joining on
        them is cheap. Returns None if no set exceeds `MAX_ITEMS`.
        """
        if self._cells is None:
            return None
        roles = members.selectExpr("id", "size", "quota IS NOT NULL AS asks", "offered")
        set_items = self._cells.join(roles, "id").withColumnRenamed("code", "item")
        hidden, visible = (
            set_items.filter(condition).drop("hidden")
            for condition in ("hidden", "NOT hidden")
        )
        counts = (
            join_on_item(hidden, visible)
            .union(join_on_item(hidden, hidden).filter("id < other"))
            .selectExpr("stack(2, id, other, other, id) AS (id, other)")
            .groupBy("id", "other")
            .count()
        )
        queries = members.filter("quota IS NOT NULL").select("id", "quota", "items")
        candidates = members.filter("offered").select("id", "size", "items")
        candidates = candidates.toDF("other", "other_size", "held")
        pairs = skew_safe_join(counts.join(queries, "id"), candidates, "other")
        similarity_expr = "count + size(array_intersect(items, held)) AS similarity"
        return materialize(
            pairs.selectExpr("id", "quota", "other", "other_size", similarity_expr)
        )


def first_code_above(holders: int) -> int:
    """Return the lowest code for items contained in more than approximately `holders` sets."""
    return (math.ceil(2 * math.log2(holders)) + 1) << _SERIAL_BITS


def max_item_frequency(code_col: str) -> Column:
    """Return an upper bound on the number of sets containing an item, given its code."""
    return F.ceil(F.pow(F.lit(2), F.shiftright(code_col, _SERIAL_BITS) / 2))
