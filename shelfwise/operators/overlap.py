"""Exact top-k set similarity join by overlap size, without materializing a row per pair.

Two sets are compared in the *group* of their rarest shared item. Each task compares whole arrays
and emits only the top matches per query. The search has two phases:

1. Rare-item groups are compared exhaustively, and each query is compared with the largest sets
   containing one frequent item. Its last result so far sets its similarity threshold (`floor`).
2. A query then probes a frequent item's group only if that item and its more frequent ones can
   reach the threshold, and only considers candidates that meet the same condition. These are the
   prefix and positional length filters of Xiao, Wang, Lin and Shang (2009). They keep most queries
   out of the largest groups.

Pairs that share a rare item are resolved in its group, so only frequent items are shuffled to the
other groups. Likewise, a long set sends a rare item's group only that item and more frequent ones.

Three optimizations avoid quadratic cost in large groups. Among sets with the same remaining items,
only the first few in tie-break order are kept. A group that is still too large is split by the
next shared item when that is cheaper. Large numbers of duplicate sets reuse the results of one
representative (`stand_in`).
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.overlap_tiles import RankingSpec, best_overlaps
from shelfwise.operators.set_index import SetIndex, first_code_above, max_item_frequency
from shelfwise.plans.joins import skew_safe_join, repartition_fixed
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.meetings import (
    groups_to_split,
    assign_tiles,
    map_tiles,
    count_join_sides,
)
from shelfwise.plans.ranking import (
    MAP_SIDE_LIMIT,
    Order,
    top_n_per_group,
    require_positive,
)

# An item contained in more sets than this is considered frequent.
RARE_HOLDERS = 128
# Keep prefixes up to this length: they cost less than the longer result lists caused by trimming.
KEPT_RARER_ITEMS = 4
# Number of largest sets per frequent item used to seed the similarity thresholds.
PANEL_SETS = 64
# Number of neighbors adding no new items that a query may skip before falling back to brute force.
IDLE_ALLOWANCE = 128
# Each task sorts and merges the matches for roughly this many set items.
ITEMS_PER_TASK = 100_000

_SET = ["id", "size", "items", "hidden"]
# During a search, each set also tracks how many of its items were `dropped`.
_VISITOR = [*_SET, "dropped"]
_MATCH = ["id", "quota", "other", "other_size", "similarity"]
_DIGEST = ["digest_high", "digest_low"]


class OverlapSearch:
    """Ranks all other sets in an index by overlap, including zero, until a quota is met.

    `query_sets` holds `(id, quota)` rows with quotas up to `max_quota`, and two non-query sets are
    never compared. By default, every set is a query with `max_quota`. Sets whose `id` satisfies
    the `guest` predicate can be queries but are never returned as matches.

    Ties go to the larger set if `larger_first`, then to the lower id. Results are `(stand_in, rank,
    other, other_size, similarity)`, and `stand_ins` maps each `id` to its representative.
    The number of `tasks` scales with the index to keep memory per task bounded.
    """

    def __init__(
        self,
        index: SetIndex,
        max_quota: int,
        query_sets: DataFrame | None = None,
        guest: Column | None = None,
    ):
        require_positive(quota=max_quota)
        self._max_quota = max_quota
        sets = index.rows.withColumn(
            "offered", F.lit(True) if guest is None else ~guest
        )
        if query_sets is None:
            sets = sets.withColumn("quota", F.lit(max_quota).cast("long"))
        else:
            quotas = query_sets.groupBy("id").agg(
                F.max("quota").cast("long").alias("quota")
            )
            sets = sets.join(quotas, "id", "left")
        item_count = (
            index.rows.agg(F.sum(F.size("items") + F.col("hidden") + 1)).first()[0] or 0
        )
        self.tasks = item_count // ITEMS_PER_TASK + 1
        sets = materialize(
            repartition_fixed(
                _with_representatives(sets, max_quota + 1), "id", tasks=self.tasks
            )
        )
        self.stand_ins = sets.select("id", "stand_in")
        self.sizes = sets.select("id", "size")
        self._members = sets.filter("id = stand_in").drop("stand_in")
        self._hidden_overlaps = index.hidden_overlaps(self._members)

    def nearest(self, larger_first: bool = False) -> DataFrame:
        """Return the `quota` most similar other sets for each query."""
        spec = RankingSpec(
            larger_first, by_additions=False, depth=self._max_quota, tasks=self.tasks
        )
        ranked = _search(spec, self._members, self._hidden_overlaps)
        return ranked.withColumnRenamed("id", "stand_in")

    def contributors(
        self, larger_first: bool = False, quota_fraction: float = 1.0
    ) -> DataFrame:
        """Return the nearest sets that add items, until `quota_fraction` of `quota` is reached.

        Results include `added_before`. Ranks have gaps where sets that add no items are omitted.
        """
        quota = F.round(F.col("quota") * quota_fraction).cast("long")
        members = self._members.withColumn("quota", quota)
        known_matches = self._hidden_overlaps and self._hidden_overlaps.withColumn(
            "quota", quota
        )
        depth = self._max_quota + IDLE_ALLOWANCE
        spec = RankingSpec(
            larger_first, by_additions=True, depth=depth, tasks=self.tasks
        )
        ranked = materialize(_search(spec, members, known_matches))

        under_quota = ranked.filter(
            (F.col("rank") == spec.depth) & F.expr("gained < quota")
        )
        if not under_quota.isEmpty():
            queries = members.join(under_quota, "id", "left_semi")
            fallback = _brute_force_search(spec, members, queries, known_matches)
            ranked = ranked.join(under_quota, "id", "left_anti").union(fallback)
        contributing = ranked.filter("gain > 0").withColumn(
            "added_before", F.expr("gained - gain")
        )
        return contributing.withColumnRenamed("id", "stand_in")


def _search(
    spec: RankingSpec, members: DataFrame, known_matches: DataFrame | None
) -> DataFrame:
    """Return ranked matches for all members with a quota, merging in `known_matches`."""
    item = F.get("group", 0)
    is_frequent = item >= first_code_above(RARE_HOLDERS)
    trimmed = _drop_rare_items(members)
    queries = trimmed.filter("quota IS NOT NULL")
    candidates = trimmed.filter("offered")
    # Every set also belongs to the root group (no items), where only tie-break order matters.
    probes, postings = (
        _expand_to_subgroups(_init_root_group(side)).union(
            _mark_exhausted(_init_root_group(side))
        )
        for side in (queries, candidates)
    )
    rare_tiles = _expand_to_subgroups(_init_root_group(members)).filter(~is_frequent)
    rare_tiles = _trim_rarer_items(rare_tiles).withColumn("tile", item)
    seed_tiles = rare_tiles.unionByName(
        _panel_tiles(queries, candidates, spec), allowMissingColumns=True
    )
    matches = _matches(spec, seed_tiles.withColumn("floor", F.lit(0)))
    if known_matches:
        matches = matches.union(
            top_n_per_group(
                known_matches, ["id"], _ranking_order(spec), spec.depth
            ).drop("rank")
        )

    while probes:
        ranked, postings = materialize_all(
            _rank_within_quota(spec, matches), _prune_postings(spec, postings)
        )
        cutoffs = ranked.filter(
            (F.col("rank") == spec.depth) | F.expr("gained >= quota")
        )
        probes = probes.join(
            cutoffs.selectExpr("id", "similarity AS floor"), "id", "left"
        )
        tiles, probes, postings = _group_tiles(
            spec, probes.fillna({"floor": 0}), postings
        )
        matches = ranked.select(_MATCH).union(_matches(spec, tiles))
    return _rank_within_quota(spec, matches)


def _drop_rare_items(sets: DataFrame) -> DataFrame:
    """Remove rare items from each set. This can undercount overlaps but does not affect results.

    For such a pair, the rare item's group already gave the exact overlap or enough better matches.
    """
    frequent_items = F.filter(
        "items", lambda code: code >= first_code_above(RARE_HOLDERS)
    )
    return sets.withColumns(
        {"dropped": F.size("items") - F.size(frequent_items), "items": frequent_items}
    )


def _trim_rarer_items(entries: DataFrame) -> DataFrame:
    """Trim long prefixes before each group's single item. All rarer groups must be searched too."""
    dropped = F.expr(f"if(passed - 1 > {KEPT_RARER_ITEMS}, passed - 1, 0)")
    suffix = F.expr("slice(items, dropped + 1, size(items))")
    entries = entries.withColumn("dropped", dropped)
    return entries.withColumns({"items": suffix, "passed": F.expr("passed - dropped")})


def _brute_force_search(
    spec: RankingSpec,
    members: DataFrame,
    queries: DataFrame,
    known_matches: DataFrame | None,
) -> DataFrame:
    """Compare `queries` with all candidates and rank only the matches that add items.

    Few queries need this, since sets with many subsets in common fill each other's quotas first.
    """
    probes = _init_root_group(queries).withColumn("floor", F.lit(0))
    entries = _union_probes_and_postings(
        probes, _init_root_group(members.filter("offered"))
    )
    tiles = assign_tiles(
        entries.join(materialize(count_join_sides(entries, "group")), "group"),
        "group",
        "id",
    )
    matches = _matches(replace(spec, depth=None), tiles.withColumn("dropped", F.lit(0)))
    if known_matches:
        matches = matches.union(known_matches.join(queries, "id", "left_semi"))
    return _rank_within_quota(
        spec, _merge_matches(matches).filter("similarity < other_size")
    )


def _panel_tiles(
    queries: DataFrame, offered: DataFrame, spec: RankingSpec
) -> DataFrame:
    """Build tiles pairing each query with the largest sets containing its rarest frequent item."""
    postings = offered.select("*", F.posexplode("items").alias("nth", "item"))
    # Queries in an item's tile contain no rarer items, so those can be dropped.
    postings = postings.withColumn(
        "items", F.expr("slice(items, nth + 1, size(items))")
    ).drop("nth")
    panel_size = max(PANEL_SETS, spec.depth + 1 - IDLE_ALLOWANCE * spec.by_additions)
    panels = top_n_per_group(postings, ["item"], [F.desc("size"), "id"], panel_size)
    probes = queries.withColumn("item", F.array_min("items"))
    entries = _union_probes_and_postings(
        _init_root_group(probes.filter("item IS NOT NULL")), _init_root_group(panels)
    )
    entries = entries.withColumn("queries", max_item_frequency("item"))
    return assign_tiles(
        entries.withColumn("targets", F.least("queries", F.lit(panel_size))),
        "item",
        "id",
    )


def _group_tiles(
    spec: RankingSpec, probes: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return this iteration's tiles, plus the probes and postings of subgroups left to search."""
    in_prefix = _overlap_upper_bound() >= F.col("floor")
    probes = probes.filter(in_prefix)
    min_threshold = F.expr("min(floor) FILTER (WHERE asks) AS lowest_floor")
    groups = materialize(
        count_join_sides(
            _union_probes_and_postings(probes, postings), "group", min_threshold
        )
    )

    def build_tiles(offered: DataFrame, counts: DataFrame) -> DataFrame:
        entries = _union_probes_and_postings(probes, offered).join(counts, "group")
        return assign_tiles(
            entries.filter(_overlap_upper_bound() >= F.col("lowest_floor")),
            "group",
            "id",
        )

    def expand_groups(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
        queries, candidates = (
            side.join(parents, "group", "left_semi") for side in (probes, postings)
        )
        return _expand_to_subgroups(queries).filter(in_prefix), _expand_to_subgroups(
            candidates
        )

    split_groups = groups_to_split(
        groups, lambda parents: _union_probes_and_postings(*expand_groups(parents))
    )
    if split_groups is None:
        return build_tiles(postings, groups), None, None
    # Sets that share no further items are ranked by tie-break order alone.
    top_postings = _prune_postings(
        spec, _mark_exhausted(postings.join(split_groups, "group", "left_semi"))
    )
    tiebreak_tiles = build_tiles(
        top_postings,
        split_groups.withColumn("targets", F.least("targets", F.lit(spec.depth + 1))),
    )
    unsplit_tiles = build_tiles(
        postings, groups.join(split_groups, "group", "left_anti")
    )
    next_probes, next_postings = expand_groups(split_groups)
    return (
        unsplit_tiles.unionByName(tiebreak_tiles),
        materialize(next_probes.drop("floor")),
        next_postings,
    )


def _init_root_group(sets: DataFrame) -> DataFrame:
    """Assign sets to the root `group` (no items), with their item offset `passed` at zero."""
    return sets.withColumns(
        {"group": F.array().cast("array<long>"), "passed": F.lit(0)}
    )


def _mark_exhausted(entries: DataFrame) -> DataFrame:
    return entries.withColumn("passed", F.size("items"))


def _expand_to_subgroups(entries: DataFrame) -> DataFrame:
    """Explode each set into one subgroup per remaining item."""
    subgroup_cols = {
        "group": F.array_append("group", F.col("item")),
        "passed": F.expr("passed + nth + 1"),
    }
    entries = entries.select("*", F.posexplode(_remaining_items()).alias("nth", "item"))
    return entries.withColumns(subgroup_cols).drop("nth", "item")


def _remaining_items() -> Column:
    return F.expr("slice(items, passed + 1, size(items))")


def _overlap_upper_bound() -> Column:
    """Return a set's maximum overlap with another if their rarest shared items are the group's."""
    return F.expr("size(group) + size(items) - passed")


def _prune_postings(spec: RankingSpec, postings: DataFrame) -> DataFrame:
    """Among a group's sets with the same remaining items, keep those that can reach the top k."""
    hashed = postings.withColumns(_digest("group", _remaining_items(), F.size("group")))
    tiebreakers = [F.desc("size"), "id"] if spec.larger_first else ["id"]
    return top_n_per_group(hashed, _DIGEST, tiebreakers, spec.depth + 1).select(
        *_VISITOR, "group", "passed"
    )


def _union_probes_and_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    candidates = postings.withColumns(
        {"asks": F.lit(False), "quota": F.lit(None), "floor": F.lit(0)}
    )
    entries = probes.withColumn("asks", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    return entries.withColumn("offered", ~F.col("asks"))


def _matches(spec: RankingSpec, tiles: DataFrame) -> DataFrame:
    """Return the top matches for each query in each tile as `_MATCH` rows."""
    tiles = tiles.select(
        "tile",
        *_VISITOR,
        "quota",
        "offered",
        "floor",
        _overlap_upper_bound().alias("reach"),
    )
    schema = tiles.selectExpr("id", "quota", "id", "size", "size").toDF(*_MATCH).schema
    return map_tiles(tiles, partial(best_overlaps, spec), schema, spec.tasks)


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the highest similarity.

    A pair may match in several groups, and hidden items may add to the overlap found there.
    """
    return matches.groupBy(_MATCH[:-1]).agg(F.max("similarity").alias("similarity"))


def _rank_within_quota(spec: RankingSpec, matches: DataFrame) -> DataFrame:
    """Return each query's matches up to its quota, with `rank`, `gain` and cumulative `gained`."""
    if spec.depth <= MAP_SIDE_LIMIT:
        matches = repartition_fixed(matches, "id", tasks=spec.tasks)
    ranked = top_n_per_group(
        _merge_matches(matches), ["id"], _ranking_order(spec), spec.depth
    )
    gain, cumulative_gain = F.lit(1), F.col("rank")
    if spec.by_additions:
        gain = F.col("other_size") - F.col("similarity")
        rank_window = Window.partitionBy("id").orderBy(*_ranking_order(spec))
        cumulative_gain = F.sum(gain).over(
            rank_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    return ranked.withColumns({"gain": gain, "gained": cumulative_gain}).filter(
        "gained - gain < quota"
    )


def _ranking_order(spec: RankingSpec) -> Order:
    return [F.desc("similarity"), *[F.desc("other_size")] * spec.larger_first, "other"]


def _digest(*columns: Column | str) -> dict[str, Column]:
    return {name: F.xxhash64(F.lit(name), *columns) for name in _DIGEST}


def _with_representatives(sets: DataFrame, max_copies: int) -> DataFrame:
    """Add `stand_in`: among equivalent sets, the one ranked `max_copies` represents later ones."""
    discriminator = F.expr("if(hidden > 0, id, NULL)")
    hashed = sets.withColumns(_digest("size", "offered", "items", discriminator))
    representatives = top_n_per_group(
        hashed.select(*_DIGEST, "id"), _DIGEST, ["id"], max_copies
    ).filter(f"rank = {max_copies}")
    representatives = representatives.join(
        hashed.groupBy(_DIGEST).agg(F.max("quota").alias("most")), _DIGEST
    )
    return skew_safe_join(
        hashed, representatives.withColumnRenamed("id", "last"), _DIGEST, "left"
    ).selectExpr(
        *_SET,
        "offered",
        "if(id = last, most, quota) AS quota",
        "least(id, last) AS stand_in",
    )
