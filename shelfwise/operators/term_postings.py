"""Exact top-k cosine search over sparse vectors of any length, using a block-max inverted index.

A pair is scored under its rarest shared term, using that term and all more frequent ones. Under any
other term it gets a lower partial score, which does not affect the result. A first pass over the
highest-weight postings of a query's rarest terms sets its score threshold (`floor`). Each posting
list is split into blocks by weight, each with its maxima (Ding and Suel, 2011), and the query then
probes only the blocks whose upper bound reaches the threshold. Vectors are joined to the remaining
probes and scored in tiles, each of which emits only its top matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import TIE_MARGIN
from shelfwise.operators.tfidf import VECTOR_COLUMNS, cosine_matrix
from shelfwise.operators.vector_tiles import TopKBounds, matches_to_table, strips
from shelfwise.plans.joins import repartition_fixed
from shelfwise.plans.lineage import materialize, materialize_all
from shelfwise.plans.meetings import assign_tiles, map_tiles, count_join_sides
from shelfwise.plans.ranking import top_n_per_group

# The first pass reads up to this many postings per term, and adds terms until it has this many.
HEAVIEST = 64
# Weights and peaks are bucketed into equal-width bins, sized for about this many postings per block.
BLOCK_POSTINGS = 32
MAX_STEPS = 16

_MAXIMA = ("weight", "rest", "peak")


class TermPostings:
    """Inverted index that finds `(id, depth, other, score)` matches within each `group`.

    Queries and targets are vectors. A score may underestimate the cosine, but every top-k match is
    also returned with its exact score. Pairs where both sides are short are left to the caller.
    """

    def __init__(
        self, queries: DataFrame, targets: DataFrame, is_short: Column, max_depth: int
    ):
        self._queries, self._targets = queries, targets
        self._heaviest = max(HEAVIEST, max_depth)
        # Short and long targets have separate postings, and short queries probe only the latter.
        probed_kinds = F.when(is_short, F.lit([False])).otherwise(F.lit([False, True]))
        probes, self._postings = materialize_all(
            _cells(queries, "id", probed_kinds),
            _cells(targets, "other", F.array(is_short)),
        )
        self._terms = materialize(
            count_join_sides(_union_probes_and_postings(probes, self._postings), "term")
        )
        rarest_first = Window.partitionBy("id").orderBy(F.desc("place"), "term")
        preceding_postings = F.sum("targets").over(rarest_first) - F.col("targets")
        self._probes = probes.join(self._terms, "term").select(
            *probes.columns,
            (preceding_postings < self._heaviest).alias("first_look"),
            (F.col("targets") <= self._heaviest).alias("seen_whole"),
        )

    def heaviest(self) -> DataFrame:
        """Return the top matches among the highest-weight postings of each query's rarest terms."""
        top_postings = top_n_per_group(
            self._postings, ["term"], [F.desc("weight"), "other"], self._heaviest
        )
        counts = self._terms.withColumn(
            "targets", F.least("targets", F.lit(self._heaviest))
        )
        probes = self._probes.filter("first_look").withColumn("floor", F.lit(0.0))
        return self._matches(probes, top_postings, "term", counts)

    def rivals(self, found: DataFrame) -> DataFrame:
        """Return the remaining candidates that could beat each query's k-th match in `found`."""
        num_bins = F.least(
            F.ceil(F.sqrt(F.col("targets") / BLOCK_POSTINGS)), F.lit(MAX_STEPS)
        )
        block_id = F.floor(F.col("weight") * num_bins) * (num_bins + 1) + F.floor(
            F.col("peak") * num_bins
        )
        postings = self._postings.join(self._terms, "term").select(
            "other",
            "place",
            *_MAXIMA,
            F.struct("term", block_id.alias("number")).alias("block"),
        )
        blocks = postings.groupBy("block").agg(
            *(F.max(name).alias(name) for name in _MAXIMA)
        )
        blocks = blocks.groupBy("block.term").agg(
            F.collect_list(F.struct("*")).alias("blocks")
        )

        thresholds = found.filter("rank = depth").selectExpr("id", "score AS floor")
        upper_bound = "weight * b.weight + least(rest * b.rest, rest_sum * b.peak)"
        candidate_blocks = f"filter(blocks, b -> {upper_bound} >= floor - {TIE_MARGIN})"
        probes = materialize(
            self._probes.filter("NOT (first_look AND seen_whole)")
            .join(thresholds, "id", "left")
            .fillna({"floor": 0})
            .filter(F.hypot("weight", "rest") >= F.col("floor") - TIE_MARGIN)
            .join(materialize(blocks), "term")
            .selectExpr(
                "id", "place", "floor", f"explode({candidate_blocks}.block) AS block"
            )
        )
        counts = materialize(
            count_join_sides(_union_probes_and_postings(probes, postings), "block")
        )
        return self._matches(probes, postings, "block", counts)

    def _matches(
        self, probes: DataFrame, postings: DataFrame, key: str, counts: DataFrame
    ) -> DataFrame:
        probes, postings = (side.join(counts, key) for side in (probes, postings))
        combined = _union_probes_and_postings(
            probes.join(self._queries, "id"), postings.join(self._targets, "other")
        )
        combined = combined.withColumns(
            {c: F.slice(c, F.lit(1), F.col("place")) for c in VECTOR_COLUMNS[:2]}
        )
        tiles = assign_tiles(
            combined.withColumn("member", F.xxhash64("id", "other")), key, "member"
        )
        tiles = tiles.select("tile", "id", "depth", "other", "floor", *VECTOR_COLUMNS)
        schema = tiles.selectExpr("id", "depth", "other", "floor AS score").schema
        return map_tiles(tiles, _top_matches_per_tile, schema)


def _cells(vectors: DataFrame, key: str, kinds: Column) -> DataFrame:
    """Explode vectors to one row per `term` and target kind, with its 1-based `place` and `weight`.

    `rest`, `rest_sum` and `peak` are the L2 norm, sum and maximum of the weights of the vector's
    preceding terms, which are the more frequent ones.
    """
    prefix_window = (
        Window.partitionBy(key)
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = F.col("cell.raw") / F.col("length")
    entry = F.posexplode(F.arrays_zip("terms", "raw")).alias("nth", "cell")

    def aggregate_prefix(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(prefix_window), F.lit(0.0))

    return (
        repartition_fixed(vectors, key)
        .select(key, "group", "length", kinds.alias("kinds"), entry)
        .withColumns(
            {
                "weight": weight,
                "rest": F.sqrt(aggregate_prefix(F.sum(weight * weight))),
                "rest_sum": aggregate_prefix(F.sum(weight)),
                "peak": aggregate_prefix(F.max(weight)),
            }
        )
        .withColumn("kind", F.explode("kinds"))
        .selectExpr(
            key,
            "struct(cell.terms, kind, group) AS term",
            "nth + 1 AS place",
            *_MAXIMA,
            "rest_sum",
        )
    )


def _union_probes_and_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    combined = probes.unionByName(postings, allowMissingColumns=True)
    return combined.withColumn("asks", F.col("id").isNotNull())


def _top_matches_per_tile(rows: pa.Table) -> Iterator[pa.Table]:
    queries = rows.filter(rows["id"].is_valid())
    targets = rows.filter(rows["other"].is_valid()).sort_by("other")
    if not len(queries) or not len(targets):
        return
    scores = cosine_matrix(queries, targets)
    scores[queries["tile"].to_numpy()[:, None] != targets["tile"].to_numpy()] = -np.inf
    bounds = TopKBounds(queries["depth"].to_numpy(), queries["floor"].to_numpy())
    batches = strips(np.arange(len(queries)))
    columns = np.arange(len(targets))
    matches = bounds.best_of(
        bounds.best_scored(batch, columns, scores[batch]) for batch in batches
    )
    yield matches_to_table(queries, targets, matches)
