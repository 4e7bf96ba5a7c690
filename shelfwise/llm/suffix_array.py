"""A suffix array with longest common prefixes (LCP), built by distributed prefix doubling.

A document holds sequences of 64-bit symbols. A suffix is a row `(*DOC_KEY, place, symbol, length,
remaining)`: it starts at `place` and covers the last `remaining` of a sequence's `length` symbols.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import DOC_KEY, join_findings
from shelfwise.llm.storage import step
from shelfwise.plans.lineage import release
from shelfwise.plans.ranking import with_row_number

POSITION_COLUMNS = [*DOC_KEY, "place"]
# Marks the end of a sequence; sorts before every symbol and rank.
END_SENTINEL = -(2**63)


def rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add `ranks`, an array that sorts in the same order as the suffix (Manber and Myers, 1993).

    `ranks[h]` orders the suffixes by their first `2 ** h` symbols. Each iteration ranks the
    distinct pairs of a rank and the rank `2 ** h` positions ahead, so duplicate suffixes are sorted
    only once. A sequence leaves the active set once its suffixes are fully ranked, and the loop
    ends when an iteration breaks no ties.
    """
    columns = [*suffixes.columns, "ranks"]
    active = suffixes.withColumns({"rank": F.col("symbol"), "ranks": F.array("symbol")})
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    finished = []
    checkpoints = []
    prefix_length = 1
    ranks_refined = True
    while ranks_refined:
        has_next = F.col("remaining") > prefix_length
        next_rank = F.when(
            has_next, F.lead("rank", prefix_length).over(doc_window)
        ).otherwise(END_SENTINEL)
        pairs = step(active.withColumn("next", next_rank))
        finished.append(pairs.filter(F.col("length") <= prefix_length).select(columns))
        unfinished = pairs.filter(F.col("length") > prefix_length)

        distinct_pairs = (
            unfinished.select("rank", "next").distinct().sort("rank", "next")
        )
        new_ranks = step(
            distinct_pairs.withColumn("name", F.monotonically_increasing_id())
        )
        extended_ranks = F.when(
            has_next, F.array_append("ranks", F.col("name"))
        ).otherwise(F.col("ranks"))
        active = join_findings(unfinished, new_ranks, on=["rank", "next"]).withColumn(
            "ranks", extended_ranks
        )
        active = active.select(*columns, F.col("name").alias("rank"))
        ranks_refined = new_ranks.agg(F.count("*") > F.count_distinct("rank")).first()[
            0
        ]
        checkpoints += [pairs, new_ranks]
        prefix_length *= 2

    ranked = step(reduce(DataFrame.union, finished, active.select(columns)))
    for checkpoint in checkpoints:
        release(checkpoint)
    return ranked


def build_suffix_array(ranked: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the sorted distinct suffixes as `(slot, ranks, remaining, copies, first, lcp)`.

    `slot` is the 1-based sort position, `first` the lowest `POSITION_COLUMNS` among a suffix's
    `copies` occurrences, and `lcp` the length of its common prefix with the suffix in the previous
    slot. `extra_aggs` are additional aggregations over the occurrences.
    """
    distinct_suffixes = ranked.groupBy("symbol", "ranks", "remaining").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
        *extra_aggs,
    )
    indexed = step(
        with_row_number(distinct_suffixes, [], ["symbol", "ranks"], "slot").drop(
            "symbol"
        )
    )

    def shift_suffixes(side: str, shift: int) -> DataFrame:
        suffix = F.struct("first.*", "remaining", "ranks").alias(side)
        return indexed.select((F.col("slot") + shift).alias("slot"), suffix)

    neighbors = join_findings(
        shift_suffixes("a", 1), shift_suffixes("b", 0), on=["slot"]
    ).filter("a.ranks[0] = b.ranks[0]")
    return join_findings(
        indexed, _compute_lcp(neighbors, ranked), "left", ["slot"]
    ).fillna({"lcp": 0})


def _compute_lcp(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return `(slot, lcp)` for pairs `(slot, a, b)` of distinct suffixes.

    The number of ranks that two suffixes share gives the highest set bit of their LCP length. Both
    then advance by that stride, so there is one iteration per set bit.
    """

    def advance_position(side: str) -> Column:
        position = F.col(f"{side}.place") + F.col("stride")
        return F.struct(
            *(f"{side}.{key_col}" for key_col in DOC_KEY), position.alias("place")
        )

    suffixes = ranked.select(
        F.struct(*POSITION_COLUMNS), F.struct(*POSITION_COLUMNS, "remaining", "ranks")
    )
    num_shared_ranks = F.expr(
        "size(filter(zip_with(a.ranks, b.ranks, (x, y) -> x = y), same -> same))"
    )
    stride = F.floor(F.pow(F.lit(2), num_shared_ranks - 1)).cast("int")
    pairs = pairs.withColumn("lcp", F.lit(0))
    finished = []
    while True:
        pairs = pairs.withColumn("stride", stride).select(
            "slot",
            F.expr("lcp + stride AS lcp"),
            F.expr("stride > 1 AND stride < least(a.remaining, b.remaining) AS open"),
            *(advance_position(side).alias(f"{side}_at") for side in "ab"),
        )
        pairs = step(pairs)
        finished.append(pairs.filter("NOT open").select("slot", "lcp"))
        pairs = pairs.filter("open")
        if pairs.isEmpty():
            return reduce(DataFrame.union, finished)
        for side in "ab":
            pairs = pairs.join(suffixes.toDF(f"{side}_at", side), f"{side}_at")
