"""Term distribution divergence between the sources of a language, and the top contributing terms.

Each source, and each language as a whole, gets a smoothed distribution over the language's
vocabulary. Divergence is measured by triangular discrimination (Topsoe, 2000), the sum of
(p - q)^2 / (p + q). Probabilities are fixed-point integers (billionths) and every division rounds
down, so results are deterministic regardless of the cluster or summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import step
from shelfwise.llm.term_counting import partial_term_counts
from shelfwise.plans.joins import explode_salts, hash_salt, repartition_fixed
from shelfwise.plans.ranking import top_n_per_group, require_positive

GROUP = ["lang", "source"]
SHARE_UNITS = 10**9
# A task compares two panels of sources on one block of terms, as a dense matrix.
SOURCES_PER_PANEL = 64
TERMS_PER_BLOCK = 8192

_TILE = ["lang", "block", "low_panel", "high_panel"]
_SUMS = "lang string, source string, item string, value long"


def audit_sources(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Returns `(lang, source, part, item, value, rank)`. A language's vocabulary is the terms found in
    at least `min_documents` of its rows, with `smoothing` added to every count. Where `part` is
    `pair`, the items are all other sources of the language and the value is the divergence from
    each. Where it is `term`, the items are the `top_terms` terms overrepresented in the source
    relative to its language, and the value is their contribution to that divergence. Rows are
    ranked by value descending, then by item in byte order.

    A null text, language or source is treated as an empty string. Duplicate rows are all counted,
    and long texts are not truncated. Sources with no terms are still paired, and an empty
    vocabulary makes all values 0. Only `text`, `lang` and `source` are read, and empty input
    returns no rows.
    """
    require_positive(
        min_documents=min_documents, smoothing=smoothing, top_terms=top_terms
    )
    docs = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text"))
    )
    term_counts = step(_count_vocabulary_terms(docs, min_documents))
    group_totals = step(_compute_group_totals(docs, term_counts))

    def smoothed_prob(count_col: str, total_col: str) -> Column:
        numerator = f"(CAST({count_col} AS decimal(20)) + {smoothing}) * {SHARE_UNITS}"
        return F.expr(
            f"1 + {numerator} DIV greatest({total_col} + {smoothing} * terms, 1)"
        )

    term_probs = term_counts.join(group_totals, GROUP).withColumn(
        "p", smoothed_prob("count", "total")
    )
    overrepresented = (
        term_probs.withColumn("q", smoothed_prob("lang_count", "lang_total"))
        .filter("p > q")
        .selectExpr(*GROUP, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value")
    )
    order = [F.desc("value"), "item"]
    pairs = _compute_pairwise_divergences(
        term_probs, group_totals.withColumn("p", smoothed_prob("0", "total"))
    )
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(GROUP).orderBy(order))
    )
    return (
        pairs.withColumn("part", F.lit("pair"))
        .unionByName(
            top_n_per_group(overrepresented, GROUP, order, top_terms).withColumn(
                "part", F.lit("term")
            )
        )
        .select(*GROUP, "part", "item", "value", "rank")
    )


def _count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return `count`, `lang_count` and `term_id` per group and vocabulary term.

    `first` is true for exactly one row per language and term.
    """
    term_window = Window.partitionBy("term", "lang")
    return (
        repartition_fixed(partial_term_counts(docs, GROUP), "term", "lang")
        .groupBy("term", *GROUP)
        .agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("row_id", F.monotonically_increasing_id())
        .withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "term_id": F.min("row_id").over(term_window),
            }
        )
        .filter(F.col("documents") >= min_documents)
        .selectExpr(
            *GROUP,
            "term",
            "term_id",
            "row_id = term_id AS first",
            "count",
            "lang_count",
        )
    )


def _compute_group_totals(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return per-group `total` and `number`, with per-language `lang_total`, `terms`, `sources`."""
    lang_window = Window.partitionBy("lang")
    return (
        term_counts.select(*GROUP, "count", "first")
        .union(docs.selectExpr(*GROUP, "0L", "false"))
        .groupBy(GROUP)
        .agg(F.sum("count").alias("total"), F.count_if("first").alias("terms"))
        .withColumns(
            {
                "number": F.row_number().over(lang_window.orderBy("source")) - 1,
                "lang_total": F.sum("total").over(lang_window),
                "terms": F.sum("terms").over(lang_window),
                "sources": F.count("*").over(lang_window),
            }
        )
    )


def _compute_pairwise_divergences(
    term_probs: DataFrame, unseen_probs: DataFrame
) -> DataFrame:
    """Compute divergences (schema `_SUMS`) from each group's `p` for observed and unseen terms."""
    num_blocks = F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1))
    common_cols = ["lang", "sources", "number", "p"]
    salted = term_probs.select(
        *common_cols, "term_id", hash_salt(num_blocks, "term_id").alias("block")
    ).unionByName(
        unseen_probs.select(
            *common_cols, "source", "terms", explode_salts(num_blocks).alias("block")
        ),
        allowMissingColumns=True,
    )
    panel = F.floor(F.col("number") / SOURCES_PER_PANEL)
    tiled = (
        salted.withColumn(
            "met", explode_salts(F.ceil(F.col("sources") / SOURCES_PER_PANEL))
        )
        .withColumns(
            {"low_panel": F.least(panel, "met"), "high_panel": F.greatest(panel, "met")}
        )
        .drop("met", "sources")
    )
    partial_sums = (
        repartition_fixed(tiled, *_TILE)
        .groupBy(_TILE)
        .applyInArrow(_compute_tile_divergences, _SUMS)
    )
    return partial_sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the divergences between two panels, or within one.

    Block 0 counts the whole vocabulary as unseen in both sources, and each block corrects that
    baseline for its own terms. This avoids shuffling terms that neither panel uses.
    """
    block, low_panel, high_panel = (tile[name][0].as_py() for name in _TILE[1:])
    sources = tile.filter(tile["term_id"].is_null()).sort_by("number")
    term_probs = tile.filter(tile["term_id"].is_valid())
    source_ids = sources["number"].to_numpy()
    unseen_probs = sources["p"].to_numpy()
    terms = pc.dictionary_encode(term_probs["term_id"].combine_chunks())
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        source_ids.searchsorted(term_probs["number"].to_numpy()),
        terms.indices.to_numpy(),
    ] = term_probs["p"]
    unseen_weight = sources["terms"][0].as_py() * (block == 0) - probs.shape[1]

    panels = source_ids // SOURCES_PER_PANEL
    pair_mask = np.triu(np.outer(panels == low_panel, panels == high_panel), 1)
    divergences = np.zeros(pair_mask.shape, np.int64)
    for left, right_mask in enumerate(pair_mask):
        block_sums = _triangular_discrimination(probs[left], probs[right_mask]).sum(
            axis=1
        )
        divergences[left, right_mask] = (
            block_sums
            + unseen_weight
            * _triangular_discrimination(unseen_probs[left], unseen_probs[right_mask])
        )
    left, right = np.nonzero(pair_mask | pair_mask.T)
    pairs = (
        sources.select(GROUP)
        .take(left)
        .append_column("item", sources["source"].take(right))
    )
    return pairs.append_column(
        "value", pa.array((divergences + divergences.T)[left, right])
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
