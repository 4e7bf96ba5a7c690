"""Nearest-neighbour search over dense vectors by cosine, using an inverted file (IVF) index.

Exact search probes a query's own cell, then every cell whose upper bound reaches the query's k-th
best cosine. In high dimensions that is most cells. Approximate search probes only the closest few
cells and ranks their vectors by exact cosine.
"""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ordering import TIE_MARGIN
from shelfwise.functions.sampling import sample_size
from shelfwise.operators.popularity import LIST_SIZE
from shelfwise.operators.quantizer import Quantizer
from shelfwise.operators.vector_tiles import top_k_in_cells
from shelfwise.plans.concurrency import run_concurrently
from shelfwise.plans.copies import Search, search_once_per_value
from shelfwise.plans.joins import split_by_bloom_filter
from shelfwise.plans.lineage import materialize
from shelfwise.plans.ranking import require_positive

logger = logging.getLogger(__name__)

# A vector with a smaller norm is treated as zero and has cosine 0 with every vector.
ZERO_NORM_THRESHOLD = 1e-9
DEFAULT_RECALL = 0.9
# Calibration queries may have only this fraction of the misses that the requested recall allows.
CALIBRATION_MISS_RATIO = 0.25


def l2_norm(vector_col: str) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return F.expr(f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + x * x))")


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Return `(id, vector)` in double precision for the rows with `dimensions` finite entries."""
    all_finite = F.expr("forall(vector, x -> abs(x) < double('inf'))")
    vectors = df.select(id_col, F.col(vector_col).cast("array<double>")).toDF(
        "id", "vector"
    )
    return vectors.filter((F.size("vector") == dimensions) & all_finite)


def nearest_by_cosine(
    vectors: DataFrame, n: int = LIST_SIZE, query_depths: DataFrame | None = None
) -> DataFrame:
    """Return `(id, rank, other, score)` for the exact `n` nearest neighbours of each `(id, vector)`.

    Self-matches are excluded. `query_depths` restricts the queries to the given distinct
    `(id, depth)` rows, with `depth` at most `n`.
    """

    def search(queries: DataFrame, targets: DataFrame) -> DataFrame:
        quantizer = Quantizer.train(targets, math.isqrt(targets.count()) // 4)
        targets, _, radii = _build_ivf_index(targets, quantizer)
        queries = materialize(
            queries.withColumn("cells", F.array(quantizer.home()["cell"]))
        )
        candidate_cells = quantizer.cells_in_reach(radii)
        order = quantizer.neighbors_together()
        return top_k_in_cells(queries, targets, n + 1, candidate_cells, order=order)

    return _search_unit_vectors(vectors, n, search, query_depths)


def nearest_by_cosine_approx(
    vectors: DataFrame,
    n: int = LIST_SIZE,
    recall: float = DEFAULT_RECALL,
    query_depths: DataFrame | None = None,
) -> DataFrame:
    """Approximate `nearest_by_cosine`, returning full-length lists with at least the given `recall`.

    The number of cells to probe depends on the data, so it is calibrated against exact results for
    a random sample of queries. The sample must exceed `recall` by a margin, and is sized for that
    margin. There are about 2 * sqrt(N) cells for N vectors, so the fraction probed falls as N grows.
    """
    if recall == 1:
        return nearest_by_cosine(vectors, n, query_depths)
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    calibration_recall = 1 - (1 - recall) * CALIBRATION_MISS_RATIO

    def search(queries: DataFrame, targets: DataFrame) -> DataFrame:
        def build_index() -> tuple:
            quantizer = Quantizer.train(targets, 2 * math.isqrt(targets.count()))
            return quantizer, *_build_ivf_index(targets, quantizer)

        (quantizer, indexed, sizes, _), ground_truth = run_concurrently(
            targets.sparkSession,
            build_index,
            lambda: _sample_ground_truth(
                queries, targets, n + 1, sample_size(calibration_recall - recall)
            ),
        )
        ground_truth = ground_truth.join(indexed.select("other", "cell"), "other")
        required_probes = ground_truth.select(
            quantizer.closeness_rank("cell").alias("probes")
        )
        num_probes = (
            required_probes.agg(
                F.ceil(F.percentile("probes", calibration_recall))
            ).first()[0]
            or 1
        )
        logger.info(
            "each vector visits its %d closest of %d cells", num_probes, len(sizes)
        )
        queries = materialize(
            queries.withColumn("cells", quantizer.closest_cells(num_probes, sizes))
        )
        return top_k_in_cells(
            queries, indexed, n + 1, order=quantizer.neighbors_together()
        )

    return _search_unit_vectors(vectors, n, search, query_depths)


def _build_ivf_index(
    targets: DataFrame, quantizer: Quantizer
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the targets with their assigned `cell`, and the size and angular radius of each cell."""
    indexed = materialize(targets.select("*", F.inline(F.array(quantizer.home()))))
    sizes, radii = np.zeros((2, len(quantizer.axes)))
    for cell, size, min_cosine in (
        indexed.groupBy("cell").agg(F.count("*"), F.min("along")).collect()
    ):
        sizes[cell], radii[cell] = size, np.arccos(max(min_cosine - TIE_MARGIN, -1))
    return indexed.drop("along"), sizes, radii


def _sample_ground_truth(
    queries: DataFrame, targets: DataFrame, n: int, num_samples: int
) -> DataFrame:
    """Return `(vector, other)` for the exact neighbours of sampled queries, found by brute force."""
    sampled = (
        queries.filter(l2_norm("vector") > 0)
        .orderBy(F.xxhash64("id"))
        .limit(num_samples)
    )
    sampled = materialize(sampled.withColumn("cells", F.array(F.lit(0))))
    nearest = top_k_in_cells(sampled, targets.withColumn("cell", F.lit(0)), n).filter(
        "id != other"
    )
    return materialize(nearest.join(sampled, "id").select("vector", "other"))


def _search_unit_vectors(
    vectors: DataFrame, n: int, search: Search, query_depths: DataFrame | None
) -> DataFrame:
    require_positive(n=n)
    normalized = materialize(
        vectors.withColumn("length", l2_norm("vector")).selectExpr(
            "id",
            "zip_with(vector, array_repeat(length, size(vector)), "
            f"(x, norm) -> if(norm < {ZERO_NORM_THRESHOLD}, 0, x / norm)) AS vector",
        )
    )
    queries = normalized.withColumn("depth", F.lit(n))
    if query_depths is not None:
        queries = materialize(
            split_by_bloom_filter(normalized, query_depths, ["id"])[0].join(
                query_depths, "id"
            )
        )
    targets = normalized.withColumnRenamed("id", "other")
    return search_once_per_value(
        queries, targets, ["vector"], n, search, mostly_distinct=True
    )
