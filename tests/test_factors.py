"""Tests for the SVD and dense vector search across multiple blocks, cells and tiles."""

import numpy as np
import pyarrow.compute as pc
import pytest

from shelfwise.functions.arrays import to_matrix
from shelfwise.jobs.matrix import read_pairs
from shelfwise.operators import latent, svd, vector_search, vector_tiles
from shelfwise.operators.block_matrix import BlockMatrix
from shelfwise.plans.lineage import materialize
from tests import brute_force
from tests.support import sample_data_dir, pairs_table, rows_of, small_table


def vector_table(spark, vectors: np.ndarray, key: str):
    return small_table(
        spark, list(enumerate(vectors.tolist())), f"{key} int, vector array<double>"
    )


def top_five(scores: np.ndarray) -> list[tuple]:
    return [
        (i, rank, j)
        for i, row in enumerate(scores)
        for rank, j in enumerate(brute_force.argsort_descending(row)[:5], 1)
        if row[j] > -np.inf
    ]


@pytest.fixture
def scored(spark, monkeypatch):
    """Return an accumulator counting the query-target dot products computed by searches."""
    product_count = spark.sparkContext.accumulator(0)
    best_among = vector_tiles.Tile.best_among

    class CountingTile(vector_tiles.Tile):
        def best_among(self, rows, columns):
            product_count.add(len(rows) * len(columns))
            return best_among(self, rows, columns)

    monkeypatch.setattr(vector_tiles, "Tile", CountingTile)
    return product_count


@pytest.fixture(scope="module")
def fitted(spark) -> dict[str, tuple]:
    """Map two sample data scales to (pairs, 50-factor model, article index, factor matrix)."""
    models = {}
    for scale in ("sf0.01", "sf0.1"):
        pairs = read_pairs(spark, str(sample_data_dir(scale)))
        model = latent.fit_factors(pairs)
        table = model.factors.toArrow().sort_by("article_id")
        article_index = {
            article: i for i, article in enumerate(table["article_id"].to_pylist())
        }
        models[scale] = pairs, model, article_index, to_matrix(table["factors"])
    return models


def test_block_svd_handles_hot_article_crawler_and_disconnected_component(spark):
    rng = np.random.default_rng(0)
    pairs = [
        (u, f"a{u % 5 * 40 + a}")
        for u in range(600)
        for a in rng.integers(40, size=3 + u % 5)
    ]
    pairs += [(u, "pinned") for u in range(600)] + [(-1, f"a{a}") for a in range(1500)]
    pairs += [(900, "island"), (901, "island")]
    exact = brute_force.DenseMatrix(pairs)
    sigma, factors = svd.truncated_svd(pairs_table(spark, pairs), 6, blocks=4)
    v = np.array([row[1] for row in rows_of(factors)])
    np.testing.assert_allclose(sigma, exact.sigma[:6], rtol=1e-4)
    np.testing.assert_allclose(v @ v.T, exact.v[:, :6] @ exact.v[:, :6].T, atol=1e-3)
    assert not v[exact.articles["island"]].any()


def test_weakly_connected_articles_keep_vectors_for_any_block_count(spark):
    rng = np.random.default_rng(1)
    pairs = [
        (u, f"a{u % 4 * 30 + a}") for u in range(400) for a in rng.integers(30, size=5)
    ]
    pairs += [(500, "a0"), (500, "far1"), (501, "far1"), (501, "far2")]
    exact = brute_force.DenseMatrix(pairs)
    expected = (
        brute_force.normalize_rows(exact.v[:, :4])
        @ brute_force.normalize_rows(exact.v[:, :4]).T
    )
    cosines = []
    for num_blocks in (1, 3, 24):
        _, factors = svd.truncated_svd(pairs_table(spark, pairs), 4, blocks=num_blocks)
        normed = brute_force.normalize_rows(
            np.array([row[1] for row in rows_of(factors)])
        )
        cosines.append(normed @ normed.T)
    assert cosines[0].diagonal() == pytest.approx(1)
    assert abs(cosines[0] - expected).mean() < 0.02
    np.testing.assert_allclose(cosines[1:], cosines[:-1], atol=1e-4)


def test_matrix_product_row_replication_scales_with_sqrt_of_block_count(
    spark, monkeypatch
):
    messages, sent_bytes = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_at = BlockMatrix._at

    def spy_at(matrix, side, inbox, block_func, *schema):
        def spy_block_func(block, received):
            sent = block_func(block, received)
            if "payload" in sent.column_names:
                messages.add(len(sent))
                sent_bytes.add(pc.sum(pc.binary_length(sent["payload"])).as_py() or 0)
            return sent

        return original_at(matrix, side, inbox, spy_block_func, *schema)

    monkeypatch.setattr(BlockMatrix, "_at", spy_at)
    cells = spark.range(700 * 700).filter("pmod(xxhash64(id), 2) = 0")
    pairs = materialize(
        cells.selectExpr("id DIV 700 AS user_id", "string(id % 700) AS article_id")
    )
    products = []
    for blocks in (4, 64, 256):
        messages.value = sent_bytes.value = 0
        products.append(BlockMatrix(pairs, blocks).random_basis(3, seed=0).products)
        # 1.5 matrix products take at most five hops, each sending one 24-byte row per link.
        fanout = max(blocks**0.5, 4) + 1
        assert (
            messages.value <= 5 * blocks * fanout
            and sent_bytes.value <= 5 * 700 * fanout * 24
        )
    np.testing.assert_allclose(products[1:], products[:-1])


def test_svd_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_CYCLES", 0)
    cells = np.random.default_rng(0).integers(200, size=(900, 2)).tolist()
    pairs = [(u, f"a{a}") for u, a in cells]
    with pytest.raises(RuntimeError, match="did not converge"):
        svd.truncated_svd(pairs_table(spark, pairs), 5)


def test_svd_retries_filter_on_excessive_amplification(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_STRETCH", 1e30)
    rng = np.random.default_rng(3)
    pairs = [(u, f"a{a}") for u in range(200) for a in rng.integers(150, size=4)]
    pairs += [(u, "pinned") for u in range(100, 3000)]
    sigma, _ = svd.truncated_svd(pairs_table(spark, pairs), 5)
    np.testing.assert_allclose(
        sigma, brute_force.DenseMatrix(pairs).sigma[:5], rtol=1e-3
    )


def test_components_beyond_matrix_rank_explain_no_variance(spark, store):
    pairs = [(u, a) for u in (1, 2, 3) for a in "abc"] + [(4, "d"), (4, "e")]
    latent.fit_factors(pairs_table(spark, pairs)).save(store)
    model = latent.FactorModel.load(store)
    assert model.sigma == pytest.approx((3, 2**0.5))
    curve = latent.explained_variance(model)
    expected = [(1, 3, 0.6, 0.6), (2, 2**0.5, 0.4, 1), (3, 0, 0, 1), (4, 0, 0, 1)]
    np.testing.assert_allclose(rows_of(curve), expected)
    assert latent.choose_rank(curve) == latent.RankChoice(4, 2, pytest.approx(1), True)


def test_similar_articles_scores_smaller_fraction_of_pairs_at_larger_scale(
    fitted, scored
):
    scored_fractions = []
    for _, model, article_index, factors in fitted.values():
        normed, scored.value = brute_force.normalize_rows(factors), 0
        actual = rows_of(latent.similar_articles(model))
        idx = np.array([article_index[row[2]] for row in actual]).reshape(-1, 10)
        cosines = np.array([row[3] for row in actual]).reshape(-1, 10)
        np.testing.assert_allclose(
            cosines, np.einsum("ik,ijk->ij", normed, normed[idx]), atol=1e-9
        )
        tenth_best = np.partition(normed[::3] @ normed.T, -11, axis=1)[:, -11:-10]
        assert (cosines[::3] >= tenth_best - 1e-9).mean() >= 0.9
        scored_fractions.append(scored.value / len(normed) ** 2)
    assert scored_fractions[1] < min(scored_fractions[0] / 4, 0.15)


def test_recommend_is_exact_and_scores_under_a_fifth_of_pairs(fitted, scored):
    pairs, model, article_index, factors = fitted["sf0.1"]
    actual = rows_of(latent.recommend(model, pairs), "user_id", "rank", "article_id")
    assert (
        len(actual) == 10 * model.users
        and scored.value < 0.2 * model.users * model.articles
    )

    histories = brute_force.group_by_key(
        (u, article_index[a]) for u, a in rows_of(pairs)
    )
    for offset in range(0, len(actual), 200):
        seen = list(histories[actual[offset][0]])
        scores = factors @ factors[seen].sum(axis=0)
        scores[seen] = -np.inf
        recommended = [
            article_index[article] for *_, article in actual[offset : offset + 10]
        ]
        assert recommended == brute_force.argsort_descending(scores)[:10].tolist()


def test_approximate_search_returns_full_top_n_and_lowest_ids_for_zero_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    vectors[[50, 60]] = 0
    result_df = vector_search.nearest_by_cosine_approx(
        vector_table(spark, vectors, "id"), 30, 0.01
    )
    neighbor_ids = np.array(rows_of(result_df, "id", "rank", "other"))[:, 2].reshape(
        200, 30
    )
    assert neighbor_ids[50].tolist() == neighbor_ids[60].tolist() == list(range(30))
