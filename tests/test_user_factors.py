"""Aggregating factors for many users shuffles each article's factors only a few times."""

import numpy as np

from shelfwise.operators import latent
from tests.support import pairs_table, rows_of, shuffled_bytes, small_table


def test_article_factors_are_shuffled_per_user_block_not_per_user(
    spark, configure, monkeypatch
):
    settings = {"classic.shuffleDependency.fileCleanup.enabled": "false"}
    configure(settings | {"autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(latent, "PAIRS_PER_BLOCK", 4000)
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(30, 50))
    interactions = rng.random((1000, 30)) < 0.4
    rows = [(f"a{a}", 1, row) for a, row in enumerate(factors.tolist())]
    factors_df = small_table(
        spark, rows, "article_id string, readers bigint, factors array<double>"
    )
    pairs_df = pairs_table(
        spark, [(u, f"a{a}") for u, a in np.argwhere(interactions).tolist()]
    )
    result_df = latent.user_factors(
        latent.FactorModel(1000, 30, (1,) * 50, factors_df), pairs_df
    )
    actual = []
    shuffle_size = shuffled_bytes(spark, lambda: actual.extend(rows_of(result_df)))
    np.testing.assert_allclose(
        [row[1] for row in actual], interactions @ factors, atol=1e-12
    )
    assert shuffle_size < 0.75 * (interactions @ factors).nbytes
