"""Tests on a small log and catalog, with independently computed expected values."""

import numpy as np
import pytest

from shelfwise.operators import catalog, latent
from shelfwise.operators.collaborative import BASIC, IMPROVED, CollaborativeModel
from shelfwise.operators.matrix import distinct_pairs
from shelfwise.operators.title_search import closest_titles
from tests.support import rows_of, small_table

VIEWS = [
    ("u1", "10", "spark basics"),
    ("u1", "20", "deep learning"),
    ("u1", "10", "spark basics"),
    ("u2", "10", "Spark intro"),
    ("u2", "20", "deep learning"),
    ("u2", "30", "zeta charts"),
    ("u3", "10", "spark basics"),
    ("u3", "20", None),
    ("u3", "30", "alpha charts"),
    ("u4", "10", "spark basics"),
    ("u4", "40", None),
    ("u5", "20", "deep learning"),
    ("u5", "50", "car data"),
    ("u5", "9", "time series"),
    ("u6", "60", "graph mining"),
    (None, "50", "car data"),
    (None, "50", "car data"),
    (None, "70", "orphan read"),
]
TITLES_BY_TOPIC = [
    ["spark sql basics", "spark sql joins", "the spark sql tuning", "spark streaming"],
    [
        "deep learning images",
        "deep learning text",
        "deep deep learning",
        "learning rates",
    ],
    ["car accident data", "car accident maps", "car data", "a the of"],
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(seq, *view) for seq, view in enumerate(VIEWS)]
    return small_table(
        spark, rows, "seq int, user_id string, article_id string, title string"
    )


def collect_ranked_scores(df, item_col: str, score_col: str) -> list[tuple]:
    return [
        (item, round(score, 6))
        for _, item, score in rows_of(df, "rank", item_col, score_col)
    ]


def test_duplicates_count_toward_limit_and_zero_overlap_users_can_be_neighbours(log):
    model = CollaborativeModel.of_log(log, n=2)
    for strategy, expected in (
        (BASIC, ["30", "50 40", "50 40", "20 30", "10 30", "10 20"]),
        (IMPROVED, ["50 30", "50 40", "50 40", "20 50", "10 30", "10 20"]),
    ):
        assert rows_of(model.recommend(strategy).drop("views")) == [
            (f"u{user}", rank, article)
            for user, articles in enumerate(expected, 1)
            for rank, article in enumerate(articles.split(), 1)
        ]


def test_latent_factors(log):
    pairs_df = distinct_pairs(log)
    model = latent.fit_factors(pairs_df)
    variance_df = latent.explained_variance(model)
    expected_ratios = [0.283919, 0.363572, 0.179734, 0.113636, 0.059138, 0]
    np.testing.assert_allclose(
        [row[2] for row in rows_of(variance_df)], expected_ratios, atol=1e-6
    )
    assert latent.choose_rank(variance_df).k == 4

    expected = [
        ("30", 0.975164),
        ("40", 0.793095),
        ("20", 0.440201),
        ("60", 0),
        ("50", -0.399284),
    ]
    for recall in (0.9, 1.0):
        similar_df = latent.similar_articles(model.leading(2), 5, recall).filter(
            "article_id = '10'"
        )
        assert collect_ranked_scores(similar_df, "similar_id", "cosine") == expected
    recs_df = latent.recommend(model.leading(2), pairs_df.filter("user_id = 'u1'"))
    expected = [
        ("30", 0.513343),
        ("40", 0.121266),
        ("50", 0.099382),
        ("9", 0.099382),
        ("60", 0),
    ]
    assert collect_ranked_scores(recs_df, "article_id", "score") == expected
