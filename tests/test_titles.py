"""Tests for TF-IDF title vectors and similarity search on the large-catalog code paths."""

import random

import numpy as np
import pytest

from shelfwise.operators import (
    term_postings,
    tfidf,
    title_search,
)
from shelfwise.plans import meetings
from shelfwise.plans.lineage import materialize
from tests import brute_force
from tests.support import rows_of, small_table

NUM_PLANTED = 4


def build_title_space(spark, titles: list[str], **options) -> tfidf.TitleSpace:
    rows = [(f"a{i:03}", title) for i, title in enumerate(titles)]
    catalog_df = small_table(spark, rows, "article_id string, title string")
    return tfidf.fit_title_space(
        catalog_df, small_table(spark, [("the",)], "word string"), **options
    )


@pytest.fixture(scope="module")
def space(spark):
    rng = random.Random(2)
    titles = []
    for i in range(400):
        words = [f"t{i % NUM_PLANTED}w{j}" for j in range(6)]
        titles.append(
            " ".join(rng.choices(words, k=rng.randint(3, 6)) + ["guide"] * (i % 3 == 0))
        )
    return build_title_space(spark, [*titles, "the", ""])


@pytest.fixture(scope="module")
def large_space(spark):
    rng = random.Random(3)
    topics = [[f"t{topic}w{word}" for word in range(30)] for topic in range(6)]
    return build_title_space(
        spark, [" ".join(rng.sample(topics[i % 6], 5)) for i in range(9000)]
    )


@pytest.fixture(scope="module")
def dense(space) -> np.ndarray:
    return dense_vectors(space)


def dense_vectors(space: tfidf.TitleSpace) -> np.ndarray:
    vectors = np.zeros((space.articles, space.vocabulary.count()))
    for row, (_, terms, raw_weights, norm) in zip(vectors, rows_of(space.vectors)):
        row[terms] = np.array(raw_weights) / norm
    return vectors


@pytest.fixture(scope="module")
def points(space):
    return materialize(tfidf.distinct_vectors(space.vectors).repartition(3))


def generate_zipf_titles(num_titles: int, num_words: int, vocab_size: int) -> list[str]:
    rng = random.Random(num_titles)
    vocab = [f"w{word}" for word in range(vocab_size)]
    weights = np.cumsum(1 / np.arange(3, vocab_size + 3)).tolist()
    return [
        " ".join(rng.choices(vocab, cum_weights=weights, k=num_words))
        for _ in range(num_titles)
    ]


def track_tile_counts(spark, monkeypatch, module) -> tuple:
    """Patch `module.map_tiles`; return accumulators of input plus output rows and candidate pairs."""
    row_count, pair_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def map_tiles_spy(tiles, compare, schema):
        def compare_spy(batch):
            results = list(compare(batch))
            row_count.add(len(batch) + sum(map(len, results)))
            is_query = batch[schema.names[0]].is_valid().to_numpy()
            tile_idx = np.unique_inverse(batch["tile"].to_numpy())[1]
            pair_count.add(
                int(np.bincount(tile_idx, is_query) @ np.bincount(tile_idx, ~is_query))
            )
            return results

        return meetings.map_tiles(tiles, compare_spy, schema)

    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return row_count, pair_count


def test_idf_is_smoothed_and_vocabulary_keeps_most_frequent_terms(spark):
    space = build_title_space(
        spark, ["Spark SQL, the spark!", "spark zebra x", "the"], size=2
    )
    spark_weight = 2 * (np.log(4 / 3) + 1)
    sql_weight = np.log(4 / 2) + 1
    norm = np.hypot(spark_weight, sql_weight)
    assert rows_of(tfidf.term_weights(space)) == [
        ("a000", "spark", pytest.approx(spark_weight / norm)),
        ("a000", "sql", pytest.approx(sql_weight / norm)),
        ("a001", "spark", 1.0),
    ]


def test_search_matches_brute_force_across_short_and_long_titles(
    space, dense, monkeypatch
):
    monkeypatch.setattr(title_search, "MAX_SHORT_TERMS", 3)
    monkeypatch.setattr(term_postings, "HEAVIEST", 1)
    monkeypatch.setattr(meetings, "TILE_SIDE", 8)
    expected = []
    for i, cosines in enumerate(dense @ dense.T):
        closest = [
            j
            for j in brute_force.argsort_descending(cosines)
            if j != i and cosines[j] > 0
        ][:20]
        expected += [
            (f"a{i:03}", rank, f"a{j:03}") for rank, j in enumerate(closest, 1)
        ]
    result_df = title_search.closest_titles(space.vectors, space.vectors, 20)
    assert rows_of(result_df, "article_id", "rank", "similar_id") == expected


@pytest.mark.parametrize("words", [12, 30])
def test_long_title_search_is_exact_without_scoring_all_pairs(
    spark, monkeypatch, words
):
    rng, pair_counts = random.Random(words), []

    def map_tiles_spy(tiles, *args):
        query_df, targets_df = (
            tiles.select("tile", id_col).dropna() for id_col in ("id", "other")
        )
        pair_counts.append(
            query_df.join(targets_df, "tile").drop("tile").distinct().count()
        )
        return meetings.map_tiles(tiles, *args)

    def generate_title(topic: int) -> str:
        topic_words = rng.sample(
            [f"t{topic}w{word}" for word in range(words)], words * 2 // 3
        )
        return " ".join(
            topic_words
            + rng.sample([f"common{word}" for word in range(12)], words // 3)
        )

    monkeypatch.setattr(term_postings, "map_tiles", map_tiles_spy)
    space = build_title_space(spark, [generate_title(i % 25) for i in range(600)])
    cosines = dense_vectors(space) @ dense_vectors(space).T
    expected = []
    for i, row in enumerate(cosines):
        closest = [j for j in brute_force.argsort_descending(row) if j != i][:10]
        expected += [
            (f"a{i:03}", rank, f"a{j:03}") for rank, j in enumerate(closest, 1)
        ]
    result_df = title_search.closest_titles(space.vectors, space.vectors)
    assert rows_of(result_df, "article_id", "rank", "similar_id") == expected
    assert sum(pair_counts) < 0.1 * np.count_nonzero(cosines)


@pytest.mark.parametrize("words", [12, 30])
def test_intermediate_rows_scale_linearly_for_unrelated_long_titles(
    spark, monkeypatch, words
):
    (row_count, pair_count), rows_per_run = (
        track_tile_counts(spark, monkeypatch, term_postings),
        [],
    )
    for num_titles in (1500, 3000):
        space, row_count.value = (
            build_title_space(spark, generate_zipf_titles(num_titles, words, 2000)),
            0,
        )
        actual = rows_of(title_search.closest_titles(space.vectors, space.vectors))
        rows_per_run.append(row_count.value)
    dense = dense_vectors(space)
    ids = [row[0] for row in rows_of(space.vectors, "article_id")]
    cosines = dense @ dense.T - 2 * np.eye(num_titles)
    closest = brute_force.argsort_descending(cosines)[:, :10]
    assert [row[2] for row in actual] == [ids[j] for j in closest.flat]
    self_join_size = (np.count_nonzero(dense, axis=0) ** 2).sum()
    assert (
        rows_per_run[1] < 2.3 * rows_per_run[0]
        and rows_per_run[1] < 0.05 * self_join_size
    )
    assert pair_count.value < 0.35 * self_join_size


def test_ties_break_by_id_despite_negligible_norm_difference(spark):
    schema = "article_id string, terms array<int>, raw array<double>, length double"
    query_df = small_table(spark, [("q", [0], [1.0], 1.0)], schema)
    tied_rows = [(f"z{i}", [0, i], [1.0, 3**0.5], 2.0) for i in range(1, 9)]
    targets_df = small_table(
        spark, [*tied_rows, ("a", [0, 9], [1.0, 3**0.5], 2.0 + 1e-12)], schema
    )
    assert rows_of(
        title_search.closest_titles(query_df, targets_df, 1), "similar_id"
    ) == [("a",)]


def replicate_vectors(space: tfidf.TitleSpace, num_copies: int):
    id_expr = f"explode(transform(sequence(1, {num_copies}), n -> concat(article_id, '-', n)))"
    return materialize(
        space.vectors.selectExpr(f"{id_expr} AS article_id", *tfidf.VECTOR_COLUMNS)
    )
