"""Fixtures that run the jobs under test against several datasets.

A test selects its job with the `job` parameter and receives the output as `result`. Jobs on small
inputs spend most of their time waiting, so all jobs needed by the selected tests run concurrently.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.cli import discover_jobs
from shelfwise.jobs.content_sql import TITLE_TFIDF, TITLE_VOCABULARY
from shelfwise.jobs.matrix_sql import PAIRS
from shelfwise.jobs.popularity_sql import ARTICLE_CATALOG
from shelfwise.sources.store import Store
from tests import brute_force, datasets
from tests.support import sample_data_dir, rows_of, run_sql

DATASET_BUILDERS = {
    "odd": datasets.odd_tables,
    "scant": datasets.scant_tables,
    "empty": dict,
}


class DatasetHarness:
    """An input dataset, its job runs, and exact reference models for validating their output."""

    def __init__(self, path: Path, outputs: Store):
        self.path, self._outputs = path, outputs
        self.running: dict[str, Future] = {}

    def store(self, job: str) -> Store:
        return Store(self._outputs.spark, self._outputs.path(job))

    def sql(self, query: str) -> pa.Table:
        return run_sql(self.path, query)

    def rows(self, query: str) -> list[tuple]:
        return rows_of(self.sql(query))

    def dense_vectors(self, weights_query: str, articles: list[str]) -> np.ndarray:
        term_index = {row[0]: i for i, row in enumerate(self.rows(TITLE_VOCABULARY))}
        article_index = {article: i for i, article in enumerate(articles)}
        vectors = np.zeros((len(articles), len(term_index)))
        for article, term, weight in self.rows(weights_query):
            vectors[article_index[article], term_index[term]] = weight
        return vectors

    @cached_property
    def pairs(self) -> list[tuple]:
        return self.rows(PAIRS)

    @cached_property
    def matrix(self) -> brute_force.DenseMatrix:
        return brute_force.DenseMatrix(self.pairs)

    @cached_property
    def articles(self) -> list[str]:
        return [row[0] for row in self.rows(ARTICLE_CATALOG)]

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.dense_vectors(TITLE_TFIDF, self.articles)

    @cached_property
    def cosines(self) -> np.ndarray:
        return self.vectors @ self.vectors.T

    @cached_property
    def distances(self) -> np.ndarray:
        return brute_force.pairwise_distances(self.vectors, self.vectors)

    @cached_property
    def sweep(self) -> dict[int, np.ndarray]:
        k_values = range(2, min(30, len(self.articles) // 2 - 1) + 1)
        return {k: brute_force.kmeans(self.cosines, k) for k in k_values}


@pytest.fixture(scope="session", params=["given", *DATASET_BUILDERS])
def folder(request, spark, tmp_path_factory):
    if request.param == "given":
        path = sample_data_dir(request.config.getoption("--scale"))
    else:
        tables = DATASET_BUILDERS[request.param]()
        path = datasets.write_folder(tmp_path_factory.mktemp(request.param), tables)

    def run_job(job: str) -> pa.Table:
        job_fn = discover_jobs()[job]
        takes_output_dir = "output_dir" in inspect.signature(job_fn).parameters
        return job_fn(
            spark, str(path), *[harness.store(job).folder] * takes_output_dir
        ).toArrow()

    harness = DatasetHarness(
        path, Store(spark, str(tmp_path_factory.mktemp("outputs")))
    )
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    jobs = [
        p["job"] for p in test_params if "job" in p and p.get("folder") == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        for job in dict.fromkeys(jobs):
            harness.running[job] = pool.submit(run_job, job)
    return harness


@pytest.fixture
def result(folder, job) -> pa.Table:
    return folder.running[job].result()
