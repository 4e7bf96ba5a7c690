"""End-to-end tests for the jobs and the corpus pipeline on full data directories."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.plans.lineage import small_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import sample_data_dir, rows_of, run_sql

METADATA_SCHEMA = ", lang string, source string, n_chars long"
FOOTER = random_text(1000, 30, per_line=10)
ITEM = random_text(1001, 20)


def documents_with_metadata(spark, rows):
    rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in rows
    ]
    return documents(spark, rows, METADATA_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        *((n, random_text(n, 60, per_line=20)) for n in range(100)),
        (100, random_text(100, 60).replace(" ", "$$$ ")),
        (101, f"{random_text(101, 60)}\n{FOOTER}"),
        (102, f"{random_text(102, 60)}\n{FOOTER}"),
        (103, random_text(7, 60, per_line=20)),
        (104, random_text(8, 60).replace("k", "K")),
        (105, f"{random_text(105, 60)} {ITEM}"),
        *[(106, random_text(106, 30_000, per_line=50))] * 2,
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, int(n < 100)) for n in range(101)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in {
        "documents": documents_with_metadata(spark, rows),
        "labels": small_table(spark, labels, "doc_id long, quality int"),
        "benchmark": small_table(spark, [(0, ITEM)], "item_id long, text string"),
    }.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def given() -> tuple[str, list[tuple]]:
    """Return the sample data directory and its `(doc_id, text)` rows sorted by ID."""
    sample_dir = sample_data_dir("sf0.01")
    return str(sample_dir), rows_of(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )


def test_resumed_pipeline_applies_every_stage(spark, data_dir, tmp_path, monkeypatch):
    def failing_stage(spark, docs, _):
        return docs.select(F.raise_error(F.lit("stopped for the test")).cast("int"))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        stages = [*corpus_pipeline.STAGES[:4], ("packing", failing_stage)]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    existing_paths = set(tmp_path.iterdir())
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert set(tmp_path.iterdir()) - existing_paths == {tmp_path / "packing-2"}
    remaining_ids = [*range(107), 106]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[100], [103], [104, 106], [105]]
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert [row[0] for row in rows_of(stage_df, "doc_id")] == remaining_ids
        assert stage_df.filter("n_chars != length(text)").isEmpty()
    assert rows_of(stage_df.filter("doc_id = 102"), "text") == [(random_text(102, 60),)]
    assert [
        row[0] for row in rows_of(packed_df.filter("start = 0"), "doc_id")
    ] == remaining_ids


@pytest.mark.parametrize(("number", "rows_left"), list(enumerate([0, 12, 8, 12, 12])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    result = stage(
        spark, documents_with_metadata(spark, EDGE_CASE_ROWS), data_dir
    ).toArrow()
    assert result.num_rows == rows_left
    columns = ["doc_id", "text"][: 1 + (number < 4)]
    assert Counter(rows_of(result, *columns)) <= Counter(
        row[: len(columns)] for row in EDGE_CASE_ROWS
    )
    assert stage(spark, documents_with_metadata(spark, []), data_dir).isEmpty()
