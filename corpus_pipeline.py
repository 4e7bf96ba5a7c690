"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. All stages but the last return only `DOCUMENT_COLUMNS`. Every
stage accepts empty input, and texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import decontaminate
from shelfwise.llm.documents import NON_BLANK_PATTERN
from shelfwise.llm.jobs import packing_report
from shelfwise.llm.line_dedup import remove_repeated_lines
from shelfwise.llm.quality import evaluate_quality
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.llm.storage import iter_attempt_paths
from shelfwise.plans.lineage import new_temp_path, temporary_steps
from shelfwise.sources.files import exists
from shelfwise.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows all get the same result.
    """
    evaluated_docs = evaluate_quality(docs, read_table(spark, sf_dir, "labels"))
    return evaluated_docs.filter("kept").select(DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate boilerplate and longer runs of lines, keeping the first occurrence.

    Modified documents have `n_chars` recomputed, or are dropped if they end up blank. All other
    rows pass through unchanged, including null and empty texts.
    """
    is_modified = F.col("n_removed_lines") > 0
    return (
        remove_repeated_lines(docs)
        .filter(~is_modified | F.col("text").rlike(NON_BLANK_PATTERN))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3).select(
        DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark")).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. A null or empty text yields only the EOS token."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage's output is written as Parquet under `output_dir` (by default a new directory under
    `spark.checkpoint.dir`) and read back by the next stage. A rerun with the same directory
    resumes after the last completed stage, so use a new directory for different input.
    """
    base_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        for attempt_path in iter_attempt_paths(f"{base_dir}/{name}"):
            if not exists(spark, attempt_path):
                with temporary_steps(spark):
                    stage(spark, docs, sf_dir).write.parquet(attempt_path)
                break
            if exists(spark, f"{attempt_path}/_SUCCESS"):
                break
        docs = spark.read.parquet(attempt_path)
    return docs
