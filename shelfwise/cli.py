"""Command line: run or retrain the recommender on a log, or run one job on a data folder."""

import argparse
import importlib
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.full_run import run_all
from shelfwise.jobs.retraining import Settings, retrain
from shelfwise.jobs.serving import (
    METHODS,
    answer_from_saved_models,
    recommend_from_saved_models,
)
from shelfwise.plans.lineage import small_table
from shelfwise.session import build_session
from shelfwise.sources.files import exists
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_csv_log, read_parquet_log

JOB_MODULES = (
    "profiling",
    "popularity",
    "exports",
    "matrix",
    "collaborative",
    "content",
    "topics",
    "latent",
    "evaluation",
    "engagement",
    "serving",
    "retraining",
    "updates",
    "streams",
    "full_run",
)

# Overrides Spark's defaults of a 1 GB heap and 200 shuffle partitions. Not applied under
# spark-submit, where the caller controls these settings.
LOCAL_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.log.level": "ERROR",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `shelfwise.jobs` functions that take `data_dir`, excluding `read_*`."""
    modules = (
        importlib.import_module(f"shelfwise.jobs.{name}") for name in JOB_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        summaries = {
            name: job.__doc__.splitlines()[0] for name, job in discover_jobs().items()
        }
        sys.stdout.write(
            "".join(f"{name:28} {summary}\n" for name, summary in summaries.items())
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = SparkSession.getActiveSession() or build_session(
        options.master, {} if is_spark_submit else LOCAL_SPARK_CONFIG
    )
    try:
        result = options.action(spark, options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")
    result.show(options.show, truncate=60)


def _read_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not exists(spark, options.log):
        raise ValueError(f"there is no log at {options.log}")
    log_format = options.format or (
        "csv" if options.log.lower().endswith(".csv") else "parquet"
    )
    return (read_csv_log if log_format == "csv" else read_parquet_log)(
        spark, options.log
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        options.list_length, options.max_components, options.target_variance
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _build_settings(options)
    log = _read_log(spark, options)
    if options.stop_words:
        stop_words = spark.read.parquet(options.stop_words)
    else:
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        stop_words = small_table(
            spark, [(word,) for word in default_stop_words], "word string"
        )
    platform_articles = (
        spark.read.parquet(options.articles) if options.articles else None
    )
    return run_all(
        log, stop_words, Store(spark, options.output), platform_articles, settings
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _build_settings(options)
    log = _read_log(spark, options)
    return retrain(log, settings, Store(spark, options.output))


def _related(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    requests = spark.read.parquet(options.requests)
    return answer_from_saved_models(Store(spark, options.models), requests)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.requests:
        requests = spark.read.parquet(options.requests)
    else:
        rows = [
            (request_id, user_id, None)
            for request_id, user_id in enumerate(options.users, 1)
        ]
        requests = small_table(
            spark, rows, "request_id bigint, user_id string, top_n int"
        )
    requests = requests.fillna({"top_n": options.list_length})
    recs = recommend_from_saved_models(
        Store(spark, options.models), requests, options.methods
    )
    return recs.sort("request_id", "method", "rank")


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(spark, options.data, *([options.output] if accepts_output_dir else []))
    if options.output:
        result = (
            Store(spark, options.output)
            .table(f"results/{options.name}")
            .replace(result)
        )
    return result


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )

    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    log_args = argparse.ArgumentParser(add_help=False, parents=[common])
    log_args.add_argument(
        "log", help="view log: a Parquet table, a CSV file or a folder of them"
    )
    log_args.add_argument("output", help="folder for the tables and models")
    log_args.add_argument(
        "--format", choices=["csv", "parquet"], help="by default, by file ending"
    )
    for flag, default, help_text in (
        ("--list-length", Settings.list_length, "entries per list"),
        ("--max-components", Settings.max_components, "most latent components"),
        (
            "--target-variance",
            Settings.target_variance,
            "share that the components should explain",
        ),
    ):
        help_text = f"{help_text} (default: {default})"
        log_args.add_argument(flag, type=type(default), default=default, help=help_text)

    run = commands.add_parser(
        "run", parents=[log_args], help="run every stage, resuming if stopped"
    )
    run.add_argument(
        "--stop-words", help="Parquet table of `word`; by default Spark's English list"
    )
    run.add_argument(
        "--articles", help="Parquet table of the articles listed on the platform"
    )
    run.set_defaults(action=_run)

    help_text = "publish new lists and factors if the log or the settings have changed"
    commands.add_parser("retrain", parents=[log_args], help=help_text).set_defaults(
        action=_retrain
    )

    help_text = "answer requests for related articles from saved models"
    related = commands.add_parser("related", parents=[common], help=help_text)
    related.add_argument(
        "requests", help="Parquet table of request_id, article_id and top_n"
    )
    related.add_argument(
        "models", help="output folder of the job serve_related_articles"
    )
    related.set_defaults(action=_related)

    help_text = "recommend articles to some users from saved models"
    recommend = commands.add_parser("recommend", parents=[common], help=help_text)
    recommend.add_argument("models", help="output folder of the job serve_user_recs")
    input_group = recommend.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--users", nargs="+", metavar="ID", help="user ids or email addresses"
    )
    input_group.add_argument(
        "--requests", help="Parquet table of request_id, user_id and top_n"
    )
    recommend.add_argument("--methods", nargs="+", choices=METHODS, default=METHODS)
    help_text = f"entries per list unless a request says otherwise (default: {Settings.list_length})"
    recommend.add_argument(
        "--list-length", type=int, default=Settings.list_length, help=help_text
    )
    recommend.set_defaults(action=_recommend)

    job = commands.add_parser("job", parents=[common], help="run one job")
    job.add_argument(
        "name", choices=list(discover_jobs()), metavar="name", help="see `list`"
    )
    job.add_argument("data", help="folder that holds the input tables")
    job.add_argument(
        "--output", help="folder for the job's tables and for results/NAME"
    )
    job.set_defaults(action=_job)
    return parser
