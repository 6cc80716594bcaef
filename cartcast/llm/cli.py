"""Command-line interface for the corpus jobs: `python -m cartcast.llm JOB DATA_DIR`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm import queries
from cartcast.session import build_session

JOBS = (
    queries.extract_articles,
    queries.judge_quality,
    queries.score_fluency,
    queries.group_near_duplicates,
    queries.find_benchmark_leaks,
    queries.find_secrets,
    queries.find_personal_data,
    queries.mix_to_weights,
    queries.shard_documents,
    queries.store_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    with build_session(arguments.master) as spark:
        run_job(spark, arguments)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand per job and an option per optional job parameter."""
    parser = ArgumentParser(
        prog="python -m cartcast.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder with the input tables")
        job_parser.add_argument(
            "--result",
            help="new folder for the report as Parquet; without it, some rows are shown",
        )
        for param in _settings(job):
            option_type = int if param.annotation is int else str
            flag = f"--{param.name.replace('_', '-')}"
            job_parser.add_argument(flag, type=option_type, default=param.default)
        job_parser.set_defaults(job=job)
    return parser


def run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run the selected job and either write its report to Parquet or display it."""
    job_kwargs = {
        param.name: getattr(arguments, param.name) for param in _settings(arguments.job)
    }
    report_df = arguments.job(spark, arguments.data_dir, **job_kwargs)
    if arguments.result:
        report_df.write.parquet(arguments.result)
    else:
        report_df.show(truncate=40)


def _settings(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]
