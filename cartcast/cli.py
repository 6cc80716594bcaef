"""Command-line interface for the `cartcast.plans` jobs, the CSV loader and the streaming queries.

Options are generated from each job's keyword-only parameters, so the two stay in sync. Dataclass
parameters, such as the time windows or boosting settings, are expanded into one option per field.
"""

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.registry import ModelNotFoundError, tree_registry
from cartcast.plans import (
    evaluation,
    events,
    explanation,
    preparation,
    profiling,
    resampling,
    scoring,
    sequence_models,
    sequences,
    user_models,
    users,
)
from cartcast.session import build_session
from cartcast.sources.csv_log import load_event_log
from cartcast.sources.schema import MissingColumnsError
from cartcast.streaming.arrivals import Arrivals
from cartcast.streaming.features import start_feature_updates
from cartcast.streaming.ingest import start_ingestion
from cartcast.streaming.scoring import start_upload_scoring

type Job = Callable[..., DataFrame]

_JOB_MODULES = (
    events,
    profiling,
    users,
    sequences,
    preparation,
    resampling,
    user_models,
    sequence_models,
    scoring,
    evaluation,
    explanation,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_TYPE_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat, str: str}
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    with build_session(arguments.master) as spark:
        try:
            arguments.run(spark, arguments)
        except (FileNotFoundError, MissingColumnsError, ModelNotFoundError) as error:
            raise SystemExit(f"cartcast: {error}") from None


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in the `run` attribute."""
    parser = ArgumentParser(
        prog="cartcast", description="Clickstream analytics and purchase prediction."
    )
    parser.add_argument(
        "--master", help="Spark master, by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = subparsers.add_parser(
        "load", help="Load a CSV export of the log into a data folder."
    )
    load_parser.add_argument("csv_path")
    load_parser.add_argument("data_dir")
    load_parser.set_defaults(run=_load)

    stream_parser = subparsers.add_parser(
        "stream", help="Follow a folder of arriving log chunks or uploads."
    )
    stream_parser.add_argument("kind", choices=("events", "features", "scores"))
    stream_parser.add_argument("arrivals_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, take what is there and stop"
    )
    stream_parser.add_argument(
        "--models-dir",
        help="for scores: the folder of tree_models, by default the output folder",
    )
    stream_parser.set_defaults(run=_stream)

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir")
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet table instead of showing its start",
        )
        _add_options(job_parser, job)
        job_parser.set_defaults(run=_run_job, job=job)
    return parser


def _load(spark: SparkSession, arguments: Namespace) -> None:
    events_df = load_event_log(spark, arguments.csv_path, arguments.data_dir)
    print(f"loaded {events_df.count()} events")


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    source = Arrivals(
        arguments.arrivals_dir,
        arguments.format,
        arguments.files_per_batch,
        arguments.interval,
    )
    if arguments.kind == "events":
        queries = [start_ingestion(spark, source, arguments.output_dir)]
    elif arguments.kind == "features":
        queries = start_feature_updates(spark, source, arguments.output_dir)
    else:
        model = (
            tree_registry(spark, arguments.models_dir or arguments.output_dir)
            .load()
            .model
        )
        queries = [start_upload_scoring(spark, source, model, arguments.output_dir)]
    for query in queries:
        query.awaitTermination()


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    provided, job_kwargs = vars(arguments), {}
    for parameter in _keyword_parameters(arguments.job):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: provided[field.name]
                for field in fields(parameter.default)
                if field.name in provided
            }
            job_kwargs[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.name in provided:
            job_kwargs[parameter.name] = provided[parameter.name]
    result_df = arguments.job(spark, arguments.data_dir, **job_kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(parser: ArgumentParser, job: Job) -> None:
    for parameter in _keyword_parameters(job):
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    allowed_types = get_args(annotation) or (annotation,)

    def parse_value(text: str) -> Any:
        if NoneType in allowed_types and text == "none":
            return None
        if int in allowed_types and text.isdigit():
            return int(text)
        return _TYPE_PARSERS[allowed_types[0]](text)

    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse_value,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=SUPPRESS,
        help=f"default: {'none' if default is None else default}",
    )
