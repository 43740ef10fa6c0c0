"""Command-line interface: ``marketloom GROUP JOB SOURCE [options]``.

Every entry point that a package exports is a job, and its keyword arguments are the job's options.
Pass ``none`` to set a nullable option to ``None``.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from marketloom import models, plans, quality, recipes, reports, streaming
from marketloom.runtime import scratch_scope
from marketloom.session import build_session
from marketloom.sources.csv_files import write_csv
from marketloom.sources.extract import Extract
from marketloom.streaming.runner import Pace

GROUPS = (plans, reports, quality, streaming, models, recipes)
SHOWN_ROWS = 40

_OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
    Pace: lambda text: Pace(**json.loads(text)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Marketplace order analytics"
    )
    group_subparsers = parser.add_subparsers(required=True, metavar="GROUP")
    for package in GROUPS:
        group_parser = group_subparsers.add_parser(
            package.__name__.rpartition(".")[2], help=_help_text(package)
        )
        job_subparsers = group_parser.add_subparsers(required=True, metavar="JOB")
        for name in package.__all__:
            job = getattr(package, name)
            _add_job_arguments(
                job_subparsers.add_parser(
                    name, help=_help_text(job), description=job.__doc__
                ),
                job,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then show its result or write it as CSV."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    job, source, master, file_names, csv_dir = (
        options.pop(name) for name in ("job", "source", "master", "file_names", "csv")
    )
    spark = build_session(master)
    with scratch_scope():
        result_df = job(
            spark,
            Extract(spark, source, file_names) if file_names else source,
            **options,
        )
        if csv_dir:
            write_csv(result_df, f"{csv_dir}/{job.__name__}")
        else:
            result_df.show(SHOWN_ROWS, truncate=False)


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("source", help="folder of the raw extract or of the warehouse")
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    parser.add_argument(
        "--csv", metavar="FOLDER", help="write the result to FOLDER/JOB as CSV"
    )
    parser.add_argument(
        "--file-names",
        type=json.loads,
        help='own names of raw files: {"shop_orders": "o.csv"}',
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is bool:
            argument_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            argument_kwargs = {"type": _option_parser(parameter.annotation)}
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help="default: %(default)s",
            **argument_kwargs,
        )


def _option_parser(annotation: type) -> Callable[[str], object]:
    if not isinstance(annotation, UnionType):
        return _OPTION_PARSERS.get(get_origin(annotation) or annotation, annotation)
    parse = _option_parser(get_args(annotation)[0])

    def optional(text: str) -> object:
        return None if text == "none" else parse(text)

    return optional


def _help_text(obj: object) -> str:
    return obj.__doc__.splitlines()[0].replace("%", "%%")
