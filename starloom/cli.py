"""Command-line interface: `starloom JOB FOLDER [options]`, with job parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from starloom.catalog import AREAS, Job, summary
from starloom.session import build_session

# Option value parsers, keyed by the parameter's type annotation.
_PARSERS = {
    "str": str,
    "str | None": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, areas: Mapping[str, list[Job]] = AREAS
) -> None:
    """Run the requested job in its own Spark session."""
    args = parse_arguments(argv, areas)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(args.master, spark_conf) as spark:
        run(spark, args)


def parse_arguments(
    argv: Sequence[str] | None = None, areas: Mapping[str, list[Job]] = AREAS
) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="starloom",
        description="Run a Spark job on the tables of a folder.",
        epilog=_format_job_listing(areas),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in (job for jobs in areas.values() for job in jobs):
        job_parser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job)
        )
        job_parser.set_defaults(function=job)
        _add_job_options(job_parser, job)
        job_parser.add_argument(
            "--result", help="a new folder to store the result in, as Parquet"
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        job_parser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job, then write its result as Parquet or print the first rows."""
    job = args.function
    result = job(
        spark, **{p.name: getattr(args, p.name) for p in _get_cli_parameters(job)}
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job parameters that can be set from the command line."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in (*_PARSERS, "bool")
    ]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    folder_param, *options = _get_cli_parameters(job)
    parser.add_argument(folder_param.name)
    for option in options:
        flag = "--" + option.name.replace("_", "-")
        if option.annotation == "bool":
            parser.add_argument(flag, action="store_true")
        elif option.default is option.empty:
            parser.add_argument(flag, type=_PARSERS[option.annotation], required=True)
        else:
            help_text = None if option.default is None else "default: %(default)s"
            parse_value = _PARSERS[option.annotation]
            parser.add_argument(
                flag, type=parse_value, default=option.default, help=help_text
            )


def _format_job_listing(areas: Mapping[str, list[Job]]) -> str:
    return "\n\n".join(
        "\n".join([f"{area}:", *(f"  {job.__name__:34}{summary(job)}" for job in jobs)])
        for area, jobs in areas.items()
    )
