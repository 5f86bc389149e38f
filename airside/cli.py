"""Command-line interface: ``python -m airside JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from airside import plans
from airside.session import build_session

type Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_args = inspect.getfullargspec(member).args == ["spark", "data_dir"]
    return has_job_args and signature.return_annotation is DataFrame


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in :mod:`airside.plans`."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    required = option.default is option.empty
    parser.add_argument(
        "--" + option.name.replace("_", "-"),
        type=(get_args(option.annotation) or [option.annotation])[0],
        nargs="*" if get_origin(option.annotation) is Sequence else None,
        required=required,
        default=None if required else option.default,
        help=(
            "default: %(default)s"
            if isinstance(option.default, int | float | tuple)
            else None
        ),
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the result of :func:`find_jobs`."""
    parser = argparse.ArgumentParser(
        prog="airside", description="Airline operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and save or print its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
