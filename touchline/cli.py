"""Command-line interface. Exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

import touchline
from touchline.plans import (
    advances,
    backtests,
    base_models,
    forecasts,
    ingestion,
    marts,
    match_model,
    models,
    quality,
    ratings,
    refresh,
    reports,
    stages,
    streams,
    updates,
)
from touchline.session import build_session

_JOB_MODULES = (
    refresh,
    ingestion,
    base_models,
    match_model,
    forecasts,
    marts,
    quality,
    updates,
    advances,
    reports,
    backtests,
    ratings,
    models,
    stages,
    streams,
)
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` first, then ``data_dir`` or ``warehouse_dir``."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2]
        in (["spark", "data_dir"], ["spark", "warehouse_dir"])
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected ``job``, its arguments and ``output``."""
    parser = argparse.ArgumentParser(prog="touchline", description=touchline.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            list(inspect.signature(job).parameters)[1],
            help="the folder that holds the tables",
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        hint = hints[parameter.name]
        value_type = get_args(hint)[0] if get_args(hint) else hint
        is_required = parameter.default is parameter.empty
        default_help = (
            "by the clock, in UTC" if value_type in (date, datetime) else "%(default)s"
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS[value_type],
            nargs="+" if get_origin(hint) is Sequence else None,
            default=parameter.default,
            required=is_required,
            help=None if is_required else f"default: {default_help}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
