"""Command-line interface: ``gaugehouse <job> --source <folder> [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from gaugehouse.jobs import JOBS
from gaugehouse.session import build_session

logger = logging.getLogger(__name__)

_HELP = {
    "source": "the folder of the tables to read",
    "target": "the folder to write to",
    "inbox": "the folder that streamed files arrive in; without it, the source is replayed",
    "landing": "a folder with raw/ and manifest.csv, to use instead of the source's two tables",
}
_TYPE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job, show its result or write it to a new Parquet folder, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output, num_rows, fail_if = map(
        options.pop, ("job", "output", "show", "fail_if")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugehouse").setLevel(logging.INFO)

    spark = build_session()
    result = jobs[job_name](spark, **options)
    if output:
        result.write.parquet(output)
        result = spark.read.parquet(output)
    else:
        result.show(num_rows, truncate=40)
    failing_row = result.filter(fail_if).first() if fail_if else None
    if failing_row is not None:
        logger.error("%s has a row for which %s: %s", job_name, fail_if, failing_row)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gaugehouse", description="Rain and river gauge jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
        subparser.add_argument(
            "--fail-if", help="exit with 1 if a row meets this SQL condition"
        )
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": _TYPE_PARSERS.get(param_type, param_type)}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.name in _HELP:
            kwargs["help"] = _HELP[parameter.name]
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
