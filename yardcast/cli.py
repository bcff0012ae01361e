"""Command-line interface: ``python -m yardcast JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence

from yardcast.plans.catalog import Job, discover_jobs
from yardcast.session import build_session
from yardcast.sources.workspace import Workspace


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="yardcast", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv`` and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, result_dir, num_rows = map(
        options.pop, ("job", "master", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("yardcast").setLevel(logging.INFO)

    spark = build_session(master)
    result_df = job(spark, **options)
    if result_dir:
        result_df = Workspace.open(spark, result_dir).save(job.__name__, result_df)
    result_df.show(num_rows)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparser.add_argument(
        "--result-dir", help="also write the result to a table in this folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=None if parameter.default is None else f"default: {parameter.default}",
            **kwargs,
        )
