"""CLI: ``python -m tagtide JOB --data-dir DIR``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tagtide.jobs import JOBS
from tagtide.session import build_session
from tagtide.sources.workspace import disposable_scratch

OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "work_dir": "folder for tables and checkpoints; without it, the run is a trial that keeps none",
    "landing_dir": "folder with the raw files, in daily/, backfill/ and queue/",
    "old_path": "lake in the old layout",
    "new_path": "new folder for the migrated lake",
    "as_of": "day to export, as YYYY-MM-DD",
    "first_day": "first day to export",
    "end_day": "first day not to export",
    "month": "any day of the month to read",
    "files_per_batch": "most files of each stream in one batch",
    "year": "year to forecast",
}
OPTION_TYPES = {date: date.fromisoformat, int: int}
# A scheduled run that relied on the default date would export the same day every time.
ALWAYS_REQUIRED = ("as_of",)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            is_required = (
                parameter.default is parameter.empty
                or parameter.name in ALWAYS_REQUIRED
            )
            show_default = not is_required and parameter.default is not None
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=OPTION_TYPES.get(parameter.annotation, str),
                required=is_required,
                default=parameter.default,
                help=OPTION_HELP[parameter.name]
                + (" (%(default)s)" if show_default else ""),
            )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or print its result, and clean up its temporary tables."""
    job = JOBS[args.job]
    job_args = [getattr(args, parameter.name) for parameter in _get_job_parameters(job)]
    with disposable_scratch(spark):
        result = job(spark, *job_args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the job. Jobs log their counts."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    with build_session(args.local) as spark:
        run(spark, args)
