"""Command-line interface: ``python -m earshot <job> --input <folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from earshot.plans.index import JOBS
from earshot.plans.run import Run
from earshot.session import build_session
from earshot.settings import DEFAULTS, DateRange, Settings


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, all sharing the same options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    parse_date = date.fromisoformat
    add_arg("--input", required=True, help="folder of the raw tables")
    add_arg(
        "--table",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="read one table from elsewhere",
    )
    add_arg(
        "--output", help="root of the curated layer (default: a new scratch folder)"
    )
    add_arg(
        "--checkpoint",
        help="root of the stream checkpoints (default: OUTPUT/checkpoints)",
    )
    add_arg("--database", help="catalog database of the published tables")
    add_arg(
        "--format",
        default=DEFAULTS.file_format,
        help="file format of the published tables",
    )
    add_arg(
        "--start",
        type=parse_date,
        default=DEFAULTS.period.first,
        help="first day of the analysis window",
    )
    add_arg(
        "--end",
        type=parse_date,
        default=DEFAULTS.period.last,
        help="last day of the analysis window",
    )
    add_arg(
        "--min-sessions",
        type=int,
        default=DEFAULTS.min_sessions,
        help="engagement cut-off",
    )
    add_arg(
        "--watermark-minutes",
        type=int,
        default=DEFAULTS.watermark_minutes,
        help="wait for late rows",
    )
    add_arg(
        "--save-as",
        metavar="TABLE",
        help="also publish the job's result under this name",
    )
    add_arg(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        prog="earshot", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            period=DateRange(args.start, args.end),
            min_sessions=args.min_sessions,
            watermark_minutes=args.watermark_minutes,
            output=args.output,
            checkpoint=args.checkpoint,
            database=args.database,
            file_format=args.format,
            table_paths=dict(args.table or ()),
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = build_session()
    result = JOBS[args.job](spark, args.input, settings)
    if args.save_as:
        result = Run(spark, args.input, settings).publish(args.save_as, result)
    result.show(args.show, truncate=False)
