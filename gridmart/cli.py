"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from gridmart.functions.periods import Calendar
from gridmart.jobs import JOBS, JOBS_BY_SUBJECT
from gridmart.runtime import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridmart",
        description="The jobs of the electricity and economy warehouse.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does and which options it takes"
    )
    run = subparsers.add_parser("run", help="run a job and show or save its result")
    for subparser in (describe, run):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the input tables, or a loaded warehouse",
    )
    run.add_argument(
        "--out",
        metavar="FOLDER",
        help="where the job keeps its zones, warehouse and progress",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.add_argument(
        "--order-by",
        metavar="COLUMNS",
        help="comma-separated; add :desc to a column to reverse it",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print without --save",
    )
    return parser


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession and input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _usage(option: inspect.Parameter) -> str:
    """Format an option and its default value as a `--set` argument."""
    default = option.default
    if default is option.empty or default is None:
        return f"  --set {option.name}=... ({'optional' if default is None else 'required'})"
    if isinstance(default, Calendar):
        default = f"{default.first}:{default.last}"
    default_text = (
        " ".join(default.split())
        if isinstance(default, str)
        else json.dumps(default, default=dict)
    )
    return f"  --set {shlex.quote(f'{option.name}={default_text}')}"


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `NAME=VALUE` pairs: strings verbatim, calendars as `FIRST:LAST` and all other types as JSON."""
    params, options = _get_job_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in params:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {', '.join(params) or 'none'}"
            )
        if params[name].annotation is Calendar:
            first, _, last = raw_value.partition(":")
            options[name] = Calendar(first, last)
        elif params[name].annotation in (str, str | None):
            options[name] = raw_value
        else:
            try:
                options[name] = json.loads(raw_value)
            except json.JSONDecodeError as error:
                raise ValueError(f"the value of {name} is not JSON: {error}") from error
    if missing := [
        name
        for name, option in params.items()
        if option.default is option.empty and name not in options
    ]:
        raise ValueError(f"{job.__name__} needs --set for {', '.join(missing)}")
    return options


def sort_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Sort by a column list such as `a,b:desc`, with nulls last in both directions."""
    keys = [key.strip().partition(":") for key in order_by.split(",")]
    return df.orderBy(
        *(
            desc_nulls_last(col) if order == "desc" else asc_nulls_last(col)
            for col, _, order in keys
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for subject, jobs in JOBS_BY_SUBJECT.items():
            print(subject)
            for job in jobs:
                print(f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = JOBS[args.job]
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *map(_usage, _get_job_options(job).values()),
            sep="\n",
        )
        return
    try:
        options = parse_options(
            job, args.set + ([f"out_dir={args.out}"] if args.out else [])
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridmart").setLevel(logging.INFO)
    result = job(build_session(), args.data, **options)
    if args.order_by:
        result = sort_rows(result, args.order_by)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
