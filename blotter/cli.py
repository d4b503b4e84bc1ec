"""Command-line interface: ``python -m blotter JOB FOLDER [options]``. Options map to the job's keyword parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from blotter.plans.ad_hoc import run_sql
from blotter.plans.catalog import JOBS, Job
from blotter.plans.incremental.receipts import RewrittenDelivery
from blotter.plans.models.convergence import NotConverged
from blotter.plans.warehouse.full_load import LoadStopped
from blotter.plans.warehouse.tables import ConstraintError
from blotter.session import get_session
from blotter.sources.schemas import SchemaError
from blotter.streaming.runner import follow_inbox

COMMANDS = (*JOBS.values(), follow_inbox, run_sql)


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _argparse_options(annotation) -> dict:
    """Return the ``add_argument`` options for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(type_args[0])
    if origin is Sequence:
        return {**_argparse_options(type_args[0]), "nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is date:
        return {"type": _day, "metavar": "YYYY-MM-DD|today"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": annotation}


def _add_job_parser(subparsers, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        job.__name__,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name,
                **_argparse_options(parameter.annotation) | {"metavar": parameter.name},
            )
        else:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            display = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {display}",
                **_argparse_options(parameter.annotation),
            )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.set_defaults(job=job)


def build_parser(
    jobs: Sequence[Job] = COMMANDS, program: str = "blotter"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job_parser(subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = COMMANDS,
    program: str = "blotter",
) -> None:
    """Run the job named on the command line, and show or save its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = get_session()
    try:
        result = job(spark, **options)
    except (
        ConstraintError,
        LoadStopped,
        NotConverged,
        RewrittenDelivery,
        SchemaError,
    ) as error:
        raise SystemExit(f"Nothing was published. {error}") from error
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.schema(result.schema).parquet(save_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=70)
