"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args, get_origin

from cardmill.registry import Job, discover_jobs
from cardmill.session import build_session

# Without these options, a job would write its tables or model to a temporary directory and they would be lost.
_REQUIRED_STORAGE_OPTIONS = ("target", "model_dir")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected on the command line, then show its result or write it to Parquet."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    if missing := [
        _to_cli_flag(name)
        for name in _REQUIRED_STORAGE_OPTIONS
        if name in options and not options[name]
    ]:
        parser.error(
            f"this job keeps tables or a model, and needs {' and '.join(missing)}"
        )
    job, master, output = (options.pop(name) for name in ("job", "master", "output"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardmill").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardmill", description="Credit-card customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder that holds the source tables")
    subparser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet, instead of showing its top",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            help_text = (
                "required"
                if name in _REQUIRED_STORAGE_OPTIONS
                else "default: %(default)s"
            )
            subparser.add_argument(
                _to_cli_flag(name),
                default=parameter.default,
                help=help_text,
                **_get_argument_kwargs(parameter.annotation),
            )


def _to_cli_flag(param_name: str) -> str:
    return f"--{param_name.replace('_', '-')}"


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` kwargs for a type annotation. Unions that include `str` are left unparsed."""
    member_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    arg_type = str if str in member_types else member_types[0]
    if get_origin(arg_type) is Sequence:
        return {"nargs": "+", "type": get_args(arg_type)[0]}
    if get_origin(arg_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _parse_iso_datetime}.get(
            arg_type, arg_type
        )
    }


def _parse_iso_datetime(text: str) -> datetime:
    """Parse an ISO 8601 datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
