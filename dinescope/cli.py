"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import NoneType, UnionType

from dinescope.catalog import JOBS
from dinescope.errors import DinescopeError
from dinescope.session import build_session
from dinescope.sources.tables import write_table


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job, print the first rows of its result and return the exit code."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name, master, save, show = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dinescope").setLevel(logging.INFO)
    try:
        result = jobs[name](build_session(master), **options)
    except DinescopeError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if save:
        result = write_table(result, save, name)
    if show:
        result.show(show, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dinescope", description="Restaurant listing analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("source", help="the folder or file to read")
        _add_job_options(command, job)
        command.add_argument(
            "--save", metavar="FOLDER", help="store the whole result as a table"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, if not run by spark-submit"
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = next(
                arg for arg in typing.get_args(param_type) if arg is not NoneType
            )
        kwargs: dict = {"type": param_type}
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            kwargs = {"nargs": "+"}
        elif typing.get_origin(param_type) is Mapping:
            kwargs = {"type": _read_properties, "metavar": "FILE"}
        flag = parameter.name.replace("_", "-")
        default = parameter.default
        command.add_argument(
            f"--{flag}", default=default, help="default: %(default)s", **kwargs
        )
        if isinstance(parameter.annotation, UnionType) and default is not None:
            unset_kwargs = {
                "dest": parameter.name,
                "action": "store_const",
                "const": None,
            }
            command.add_argument(
                f"--any-{flag}", help=f"leave --{flag} unset", **unset_kwargs
            )


def _read_properties(path: str) -> dict[str, str]:
    """Read `name=value` lines from a file, which keeps passwords out of the process list."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
