"""The command line. Every job is a subcommand, and its parameters are the arguments."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from claimtide.errors import DataQualityError
from claimtide.operators.claims import DATE_FORMAT_CONF_KEY
from claimtide.plans import (
    audits,
    backtests,
    boosted_forecasts,
    delivered_files,
    exploration,
    features,
    linear_forecasts,
    maintenance,
    outlook,
    preparation,
    risk,
    series,
)
from claimtide.session import build_session
from claimtide.sources.tables import publish_table
from claimtide.streaming import monitors, month_close, running_series
from claimtide.streaming.runner import RunningStream

JOB_MODULES = (
    delivered_files,
    audits,
    preparation,
    series,
    features,
    exploration,
    linear_forecasts,
    boosted_forecasts,
    backtests,
    risk,
    outlook,
    maintenance,
    running_series,
    monitors,
    month_close,
)

PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """The public functions of the job modules, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Derive the subcommands from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="claimtide", description="Run a job.")
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        text = inspect.getdoc(job)
        command = commands.add_parser(name, help=text.splitlines()[0], description=text)
        for parameter in _get_job_parameters(job):
            if parameter.kind is not parameter.KEYWORD_ONLY:
                command.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            elif parameter.name != "date_format":
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
        command.add_argument(
            "--date-format", help="of claim dates, like d/M/yyyy (default: ISO)"
        )
        command.add_argument("--save", metavar="FOLDER", help="write FOLDER/JOB_result")
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser(modules)
    options = parser.parse_args(argv)
    job = discover_jobs(modules)[options.job]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("claimtide").setLevel(logging.INFO)

    arguments = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    settings = (
        {DATE_FORMAT_CONF_KEY: options.date_format} if options.date_format else {}
    )
    try:
        result = job(build_session(options.local, settings), **arguments)
        if isinstance(result, RunningStream):
            result = result.result()
    except (DataQualityError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"claimtide: {error}\n")
    if options.save:
        result = publish_table(result, options.save, f"{options.job}_result")
    result.show(options.show, truncate=40)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """All but the session, which comes first."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    command: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    """Lists and mappings get no option; they can be set from Python."""
    flag = f"--{name.replace('_', '-')}"
    if default is None:
        kind = typing.get_args(kind)[0]
    if kind is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is inspect.Parameter.empty:
        command.add_argument(flag, type=PARSERS[kind], required=True)
    elif kind in PARSERS:
        command.add_argument(
            flag, type=PARSERS[kind], default=default, help="default: %(default)s"
        )


def _resolve_argument(
    parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    if dataclasses.is_dataclass(parameter.default):
        names = (field.name for field in dataclasses.fields(parameter.default))
        return type(parameter.default)(
            **{name: getattr(options, name) for name in names}
        )
    return getattr(options, parameter.name, parameter.default)
