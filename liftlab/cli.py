"""Command-line interface. Each job is a subcommand whose options are generated from its keyword arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from liftlab.periods import Period
from liftlab.plans import experiments, impact, loads, metrics, splits, streams
from liftlab.plans.output import resolve_output_folder
from liftlab.session import build_session
from liftlab.sources.tables import publish

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (metrics, splits, experiments, impact, loads, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_ARGPARSE_OPTIONS_BY_TYPE = {
    Period: {"type": Period.parse, "metavar": "FIRST..LAST"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
}


def _get_job_parameters(job: Job) -> list[tuple[str, object, object]]:
    """Return the name, type and default of each job parameter after the session and the data folder."""
    parameters = list(inspect.signature(job, eval_str=True).parameters.values())[2:]
    return [
        (parameter.name, parameter.annotation, parameter.default)
        for parameter in parameters
    ]


def _is_parameter_group(param_type: object) -> bool:
    """Return whether the type is a dataclass whose fields are exposed as separate options."""
    return (
        dataclasses.is_dataclass(param_type)
        and param_type not in _ARGPARSE_OPTIONS_BY_TYPE
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: object, default: object
) -> None:
    if _is_parameter_group(param_type):
        for field, field_type in typing.get_type_hints(param_type).items():
            _add_option(parser, field, field_type, getattr(default, field))
        return
    if isinstance(param_type, UnionType):
        [param_type] = set(typing.get_args(param_type)) - {NoneType}
    kwargs = {"default": default, "help": f"default: {default}"}
    if typing.get_origin(param_type) is Sequence:
        [param_type] = typing.get_args(param_type)
        kwargs |= {"nargs": "+", "help": f"default: {' '.join(map(str, default))}"}
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else _ARGPARSE_OPTIONS_BY_TYPE.get(param_type, {"type": param_type})
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs, **type_kwargs)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "liftlab", description="Product metrics, experiment checks and campaign impact."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder of NAME.parquet, a catalog name or a JDBC URL",
        )
        subparser.add_argument(
            "--output",
            required=job.__module__ in (loads.__name__, streams.__name__),
            help="the folder for the job's tables, or for its result under its name",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark property",
        )
        for parameter in _get_job_parameters(job):
            if parameter[0] != "output":
                _add_option(subparser, *parameter)
    return parser


def _build_job_arguments(job: Job, options: dict[str, object]) -> dict[str, object]:
    def resolve_argument(name: str, param_type: object) -> object:
        if _is_parameter_group(param_type):
            return param_type(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        return options[name]

    return {
        name: resolve_argument(name, param_type)
        for name, param_type, _ in _get_job_parameters(job)
    }


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, optionally write its result, and print the first rows."""
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("liftlab").setLevel(logging.INFO)
    try:
        arguments = _build_job_arguments(job, vars(options))
        spark_conf = {
            name: value
            for name, _, value in (setting.partition("=") for setting in options.conf)
        }
        spark = build_session(f"liftlab {options.job}", spark_conf)
        result = job(spark, options.data, **arguments)
        if options.output and "output" not in arguments:
            result = publish(
                resolve_output_folder(spark, options.output, "results"),
                {options.job: result},
            )[options.job]
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(2, f"liftlab {options.job}: {error}\n")
    if options.show:
        result.show(options.show, truncate=False)
