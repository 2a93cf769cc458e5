"""Command-line interface. Each job is exposed as a subcommand, with its parameters as flags."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql.streaming import StreamingQuery

from metricframe import plans, streaming
from metricframe.operators.transports import HttpTransport, ProbeTransport
from metricframe.session import build_session
from metricframe.streaming.lifecycle import request_stop, run_until_stop_requested

TRANSPORTS = {"dry-run": ProbeTransport, "http": HttpTransport}
_PROGRAM = "python -m metricframe"
_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def discover_jobs(module: ModuleType) -> dict[str, Callable]:
    """Find a module's own public functions that take `spark, input_dir` and return a DataFrame or StreamingQuery."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def build_parser(
    known: Mapping[str, Callable] | None = None, program: str = _PROGRAM
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one metricframe job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    stop_parser = subparsers.add_parser(
        "stop", help="Stop the streaming job that writes to an output folder."
    )
    stop_parser.add_argument("--output-dir", required=True)
    for name, job in (known or jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for parameter in _get_cli_parameters(job):
            _add_flags(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Callable] | None = None,
    program: str = _PROGRAM,
) -> None:
    known = known or jobs()
    parser = build_parser(known, program)
    flags = vars(parser.parse_args(argv))
    if flags["job"] == "stop":
        request_stop(build_session(), flags["output_dir"])
        return
    job = known[flags["job"]]
    try:
        job_kwargs = _build_job_kwargs(job, flags)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session()
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        run_until_stop_requested(spark, result, flags["output_dir"])
    elif flags["save"]:
        result.write.parquet(flags["save"])
    else:
        result.show(truncate=60)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return_type = getattr(signature.return_annotation, "__name__", None)
    return list(signature.parameters)[:2] == ["spark", "input_dir"] and return_type in (
        "DataFrame",
        "StreamingQuery",
    )


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_flags(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add one flag for a plain parameter, or one flag per field for a dataclass parameter."""
    annotation = parameter.annotation
    if dataclasses.is_dataclass(annotation):
        for field in _get_cli_parameters(annotation):
            _add_flags(
                subparser, field.replace(default=getattr(parameter.default, field.name))
            )
        return
    if parameter.name == "transport":
        options = {"choices": TRANSPORTS, "help": "default: dry-run"}
    elif typing.get_origin(annotation) is Mapping:
        options = {"nargs": 2, "action": "append", "metavar": ("NAME", "VALUE")}
    elif annotation is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(annotation) is tuple:
        options = {"nargs": "+"}
    else:
        candidate_types = typing.get_args(annotation) or (annotation,)
        options = {
            "type": next(
                _PARSERS[arg_type]
                for arg_type in candidate_types
                if arg_type in _PARSERS
            )
        }
        if parameter.default not in (None, parameter.empty):
            options["help"] = f"default: {parameter.default!r}"
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag,
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **options,
    )


def _build_job_kwargs(target: Callable, flags: dict[str, object]) -> dict[str, object]:
    converters = {"transport": TRANSPORTS.get, "kinds": tuple}
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        name = parameter.name
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = dataclasses.replace(
                parameter.default, **_build_job_kwargs(parameter.annotation, flags)
            )
        elif name in flags and typing.get_origin(parameter.annotation) is Mapping:
            kwargs[name] = {
                key: typing.get_args(parameter.annotation)[1](value)
                for key, value in flags[name]
            }
        elif name in flags:
            kwargs[name] = (
                converters[name](flags[name]) if name in converters else flags[name]
            )
    return kwargs
