"""Command-line interface: ``openbell COMMAND --input FOLDER [--output FOLDER]``.

Each job and query is exposed as a subcommand of the same name, with its keyword arguments as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

import openbell
from openbell.jobs import analyse, ingest, predict, prepare, restate, screen, study
from openbell.jobs.workspace import Workspace
from openbell.plans.quality import FailedCheckError
from openbell.queries import features, hypotheses, ingestion, models, reports, texts
from openbell.session import get_session
from openbell.sources.raw import MissingInputError
from openbell.streaming import catch_up

_JOB_MODULES = (study, screen, ingest, prepare, restate, analyse, predict, catch_up)
_MODULES = (*_JOB_MODULES, ingestion, features, texts, reports, hypotheses, models)
_MAX_DISPLAY_ROWS = 20


def _options(function: Callable) -> list[inspect.Parameter] | None:
    """Return the parameters after ``spark`` and ``data_dir``, or None if the function is not a command.

    A command starts with those two parameters, and either takes ``output_dir`` or has no other required ones.
    """
    parameters = inspect.signature(function).parameters
    options = list(parameters.values())[2:]
    is_command = "output_dir" in parameters or all(
        option.default is not option.empty for option in options
    )
    return (
        options
        if list(parameters)[:2] == ["spark", "data_dir"] and is_command
        else None
    )


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs and queries in ``modules``, keyed by name. Defaults to the listing study's modules."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _options(function) is not None
    }


def _get_argparse_kwargs(option: inspect.Parameter) -> dict:
    """Derive the ``add_argument`` keyword arguments from a parameter's type annotation and default."""
    if option.annotation is bool:
        return {"action": "store_true"}
    value_type = (*get_args(option.annotation), option.annotation)[0]
    default_kwargs = {"default": option.default, "help": "default: %(default)s"}
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": {tuple: len(get_args(option.annotation)), Sequence: "+"}.get(
            get_origin(option.annotation)
        ),
        **({"required": True} if option.default is option.empty else default_kwargs),
    }


def _build_parser(
    package: ModuleType, modules: Sequence[ModuleType]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=inspect.getdoc(package).splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        options = {option.name: option for option in _options(function)}
        is_job = options.pop("output_dir", None) is not None
        subparser.set_defaults(is_job=is_job)
        subparser.add_argument("--input", required=True, help="folder of raw inputs")
        subparser.add_argument(
            "--output", required=is_job, help="folder to write tables to"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in options.values():
            subparser.add_argument(
                "--" + option.name.replace("_", "-"), **_get_argparse_kwargs(option)
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    package: ModuleType = openbell,
    modules: Sequence[ModuleType] = _MODULES,
) -> None:
    """Parse the arguments, run the selected command from ``modules`` and show the first rows of its result."""
    options = vars(_build_parser(package, modules).parse_args(argv))
    name = options.pop("command")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("openbell").setLevel(logging.INFO)
    spark_conf = {
        key: value
        for key, _, value in (entry.partition("=") for entry in options.pop("conf"))
    }
    spark = get_session(options.pop("master"), spark_conf)
    is_job = options.pop("is_job")
    try:
        result = discover_commands(modules)[name](
            spark, data_dir, *([output_dir] if is_job else []), **options
        )
    except (MissingInputError, FailedCheckError) as exc:
        raise SystemExit(str(exc)) from None
    if output_dir and not is_job:
        result = Workspace(spark, data_dir, output_dir).publish(name, result)
    result.show(_MAX_DISPLAY_ROWS)
