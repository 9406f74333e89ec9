"""Command-line interface: one subcommand per entry point, with its parameters as arguments."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from lendspark import __doc__ as purpose
from lendspark.plans import (
    advisor,
    customer_risk,
    dashboard,
    default_risk,
    demand,
    early_warning,
    generate,
    health,
    incremental,
    layers,
    metrics,
    profiles,
    questions,
    workload,
)
from lendspark.session import build_session
from lendspark.streaming import monitors, silver

_MODULES = (
    generate,
    layers,
    incremental,
    profiles,
    dashboard,
    metrics,
    questions,
    early_warning,
    advisor,
    health,
    default_risk,
    customer_risk,
    demand,
    workload,
    silver,
    monitors,
)
_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each entry point's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="lendspark", description=purpose)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_entry_points().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        group.add_argument("--output", help="write all rows to this new folder instead")
        group.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    options = vars(build_parser().parse_args(argv))
    command, show, output, file_format = map(
        options.pop, ("command", "show", "output", "format")
    )
    result = discover_entry_points()[command](build_session(), **options)
    if output:
        result.write.format(file_format).option("header", True).save(output)
    else:
        result.show(show, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        arg_types = typing.get_args(parameter.annotation) or [parameter.annotation]
        kwargs = {"type": _CONVERTERS.get(arg_types[0], str)}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
