"""Command-line interface: `python -m tickwright <query> <folder> [options]`.

Each public function in the `tickwright.plans` modules becomes a subcommand, with its keyword arguments as options.
"""

import argparse
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickwright.operators.screening import Rule
from tickwright.plans import (
    accounts,
    backtests,
    feeds,
    files,
    indicators,
    live,
    payloads,
    portfolios,
    quotes,
    screens,
    tick_files,
    ticks,
)
from tickwright.session import build_session

TABLE_QUERY_MODULES = (
    tick_files,
    ticks,
    feeds,
    payloads,
    quotes,
    backtests,
    screens,
    portfolios,
    indicators,
    accounts,
    live,
)
ALL_QUERY_MODULES = (*TABLE_QUERY_MODULES, files)


def discover_queries(module: types.ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a plans module, keyed by name."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: query
        for name, query in functions.items()
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def parse_rule(text: str) -> Rule:
    """Parse a rule in `metric,min,max[,period]` format. An empty min or max means unbounded."""
    metric, low, high, *period = text.split(",")
    return Rule(
        metric, float(low) if low else None, float(high) if high else None, *period
    )


_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    Rule: parse_rule,
}


def build_parser(
    modules: Sequence[types.ModuleType] = ALL_QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query in `modules`."""
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Market time-series analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for module in modules:
        for name, query in discover_queries(module).items():
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "source",
                help=(
                    "the folder of raw files" if module is files else "the data folder"
                ),
            )
            command.add_argument(
                "--output",
                help="a new folder for the result as Parquet; without it, rows are shown",
            )
            command.set_defaults(query=query)
            for parameter in list(inspect.signature(query).parameters.values())[2:]:
                _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = ALL_QUERY_MODULES,
) -> None:
    """Run the selected query and show the result or write it as Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    query, source, output = (
        options.pop(name) for name in ("query", "source", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    result = query(build_session(), source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a query parameter, skipping types that cannot be parsed from a string."""
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if typing.get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = typing.get_args(param_type)[0], "*"
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is bool:
        command.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif param_type in _CONVERTERS:
        command.add_argument(flag, type=_CONVERTERS[param_type], **kwargs)
