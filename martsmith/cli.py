"""Command-line interface. Each command's options and help come from its function's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martsmith.catalog import discover_queries
from martsmith.commands import COMMANDS
from martsmith.errors import MartsmithError
from martsmith.session import create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then print its result or, for a streaming query, await termination."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "queries":
        for query_name, query in discover_queries().items():
            print(f"{query_name:36}{_get_docstring_summary(query)}")
        return

    max_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("martsmith").setLevel(logging.INFO)
    try:
        result = COMMANDS[name](spark or create_session(f"martsmith {name}"), **options)
    except (MartsmithError, AnalysisException) as exc:
        raise SystemExit(f"martsmith {name}: {exc}") from exc
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martsmith", description="Dates and times are ISO 8601, by default in UTC."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter after the Spark session. Those without a default are required."""
    converters = {date: date.fromisoformat, datetime: _parse_timestamp}
    hints = typing.get_type_hints(function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type, *_ = typing.get_args(hints[parameter.name]) or [
            hints[parameter.name]
        ]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=converters.get(param_type, param_type), required=True
            )
        else:
            parser.add_argument(
                flag,
                type=converters.get(param_type, param_type),
                default=parameter.default,
            )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
