"""Command-line interface: `python -m marquee <command> --warehouse <root> [options]`.

Every command is a library function. Its session, warehouse and raw input are injected from the
common options, and each remaining parameter becomes an option of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import NoneType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marquee.commands import COMMANDS
from marquee.plans.daily import run_daily
from marquee.schema import API_RESPONSES, NOW_PLAYING, STAGED_RECORDS
from marquee.session import session_builder
from marquee.sources.landing import read_landing_responses, stream_landing_responses
from marquee.sources.scratch import create_scratch_dir
from marquee.sources.warehouse import Warehouse, WorkingCopy
from marquee.streaming.runner import start

_INPUT_TABLES = {
    "responses": API_RESPONSES,
    "records": STAGED_RECORDS,
    "snapshots": NOW_PLAYING,
}
_INJECTED_PARAMS = ("spark", "root", "warehouse", *_INPUT_TABLES)


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a parameter's type hint."""
    if hint is bool:
        return {"action": "store_true"}
    if hint is date:
        return {"type": date.fromisoformat}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(hint)[0])}
    if NoneType in get_args(hint):
        parse = _get_argparse_kwargs(get_args(hint)[0])["type"]
        return {"type": lambda text: None if text == "all" else parse(text)}
    return {"type": hint}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    hints = get_type_hints(command)
    parameters = inspect.signature(command).parameters
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    if "warehouse" in parameters:
        parser.add_argument(
            "--dry-run", action="store_true", help="change only a private copy"
        )
    if "responses" in parameters:
        parser.add_argument(
            "--landing", help="folder of JSON lines, in place of api_responses"
        )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    if hints["return"] is DataStreamWriter:
        parser.add_argument(
            "--checkpoint", required=True, help="folder of the stream's progress"
        )
        parser.add_argument(
            "--every", help="keep running, with a batch every such interval"
        )

    for name, parameter in parameters.items():
        if name in _INJECTED_PARAMS:
            continue
        default = (
            datetime.now(timezone.utc).date()
            if name == "run_date"
            else parameter.default
        )
        option_kwargs = (
            {"required": True}
            if default is parameter.empty
            else {"default": default, "help": "default: %(default)s"}
        )
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, **option_kwargs, **_get_argparse_kwargs(hints[name])
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="A movie-listings warehouse on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _read_raw_input(
    name: str, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    is_stream = "checkpoint" in options
    if name != "responses" or not options.landing:
        return (warehouse.stream if is_stream else warehouse.read)(_INPUT_TABLES[name])
    if is_stream:
        return stream_landing_responses(warehouse.spark, options.landing)
    fetch_date = options.run_date if options.command is run_daily else None
    return read_landing_responses(warehouse.spark, options.landing, fetch_date)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected command, then start its streaming query or write or print its result."""
    is_dry_run = getattr(options, "dry_run", False)
    warehouse = (WorkingCopy if is_dry_run else Warehouse)(spark, options.warehouse)
    available_args = vars(options) | {
        "spark": spark,
        "root": options.warehouse,
        "warehouse": warehouse,
    }
    command_kwargs = {
        name: (
            _read_raw_input(name, warehouse, options)
            if name in _INPUT_TABLES
            else available_args[name]
        )
        for name in inspect.signature(options.command).parameters
    }
    result = options.command(**command_kwargs)

    if isinstance(result, DataStreamWriter):
        # A dry run must not commit offsets to the real stream's checkpoint.
        checkpoint_dir = create_scratch_dir(spark) if is_dry_run else options.checkpoint
        start(result, checkpoint_dir, options.every).awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=60)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    run(session_builder(f"marquee {options.command.__name__}").getOrCreate(), options)
