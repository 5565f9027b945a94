"""The command line: `python -m dimloom <command> --help` describes each job's arguments."""

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from dimloom.cli import commands
from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.operators.skew import DEFAULT_SALTS
from dimloom.plans.index import all_plans
from dimloom.session import build_session
from dimloom.sources.positions import START_MODES
from dimloom.streaming.runner import RESTART_PERIOD_SECONDS, StreamOptions


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _option(text: str) -> tuple[str, str]:
    """Read `key=value`. The value `env:NAME` comes from the environment, which keeps secrets off the command line."""
    key, separator, value = text.partition("=")
    variable = value.removeprefix("env:")
    if not separator or (variable != value and variable not in os.environ):
        raise argparse.ArgumentTypeError(
            "expected key=value, or key=env:NAME of a variable that is set"
        )
    return key, value if variable == value else os.environ[variable]


def _add_reader_options(parser: ArgumentParser, reader: str) -> None:
    settings = {
        "type": _option,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    hint = f"an option of Spark's {reader} reader; the value env:NAME is read from the environment"
    parser.add_argument(
        f"--{reader}-option", dest=f"{reader}_options", help=hint, **settings
    )


def _add_config_args(parser: ArgumentParser) -> None:
    for field in fields(SyncConfig):
        action = argparse.BooleanOptionalAction if field.type is bool else "store"
        default = getattr(DEFAULT_CONFIG, field.name)
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            action=action,
            default=default,
            help=f"({default})",
        )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="the warehouse: a folder for the tables and the quarantine",
    )
    _add_config_args(parser)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("output", metavar="warehouse")
    _add_config_args(parser)


def _changes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--changes", required=True, help="Parquet files of the change topic"
    )


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rule-snapshot",
        required=True,
        help="Parquet copy of the rule table, or its JDBC URL",
    )
    parser.add_argument(
        "--rule-messages", required=True, help="Parquet files of the rule feed"
    )
    _add_reader_options(parser, "jdbc")


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="where progress is saved; reuse it to resume",
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read --changes and --rule-messages as Kafka topics",
    )
    _add_reader_options(parser, "kafka")
    parser.add_argument(
        "--seq",
        help="SQL over a Kafka record that gives its position in the source's log",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="those of the Kafka topic, if the group lacks a commit for any",
    )
    parser.add_argument(
        "--interval", default=StreamOptions.interval, help="time between batches"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="most bytes of change files per batch (256 MiB per core)",
    )
    parser.add_argument(
        "--batch-messages",
        type=int,
        help="most Kafka messages per batch (250,000 per core)",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all that is present has been processed",
    )
    parser.add_argument(
        "--restarts",
        type=int,
        default=3,
        help="how often to restart within the restart period",
    )
    parser.add_argument(
        "--restart-period",
        type=float,
        default=RESTART_PERIOD_SECONDS,
        help="in seconds (30 days)",
    )
    parser.add_argument(
        "--restart-delay", type=float, default=3.0, help="in seconds (3)"
    )


def _group(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--group",
        required=required,
        help="the consumer group whose commits to start from",
    )
    parser.add_argument(
        "--offsets", required=required, help="Parquet files of committed offsets"
    )


def _start(parser: ArgumentParser) -> None:
    parser.add_argument("--start", choices=START_MODES, default="earliest")
    _group(parser, required=False)


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--result",
        help="write the result to this new folder instead of printing it as JSON lines",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dimloom", description="Keep dimension tables in step with change streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *arguments: Callable[[ArgumentParser], None] | str
    ) -> ArgumentParser:
        """Name a command after its action; `arguments` are groups of options, or names of positional ones."""
        name = action.__name__.replace("_", "-")
        summary = _summary(action)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for argument in arguments:
            if isinstance(argument, str):
                sub.add_argument(argument)
            else:
                argument(sub)
        return sub

    feeds = _changes, _rules, _output
    command(commands.sync, *feeds).add_argument(
        "--compact", action="store_true", help="also rewrite the whole store"
    )
    command(commands.rebuild, *feeds)
    command(commands.backfill, *feeds).add_argument(
        "--dump", required=True, help="Parquet files of the dump"
    )
    command(commands.merge_day, *feeds, _result).add_argument(
        "--day", required=True, type=date.fromisoformat
    )

    stream = command(commands.stream, *feeds, _streaming, _start)
    stream.add_argument(
        "--no-shared-order",
        dest="shared_order",
        action="store_false",
        help="use the latest rules",
    )
    command(commands.ingest, *feeds, _streaming, _start, _result)
    command(commands.catch_up, *feeds, _streaming, _group, _result)
    command(commands.events, _changes, _output, _streaming, _start)

    command(commands.get, _warehouse, "table", "row_key", _result)
    command(commands.create_table, _warehouse, "table").add_argument(
        "families", nargs="+"
    )
    command(commands.drop_table, _warehouse, "table")
    command(commands.delete_rows, _warehouse).add_argument(
        "keys", help="Parquet files with sink_table and row_key"
    )
    command(commands.prune, _warehouse, _rules, _result)
    command(commands.maintain, _warehouse, _changes, _rules, _result)
    command(commands.compact, _warehouse)
    command(commands.obsolete, _warehouse)

    command(commands.count, "input", "column", _result).add_argument(
        "--salts", type=int, default=DEFAULT_SALTS
    )
    run = command(commands.run, _result)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {_summary(plan)}" for name, plan in all_plans().items()
    )
    run.add_argument("plan", choices=all_plans(), metavar="plan")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a lasting folder for the plan's tables and checkpoints"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dimloom").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
