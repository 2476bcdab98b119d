"""Command-line interface. See ``python -m worklens COMMAND --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import worklens
from worklens.cli.commands import COMMANDS, auto_shuffle_partitions
from worklens.cli.flags import add_flags
from worklens.reporting import log

# Batch jobs do not need the Spark UI, and capturing each column's call site slows query planning.
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using its docstring as help."""
    parser = argparse.ArgumentParser(prog="worklens", description=worklens.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        add_flags(subparser, command.required, command.optional)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("worklens")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        with auto_shuffle_partitions(spark, args):
            args.pop("run")(spark, args).show(truncate=40)
    except (ValueError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0
