"""Shared CLI options and the helpers that use them."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from squallmark.sources.http import HttpSource
from squallmark.sources.warehouse import Warehouse

ParserFactory = Callable[..., ArgumentParser]
Command = Callable[[SparkSession, Namespace], None]


def add_command(
    add_parser: ParserFactory,
    name: str,
    handler: Command,
    *groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand and its option groups, using the handler's docstring as help text."""
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(command=handler)
    add_key_value_option(parser, "--conf", help="a Spark setting")
    for add_group in groups:
        add_group(parser)
    return parser


def add_key_value_option(parser: ArgumentParser, flag: str, **kwargs: object) -> None:
    """Add a repeatable NAME=VALUE option."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        **kwargs,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def input_options(parser: ArgumentParser) -> None:
    """Add the options for commands that read input tables."""
    parser.add_argument("--input", required=True, help="folder with the input tables")


def warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add the options used by ``open_warehouse``."""
    parser.add_argument(
        "--warehouse", required=required, help="folder of the jobs' tables"
    )
    parser.add_argument(
        "--namespace", default="squallmark", help="their name in the catalog"
    )


def open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Return the warehouse specified by the CLI options."""
    return Warehouse(spark, options.warehouse, options.namespace)


def fetch_options(parser: ArgumentParser) -> None:
    """Add the options for commands that send HTTP requests."""
    parser.add_argument(
        "--run", help="id of a stopped run to finish (default: start a new one)"
    )
    parser.add_argument(
        "--tasks", type=int, default=HttpSource.tasks, help="parallel connections"
    )
    parser.add_argument(
        "--rate", type=float, default=float("inf"), help="requests per second"
    )


def result_options(parser: ArgumentParser) -> None:
    """Add the options used by ``save_or_show``."""
    parser.add_argument("--save", help="a new folder for the whole result")
    parser.add_argument(
        "--format", default="parquet", help="any format that Spark writes"
    )


def save_or_show(df: DataFrame, options: Namespace) -> None:
    """Write the DataFrame if ``--save`` is set; otherwise show its first rows."""
    if options.save:
        df.write.format(options.format).option("header", True).save(options.save)
    else:
        df.show(truncate=False)
