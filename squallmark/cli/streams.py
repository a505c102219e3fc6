"""CLI command for running streaming queries."""

from argparse import Namespace

from pyspark.sql import SparkSession

from squallmark.cli.options import (
    ParserFactory,
    add_command,
    input_options,
    open_warehouse,
    warehouse_options,
)
from squallmark.sources.inputs import Inputs
from squallmark.streaming.catalogue import STREAMED_TABLES, start_stream

_TABLES = {spec.name: spec for spec in STREAMED_TABLES}


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table as files arrive in the input directory."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    start_stream(
        _TABLES[options.table], inputs, warehouse, options.every
    ).awaitTermination()


def add_commands(add_parser: ParserFactory) -> None:
    """Register the stream command."""
    add_arg = add_command(
        add_parser, "stream", _stream, input_options, warehouse_options
    ).add_argument
    add_arg("table", choices=_TABLES)
    add_arg(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: run once)",
    )
