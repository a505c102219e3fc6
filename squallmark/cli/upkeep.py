"""CLI commands for maintaining keyed tables, which hold one current row per key."""

import logging
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from squallmark.cli.options import (
    ParserFactory,
    add_command,
    open_warehouse,
    save_or_show,
    result_options,
    warehouse_options,
)
from squallmark.sources import tables
from squallmark.sources.warehouse import KeyedTable

log = logging.getLogger(__name__)

_TABLES = {spec.name: spec for spec in tables.KEYED_TABLES}


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show or save the current rows of a table, such as the run log."""
    save_or_show(_open_table(spark, options).read(), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table by rewriting its current rows so that older files can be expired."""
    table = _open_table(spark, options)
    table.compact()
    log.info(
        "Revisions of %s below %d may now be expired", options.table, table.revision()
    )


def _open_table(spark: SparkSession, options: Namespace) -> KeyedTable:
    return open_warehouse(spark, options).keyed_table(_TABLES[options.table])


def _add_table_options(parser: ArgumentParser) -> None:
    warehouse_options(parser)
    parser.add_argument("table", choices=_TABLES)


def add_commands(add_parser: ParserFactory) -> None:
    """Register the table maintenance commands."""
    add_command(add_parser, "show-table", _show, _add_table_options, result_options)
    add_command(add_parser, "compact", _compact, _add_table_options)
