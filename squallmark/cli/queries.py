"""CLI command for running predefined queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from squallmark.cli.options import (
    ParserFactory,
    add_command,
    add_key_value_option,
    input_options,
    open_warehouse,
    save_or_show,
    result_options,
    warehouse_options,
)
from squallmark.errors import SquallmarkError
from squallmark.functions.dates import today
from squallmark.jobs.history import History
from squallmark.plans.catalogue import PLANS
from squallmark.sources.inputs import Inputs

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on the input directory or on a warehouse's history tables."""
    plan = PLANS[options.name]
    inputs = Inputs(spark, options.input)
    if options.warehouse:
        inputs = History(open_warehouse(spark, options)).over(inputs)
    save_or_show(
        plan(spark, inputs.folder, **_parse_query_args(plan, dict(options.set))),
        options,
    )


def _parse_query_args(
    plan: Callable[..., DataFrame], raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse string arguments using the type annotations of the plan's optional parameters."""
    params = inspect.signature(plan).parameters.values()
    param_types = {p.name: p.annotation for p in params if p.default is not p.empty}
    if unknown_args := sorted(raw_args.keys() - param_types.keys()):
        raise SquallmarkError(
            f"{plan.__name__} takes {list(param_types)}, not {unknown_args}."
        )
    parsed_args = {"as_of": today()} if "as_of" in param_types else {}
    for name, raw_value in raw_args.items():
        try:
            parsed_args[name] = _PARSERS.get(param_types[name], str)(raw_value)
        except ValueError as error:
            raise SquallmarkError(f"Cannot read {name}: {error}") from error
    return parsed_args


def add_commands(add_parser: ParserFactory) -> None:
    """Register the query command."""
    parser = add_command(add_parser, "query", _query, input_options, result_options)
    parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="one of: %(choices)s"
    )
    warehouse_options(parser, required=False)
    add_key_value_option(
        parser, "--set", help="a parameter of the query; as_of defaults to today"
    )
