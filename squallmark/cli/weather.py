"""CLI commands for loading and reporting on the weather fact table."""

import logging
import uuid
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallmark.cli.options import (
    ParserFactory,
    add_command,
    add_key_value_option,
    fetch_options,
    input_options,
    open_warehouse,
    save_or_show,
    result_options,
    warehouse_options,
)
from squallmark.errors import SquallmarkError
from squallmark.functions.dates import business_today, days_before
from squallmark.jobs.compaction import compact_facts
from squallmark.jobs.fetch import fetch_weather
from squallmark.jobs.weather import (
    WeatherLoader,
    open_fact_table,
    merge_current_weather,
)
from squallmark.operators.weather import history, reports
from squallmark.operators.weather.fields import FIELD_ALIASES
from squallmark.operators.weather.requests import (
    build_backfill_requests,
    build_requests,
)
from squallmark.operators.weather.verdicts import LoadSettings
from squallmark.sources import tables
from squallmark.sources.http import HttpSource, RetryPolicy
from squallmark.sources.inputs import Inputs, get_default_locations

log = logging.getLogger(__name__)

_MAX_FAILED_RUNS_LOGGED = 50

# Each report takes the fact DataFrame and an as-of date.
_REPORTS = {
    "weekly_risk_summary": reports.weekly_risk_summary,
    "risk_ranking": reports.risk_ranking,
    "risk_trend": reports.risk_trend,
    "extreme_days": reports.extreme_days,
    "heat_stress": reports.heat_stress,
    "run_audit": lambda facts, _as_of: reports.run_audit(
        reports.filter_latest_runs(facts)
    ),
}


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch and load weather data for every location."""
    run_id = options.run or str(uuid.uuid4())
    log.info("Starting weather run %s", run_id)
    retry_policy = RetryPolicy(options.attempts, options.first_wait, options.timeout)
    loader = _create_loader(spark, options, retries=retry_policy)
    if options.only_missing:
        end_date = business_today()
        start_date = days_before(end_date, options.past_days)
        gaps = history.find_gaps(
            loader.locations, loader.facts.read(), start_date, end_date
        )
        requests = build_backfill_requests(gaps)
    else:
        requests = build_requests(loader.locations, options.past_days)
    source = HttpSource(retry_policy, options.tasks, options.rate)
    responses = fetch_weather(
        requests, options.endpoint, source, loader.warehouse, run_id
    )
    _load_in_mode(loader, responses, options.mode)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the responses from the landing log in the input directory."""
    responses = Inputs(spark, options.input)["weather_responses"]
    _load_in_mode(_create_loader(spark, options), responses, options.mode)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Load quarantined responses that pass validation once field aliases are applied."""
    loader = _create_loader(
        spark, options, spellings=dict(options.spelling) or FIELD_ALIASES
    )
    loader.replay().groupBy("old_rule", "new_rule").count().show(truncate=False)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest fact records into the current weather table."""
    warehouse = open_warehouse(spark, options)
    updates = open_fact_table(warehouse, options.table).read_days(options.since)
    merge_current_weather(warehouse.keyed_table(tables.CURRENT_WEATHER), updates)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the fact table and compact small files in each daily partition."""
    save_or_show(
        compact_facts(open_fact_table(open_warehouse(spark, options), options.table)),
        options,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on the fact table."""
    facts = open_fact_table(open_warehouse(spark, options), options.table).read()
    if options.newest_only:
        facts = history.get_latest_daily_records(facts)
    save_or_show(_REPORTS[options.name](facts, options.as_of), options)


def _create_loader(
    spark: SparkSession, options: Namespace, **settings: object
) -> WeatherLoader:
    return WeatherLoader(
        open_warehouse(spark, options),
        (
            Inputs(spark, options.input)["locations"]
            if options.input
            else get_default_locations(spark)
        ),
        LoadSettings(country=options.country, **settings),
        options.table,
    )


def _load_in_mode(loader: WeatherLoader, responses: DataFrame, mode: str) -> None:
    if mode == "payloads":
        loader.load_payloads(responses)
    elif mode == "new-days":
        loader.load_new_days(responses)
    else:
        failures = loader.load_runs(responses).failed_runs()
        if sample_failures := failures.take(_MAX_FAILED_RUNS_LOGGED):
            for run_id, status, error in sample_failures:
                log.error("Run %s ended as %s: %s", run_id, status, error)
            table = f"{loader.warehouse.namespace}.{tables.LOAD_PROBLEMS.name}"
            raise SquallmarkError(
                f"{failures.count()} runs loaded nothing; {table} lists them all."
            )


def _add_table_options(parser: ArgumentParser) -> None:
    warehouse_options(parser)
    parser.add_argument(
        "--table", default=tables.DAILY_WEATHER.name, help="the fact table"
    )


def _add_loader_options(parser: ArgumentParser) -> None:
    _add_table_options(parser)
    parser.add_argument(
        "--country", default=LoadSettings.country, help="stamped on every row"
    )


def _add_mode_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        choices=("runs", "payloads", "new-days"),
        default="runs",
        help="load whole runs or nothing, every good payload, or only days not stored yet",
    )


def add_commands(add_parser: ParserFactory) -> None:
    """Register the weather commands."""
    parser = add_command(
        add_parser,
        "fetch-weather",
        _fetch,
        _add_loader_options,
        _add_mode_option,
        fetch_options,
    )
    add_arg = parser.add_argument
    add_arg("--endpoint", required=True, help="URL of the forecast service")
    add_arg(
        "--input", help="folder with a table of locations (default: five Indian metros)"
    )
    add_arg("--past-days", type=int, default=7, help="days to look back")
    add_arg(
        "--only-missing",
        action="store_true",
        help="ask only for past days that are not stored",
    )
    add_arg(
        "--attempts",
        type=int,
        default=RetryPolicy.max_attempts,
        help="tries per location",
    )
    add_arg(
        "--first-wait",
        type=int,
        default=RetryPolicy.first_wait_seconds,
        help="in seconds",
    )
    add_arg(
        "--timeout", type=float, default=RetryPolicy.timeout_seconds, help="in seconds"
    )

    add_command(
        add_parser,
        "load-weather",
        _load,
        input_options,
        _add_loader_options,
        _add_mode_option,
    )

    parser = add_command(
        add_parser, "replay", _replay, input_options, _add_loader_options
    )
    add_key_value_option(
        parser,
        "--spelling",
        help="a required field and the member that may stand in for it",
    )

    add_arg = add_command(
        add_parser, "merge-weather", _merge, _add_table_options
    ).add_argument
    add_arg(
        "--since", type=date.fromisoformat, required=True, help="the first day to merge"
    )

    add_command(
        add_parser, "compact-weather", _compact, _add_table_options, result_options
    )

    add_arg = add_command(
        add_parser, "report", _report, _add_table_options, result_options
    ).add_argument
    add_arg("name", choices=_REPORTS)
    add_arg(
        "--as-of", type=date.fromisoformat, help="the day to report on (default: today)"
    )
    add_arg(
        "--newest-only",
        action="store_true",
        help="count each day once, not once per run",
    )
