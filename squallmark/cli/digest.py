"""CLI commands for running the marketing digest and publishing its results."""

import logging
import uuid
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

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
from squallmark.jobs.digest import (
    DigestInputs,
    backfill_snapshots,
    fetch_and_digest,
    learned_ranges,
    run_digest,
)
from squallmark.jobs.fetch import PLATFORM_RETRIES, Platform
from squallmark.jobs.history import DIGEST_HISTORIES, History
from squallmark.jobs.morning import run_morning
from squallmark.jobs.recovery import recover
from squallmark.jobs.stores import ClientStore, DigestStore, Outbox
from squallmark.operators.digest.adapters import FEED_TABLES
from squallmark.operators.digest.freshness import get_final_fetches
from squallmark.sources import tables
from squallmark.sources.http import HttpSource
from squallmark.sources.inputs import Inputs

log = logging.getLogger(__name__)

_DETECTORS = {"threshold": None, "learned": learned_ranges}


def _run_digest(spark: SparkSession, options: Namespace) -> None:
    """Run the morning digest on the feeds in the input directory."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    run_digest(
        DigestInputs.read(inputs), warehouse, options.run, _DETECTORS[options.detector]
    )


def _run_morning(spark: SparkSession, options: Namespace) -> None:
    """Load weather data, run the digest and build each client's report from the stored results."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    save_or_show(
        run_morning(inputs, warehouse, options.as_of or business_today()), options
    )


def _import_histories(spark: SparkSession, options: Namespace) -> None:
    """Import history tables from the input directory into the warehouse for reporting."""
    History(open_warehouse(spark, options)).adopt(Inputs(spark, options.input))


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the last seven days of platform data and run the digest on it."""
    source = HttpSource(PLATFORM_RETRIES, options.tasks, options.rate)
    platforms = {
        channel: Platform(endpoint, source) for channel, endpoint in options.platform
    }
    if unknown_channels := sorted(platforms.keys() - FEED_TABLES.keys()):
        raise SquallmarkError(f"There is no adapter for {unknown_channels}.")
    run_id = options.run or str(uuid.uuid4())
    log.info("Starting digest run %s", run_id)
    period_end = options.period_end or days_before(business_today(), 1)
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    fetch_and_digest(inputs, platforms, warehouse, run_id, period_end)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill periods with no completed run from the input feeds and fetched pages."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    history = History(warehouse)
    history.adopt(inputs, DIGEST_HISTORIES)
    backfill_snapshots(history.feeds_to_catch_up(inputs), history.calendar(), warehouse)


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing periods, log incomplete runs and notify each client of missed days."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    history = History(warehouse)
    history.adopt(inputs, DIGEST_HISTORIES)
    save_or_show(
        recover(warehouse, history.feeds_to_catch_up(inputs), inputs["workspaces"]),
        options,
    )


def _summarize(spark: SparkSession, options: Namespace) -> None:
    """Add a three-sentence summary to each stored digest that lacks one."""
    DigestStore(open_warehouse(spark, options)).add_narratives(options.run)


def _enqueue(spark: SparkSession, options: Namespace) -> None:
    """Enqueue a run's digests and alerts in the outbox as chat messages."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    stored_attempts = warehouse.table(tables.CHANNEL_FETCHES).read()
    attempts = inputs.optional("channel_fetches").unionByName(stored_attempts)
    fetches = get_final_fetches(attempts.filter(F.col("run_id") == options.run))
    Outbox(warehouse).queue(
        DigestStore(warehouse).read(options.run), fetches, inputs["workspaces"]
    )


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print one client's stored digest as JSON."""
    document = DigestStore(open_warehouse(spark, options)).document(
        options.run, options.client
    )
    if document is None:
        raise SquallmarkError(
            f"Run {options.run} has no digest for client {options.client}."
        )
    print(document)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the snapshot history so that each client's data can be read independently."""
    inputs = Inputs(spark, options.input)
    warehouse = open_warehouse(spark, options)
    stored_snapshots = warehouse.table(tables.METRIC_SNAPSHOTS).read()
    snapshots = inputs.optional("metric_snapshots").unionByName(stored_snapshots)
    ClientStore(warehouse).publish(inputs["workspaces"], snapshots)


def add_commands(add_parser: ParserFactory) -> None:
    """Register the digest commands."""
    io_options = input_options, warehouse_options

    parser = add_command(add_parser, "digest", _run_digest, *io_options)
    parser.add_argument(
        "--run", help="id of the run (default: the one that started last)"
    )
    parser.add_argument(
        "--detector", choices=_DETECTORS, default="threshold", help="what flags"
    )

    parser = add_command(
        add_parser, "morning", _run_morning, *io_options, result_options
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day reported (default: today)"
    )

    add_command(add_parser, "adopt", _import_histories, *io_options)

    parser = add_command(add_parser, "fetch-digest", _fetch, *io_options, fetch_options)
    add_key_value_option(
        parser, "--platform", required=True, help="a channel and the URL of its feed"
    )
    parser.add_argument(
        "--period-end",
        type=date.fromisoformat,
        help="last day reported (default: yesterday)",
    )

    add_command(add_parser, "catch-up", _backfill, *io_options)
    add_command(add_parser, "recover", _recover, *io_options, result_options)

    parser = add_command(add_parser, "narrate", _summarize, warehouse_options)
    parser.add_argument("--run", help="id of the run (default: all runs)")

    parser = add_command(add_parser, "queue-messages", _enqueue, *io_options)
    parser.add_argument("--run", required=True, help="id of the run")

    parser = add_command(add_parser, "show-digest", _show, warehouse_options)
    parser.add_argument("--run", required=True, help="id of the run")
    parser.add_argument("--client", required=True, type=int, help="id of the client")

    add_command(add_parser, "publish", _publish, *io_options)
