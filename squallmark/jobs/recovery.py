"""Recover from skipped or interrupted digest runs using the state stored in the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.numbers import AMOUNT_TYPE
from squallmark.jobs.digest import BACKFILL_PREFIX, backfill_snapshots
from squallmark.jobs.history import History
from squallmark.jobs.stores import Outbox
from squallmark.operators.digest import changes, runs
from squallmark.operators.digest.adapters import Feeds
from squallmark.operators.digest.fields import DIGEST_KEY
from squallmark.operators.digest.messages import MISSED, missed_day_id
from squallmark.operators.pruning import collect_distinct_values
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.warehouse import Warehouse

_CLIENT_DAY_KEY = ["client_id", "period_end"]


def recover(
    warehouse: Warehouse,
    feeds: Feeds,
    workspaces: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Log unfinished runs as incomplete, queue missed-day alerts and backfill missing snapshots.

    Returns one row per client and missed day: the reason, whether it is in the recent runs panel,
    the counts of existing and backfilled metrics, the period's spend and the number of alerts.
    A backfilled day still counts as missed, so a rerun adds nothing and returns the same report.
    """
    calendar = materialize(History(warehouse).calendar())
    run_log = warehouse.keyed_table(tables.RUN_LOG)
    unlogged = calendar.filter(F.isnull("completed_at")).join(
        run_log.read(), "run_id", "left_anti"
    )
    run_log.upsert(runs.build_incomplete_log_entries(unlogged))

    snapshots = warehouse.table(tables.METRIC_SNAPSHOTS)
    outbox = Outbox(warehouse)
    on_time_snapshots = snapshots.read().filter(
        ~F.col("run_id").startswith(BACKFILL_PREFIX)
    )
    missed = materialize(runs.missed_digests(workspaces, calendar, on_time_snapshots))
    outbox.queue_missed(missed, workspaces)
    backfill_snapshots(feeds, calendar, warehouse, now)

    period_snapshots = snapshots.read_partitions(
        collect_distinct_values(missed, "period_end")
    )
    messages = outbox.messages.read().filter(F.col("run_id").startswith(MISSED))
    return _build_recovery_report(
        missed, calendar, period_snapshots, messages.filter(F.col("kind") == MISSED)
    )


def _build_recovery_report(
    missed: DataFrame, calendar: DataFrame, snapshots: DataFrame, messages: DataFrame
) -> DataFrame:
    # The backfill only inserts missing rows, so a backfilled row is its metric's only version.
    is_backfilled = F.col("run_id").startswith(BACKFILL_PREFIX)
    metrics = (
        changes.get_latest_snapshots(snapshots)
        .groupBy(*_CLIENT_DAY_KEY)
        .agg(
            F.count_if(~is_backfilled).alias("kept_metrics"),
            F.count_if(is_backfilled).alias("recovered_metrics"),
            F.sum(F.when(F.col("metric") == "spend", F.col("value")))
            .cast(AMOUNT_TYPE)
            .alias("total_spend"),
        )
    )
    alerts = messages.groupBy(*DIGEST_KEY).agg(F.count("*").alias("alerts_queued"))
    incomplete_runs = runs.get_recent_runs(calendar, runs.PANEL_RUN_COUNT).filter(
        F.isnull("completed_at")
    )
    in_panel = F.col("period_end").isin(
        collect_distinct_values(incomplete_runs, "period_end")
    )
    return (
        missed.withColumns({"run_id": missed_day_id(), "in_panel": in_panel})
        .join(metrics, _CLIENT_DAY_KEY, "left")
        .join(alerts, list(DIGEST_KEY), "left")
        .fillna(0, ["kept_metrics", "recovered_metrics", "alerts_queued"])
        .select(
            *_CLIENT_DAY_KEY,
            "reason",
            "in_panel",
            *metrics.columns[2:],
            "alerts_queued"
        )
    )
