"""Digest run logs, consistency checks and gap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.operators.digest.changes import evaluate_snapshots
from squallmark.operators.digest.fields import DIGEST_KEY, FETCH_KEY, RUN_ORDER
from squallmark.operators.digest.freshness import FAILED, PARTIAL, has_failed

INCOMPLETE = "incomplete"
PANEL_RUN_COUNT = 3


def get_recent_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most recently started runs, newest first."""
    return runs.orderBy(*map(F.desc, RUN_ORDER)).limit(count)


def _collect_sorted_set(value: Column) -> Column:
    return F.sort_array(F.collect_set(value))


def _coalesce_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)


def _channel_list_aggs() -> list[Column]:
    """Return aggregates listing the channels with no failed fetches and those with any."""
    failed_channels = _collect_sorted_set(F.when(has_failed(), F.col("channel")))
    ok_channels = F.array_except(_collect_sorted_set(F.col("channel")), failed_channels)
    return [ok_channels.alias("channels_ok"), failed_channels.alias("channels_failed")]


def _row_count_aggs() -> list[Column]:
    """Return aggregates counting the rows and anomalies in evaluated snapshots."""
    return [
        F.count("*").alias("rows_written"),
        F.count_if("is_anomaly").alias("anomalies_flagged"),
    ]


def run_log(
    runs: DataFrame, fetches: DataFrame, evaluated_snapshots: DataFrame
) -> DataFrame:
    """Build one log entry per run from its final fetches and evaluated snapshots."""
    fetch_stats = fetches.groupBy("run_id").agg(
        *_channel_list_aggs(),
        F.count_if(~has_failed()).alias("fetches_ok"),
        F.count_if(has_failed()).alias("fetches_failed"),
        F.bool_or(F.col("state").isin(PARTIAL, FAILED)).alias("has_holes"),
        _collect_sorted_set(F.col("error")).alias("errors"),
    )
    status = (
        F.when(F.isnull("completed_at"), INCOMPLETE)
        .when(F.col("fetches_ok") == 0, "failed")
        .when(F.col("has_holes"), "partial")
        .otherwise("success")
    )
    count_cols = ["fetches_ok", "fetches_failed", "rows_written", "anomalies_flagged"]
    return (
        runs.join(fetch_stats, "run_id", "left")
        .join(
            evaluated_snapshots.groupBy("run_id").agg(*_row_count_aggs()),
            "run_id",
            "left",
        )
        .fillna(0, count_cols)
        .select(
            "run_id",
            "started_at",
            "completed_at",
            _coalesce_to_empty_array("channels_ok"),
            _coalesce_to_empty_array("channels_failed"),
            *count_cols,
            status.alias("status"),
            _coalesce_to_empty_array("errors"),
        )
    )


def build_incomplete_log_entries(
    runs: DataFrame, errors: Sequence[str] = ()
) -> DataFrame:
    """Build log entries for runs that have started but not finished."""
    empty_array = F.array().cast("array<string>")
    zero = F.lit(0).cast("bigint")
    return runs.select("run_id", "started_at").withColumns(
        {
            "completed_at": F.lit(None).cast("timestamp"),
            **dict.fromkeys(("channels_ok", "channels_failed"), empty_array),
            **dict.fromkeys(("fetches_ok", "fetches_failed"), zero),
            **dict.fromkeys(("rows_written", "anomalies_flagged"), zero),
            "status": F.lit(INCOMPLETE),
            "errors": F.lit(list(errors)).cast("array<string>"),
        }
    )


def recent_runs_panel(
    workspaces: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    snapshots: DataFrame,
    overrides: DataFrame,
    count: int = PANEL_RUN_COUNT,
) -> DataFrame:
    """Summarise the last ``count`` runs for each current client, including runs that skipped it."""
    recent_runs = (
        get_recent_runs(runs, count)
        .select("run_id", F.isnotnull("completed_at"))
        .collect()
    )
    run_structs = [
        F.struct(F.lit(run_id), F.lit(recency), F.lit(is_complete))
        for recency, (run_id, is_complete) in enumerate(recent_runs, start=1)
    ]
    array_type = "array<struct<run_id: string, recency: int, is_complete: boolean>>"
    is_recent = F.col("run_id").isin([run_id for run_id, _ in recent_runs])
    channel_lists = (
        fetches.filter(is_recent).groupBy(*DIGEST_KEY).agg(*_channel_list_aggs())
    )
    evaluated_snapshots = evaluate_snapshots(
        snapshots, overrides, only=snapshots.filter(is_recent)
    )
    row_counts = evaluated_snapshots.groupBy(*DIGEST_KEY).agg(*_row_count_aggs())

    attempted = F.concat(
        _coalesce_to_empty_array("channels_ok"),
        _coalesce_to_empty_array("channels_failed"),
    )
    missing = F.array_except(
        F.array_compact(_coalesce_to_empty_array("channels")), attempted
    )
    return (
        workspaces.select(
            "client_id", "channels", F.inline(F.array(*run_structs).cast(array_type))
        )
        .join(channel_lists, list(DIGEST_KEY), "left")
        .join(row_counts, list(DIGEST_KEY), "left")
        .fillna(0, ["rows_written", "anomalies_flagged"])
        .select(
            "client_id",
            "run_id",
            "recency",
            "is_complete",
            _coalesce_to_empty_array("channels_ok"),
            _coalesce_to_empty_array("channels_failed"),
            F.sort_array(missing).alias("channels_missing"),
            "rows_written",
            "anomalies_flagged",
        )
    )


def find_fetch_snapshot_mismatches(
    runs: DataFrame, fetches: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find fetches that are inconsistent between the connector log and the snapshot store."""
    # Each fetch has few metrics, and collect_set needs one shuffle where count_distinct needs two.
    metric_count = F.size(F.collect_set("metric")).cast("bigint")
    snapshot_counts = snapshots.groupBy(*FETCH_KEY).agg(
        metric_count.alias("snapshot_rows")
    )
    is_stored = F.col("snapshot_rows") > 0
    mismatch_type = (
        F.when(F.isnull("state"), "not_logged")
        .when(has_failed() & is_stored, "stored_after_failure")
        .when(~has_failed() & ~is_stored, "not_stored")
    )
    run_state = F.when(F.isnull("completed_at"), INCOMPLETE).otherwise("complete")
    return (
        fetches.join(snapshot_counts, list(FETCH_KEY), "full")
        .fillna({"snapshot_rows": 0})
        .withColumn("problem", mismatch_type)
        .filter(F.isnotnull("problem"))
        .join(runs.select("run_id", run_state.alias("run_state")), "run_id", "left")
        .fillna({"run_state": "unlisted"})
        .select(*FETCH_KEY, "problem", "state", "snapshot_rows", "run_state")
    )


def find_missed_periods(runs: DataFrame) -> DataFrame:
    """Return each ``period_end`` in the date range of ``runs`` that has no completed run."""
    date_range = runs.agg(
        F.sequence(F.min("period_end"), F.max("period_end")).alias("days")
    )
    completed_runs = runs.filter(F.isnotnull("completed_at"))
    date_spine = date_range.select(F.explode("days").alias("period_end"))
    return date_spine.join(completed_runs, "period_end", "left_anti")


def missed_digests(
    workspaces: DataFrame, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find the days on which a current client's expected digest is missing, with the reason."""
    served_day = F.when(F.isnotnull("completed_at"), F.col("period_end")).alias(
        "served_day"
    )
    clients = (
        snapshots.groupBy(*DIGEST_KEY)
        .agg(F.min("period_end").alias("first_due"))
        .join(runs.select("run_id", served_day), "run_id", "left")
        .groupBy("client_id")
        .agg(
            F.min("first_due").alias("first_due"),
            F.collect_set("served_day").alias("served"),
        )
        .join(workspaces, "client_id", "left_semi")
        .withColumn("last_due", runs.agg(F.max("period_end")).scalar())
    )
    due_dates = F.when(
        F.col("first_due") <= F.col("last_due"), F.sequence("first_due", "last_due")
    )
    run_counts = runs.groupBy("period_end").agg(
        F.count("completed_at").alias("completed_runs")
    )
    reason = (
        F.when(F.col("completed_runs") > 0, "no_data")
        .when(F.col("completed_runs") == 0, "run_incomplete")
        .otherwise("no_run")
    )
    last_served = F.array_max(F.filter("served", lambda day: day < F.col("period_end")))
    return (
        clients.withColumn("period_end", F.explode(F.array_except(due_dates, "served")))
        .join(run_counts, "period_end", "left")
        .select(
            "client_id",
            "period_end",
            reason.alias("reason"),
            last_served.alias("last_served"),
        )
    )
