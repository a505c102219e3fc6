"""Reports on the history of metric snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from squallmark.operators.digest import alerts, changes, portfolio, restatements, trends
from squallmark.operators.digest.adapters import Feeds
from squallmark.plans.defaults import DISPUTED_MOMENT
from squallmark.sources.inputs import Folder, Inputs


def _read_snapshots(spark: SparkSession, folder: Folder) -> DataFrame:
    return Inputs(spark, folder)["metric_snapshots"]


def wow_deltas(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute each metric's week-over-week delta using the latest version of each period."""
    return changes.compute_period_deltas(_read_snapshots(spark, folder))


def anomaly_flags(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flag week-over-week deltas that reach their threshold and report the threshold's source."""
    overrides = Inputs(spark, folder)["anomaly_thresholds"]
    flags = changes.flag_anomalies(wow_deltas(spark, folder), overrides)
    return flags.drop("run_id", "is_stale", "abs_change")


def alert_fatigue(spark: SparkSession, folder: Folder) -> DataFrame:
    """Identify metrics that alert too often and simulate alerts at other fixed thresholds."""
    return alerts.alert_fatigue(anomaly_flags(spark, folder))


def point_in_time(
    spark: SparkSession, folder: Folder, moment: datetime = DISPUTED_MOMENT
) -> DataFrame:
    """Compare the values displayed as of a given timestamp with their current values."""
    return restatements.point_in_time(_read_snapshots(spark, folder), moment)


def run_diff(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the metrics restated, added or removed by each rerun of a period."""
    run_pairs = restatements.find_reruns(Inputs(spark, folder)["digest_runs"])
    return restatements.run_diff(run_pairs, _read_snapshots(spark, folder))


def feed_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find stored metrics that differ from the same periods recomputed from current raw feeds."""
    inputs = Inputs(spark, folder)
    recomputed = Feeds.read(inputs).metric_rows(inputs["digest_runs"])
    return restatements.reconcile(inputs["metric_snapshots"], recomputed)


def rolling_baseline(spark: SparkSession, folder: Folder, days: int = 28) -> DataFrame:
    """Compare each metric with its own rolling mean and dispersion."""
    return trends.compute_rolling_baseline(_read_snapshots(spark, folder), days)


def metric_trends(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute weekly values and their slope for metrics with at least four weeks of valid data."""
    return trends.compute_weekly_trends(_read_snapshots(spark, folder))


def peer_benchmarks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Benchmark each client's cost and rate metrics against other clients in its category."""
    workspaces = Inputs(spark, folder)["workspaces"]
    return portfolio.peer_benchmarks(workspaces, _read_snapshots(spark, folder))
