"""End-to-end morning pipeline: load the weather, run the digest and build the client report."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.jobs.digest import DigestInputs, run_digest
from squallmark.jobs.history import History
from squallmark.jobs.weather import WeatherLoader
from squallmark.operators.campaigns.weather_impact import spend_at_risk
from squallmark.operators.digest import cards, changes, feeds, freshness, runs
from squallmark.operators.weather.history import latest_observations
from squallmark.session import materialize
from squallmark.sources.inputs import Inputs
from squallmark.sources.warehouse import Warehouse


def run_morning(inputs: Inputs, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run the morning jobs on a new or existing warehouse, and return its ``morning_report``.

    A failed weather run is logged and does not block other steps. Every step is idempotent, so a
    restart completes the pipeline and a second call returns the same report.
    """
    history = History(warehouse)
    history.adopt(inputs)
    WeatherLoader(warehouse, inputs["locations"]).load_runs(inputs["weather_responses"])
    digest_inputs = DigestInputs.read(history.over(inputs))
    # Pass an empty history: all snapshots are now in the warehouse, which the run reads directly.
    run_digest(
        replace(digest_inputs, history=digest_inputs.history.limit(0)), warehouse
    )
    return morning_report(history.over(inputs), as_of)


def morning_report(inputs: Inputs, as_of: date) -> DataFrame:
    """Return one row per current client: latest run results, missed days and forecast exposure."""
    workspaces = inputs["workspaces"]
    calendar = inputs["digest_runs"]
    snapshots = inputs["metric_snapshots"]
    overrides = inputs.optional("anomaly_thresholds")
    latest_run = runs.get_recent_runs(calendar, 1).first()
    run_id = latest_run and latest_run.run_id
    is_latest_run = F.col("run_id") == run_id
    attempts = inputs["channel_fetches"].filter(is_latest_run)

    current = materialize(snapshots.filter(is_latest_run))
    metrics = current.unionByName(
        cards.get_fallback_snapshots(calendar, attempts, current, snapshots, run_id)
    )
    summaries = cards.build_summaries(
        calendar, attempts, changes.compute_as_of_deltas_for_subset(metrics, snapshots)
    )
    fetches = freshness.get_final_fetches(attempts)
    panel = runs.recent_runs_panel(
        workspaces, calendar, fetches, snapshots, overrides, count=1
    )
    missed = runs.missed_digests(workspaces, calendar, snapshots)
    campaign_days = feeds.paid_campaign_days(
        inputs["paid_search_feed"], inputs["paid_social_feed"]
    )
    weather = latest_observations(inputs["weather_readings"])
    exposure = spend_at_risk(workspaces, campaign_days, weather, as_of)

    exposure_aggs = [F.sum(name).alias(name) for name in ("high_days", "exposed_spend")]
    report = workspaces.select(
        "client_id", F.lit(run_id).cast("string").alias("run_id")
    )
    for section in (
        summaries.select(
            "client_id", "total_spend", "blended_cpa", "spend_change", "is_stale"
        ),
        panel.select(
            "client_id", "channels_failed", "rows_written", "anomalies_flagged"
        ),
        missed.groupBy("client_id").agg(F.count("*").alias("missed_days")),
        exposure.groupBy("client_id").agg(*exposure_aggs),
    ):
        report = report.join(section, "client_id", "left")
    return report.fillna(0, ["missed_days", "high_days", "exposed_spend"])
