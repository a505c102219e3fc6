"""Plans for the digest job, its reports and its run history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squallmark.jobs.digest import (
    DigestInputs,
    backfill_snapshots,
    learned_ranges,
    run_digest,
)
from squallmark.jobs.morning import run_morning
from squallmark.jobs.stores import ClientStore, DigestStore, Outbox
from squallmark.operators.digest import cards, changes, freshness, portfolio, runs
from squallmark.operators.digest.adapters import Feeds
from squallmark.operators.digest.fields import DIGEST_KEY, SERIES_KEY, SNAPSHOT_KEY
from squallmark.operators.digest.narrative import with_narrative
from squallmark.plans.defaults import REPORT_DAY, REPORT_MOMENT
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.inputs import Folder, Inputs
from squallmark.sources.warehouse import Warehouse


def _evaluate_snapshots(inputs: Inputs, only: DataFrame | None = None) -> DataFrame:
    return changes.evaluate_snapshots(
        inputs["metric_snapshots"], inputs["anomaly_thresholds"], only
    )


def _fetches(inputs: Inputs) -> DataFrame:
    return freshness.get_final_fetches(inputs["channel_fetches"])


def _build_channel_views(
    inputs: Inputs, evaluated: DataFrame, run_filter: Column | None = None
) -> DataFrame:
    return cards.build_channel_views(
        inputs["digest_runs"], inputs["channel_fetches"], evaluated, run_filter
    )


def _build_completed_digests(inputs: Inputs) -> DataFrame:
    evaluated = materialize(
        _evaluate_snapshots(inputs).drop(
            "period_end", "abs_change", "threshold", "threshold_source"
        )
    )
    views = _build_channel_views(inputs, evaluated, F.isnotnull("completed_at"))
    return cards.build_client_digests(
        inputs["digest_runs"], views, evaluated.filter("is_anomaly")
    )


def digest_run(
    spark: SparkSession, folder: Folder, run_id: str | None = None
) -> DataFrame:
    """Run the digest job from raw feeds to stored digests and run log; return its metric rows."""
    return run_digest(
        DigestInputs.read(Inputs(spark, folder)), Warehouse.scratch(spark), run_id
    )


def digest_detector_swap(spark: SparkSession, folder: Folder) -> DataFrame:
    """Run the digest with learned ranges and compare its flags with stored events and digests."""
    inputs = DigestInputs.read(Inputs(spark, folder))
    warehouse = Warehouse.scratch(spark)
    evaluated = run_digest(inputs, warehouse, detector=learned_ranges)
    digests = DigestStore(warehouse).read(fields=["client_id", "anomalies"])
    stored_anomalies = {
        "in_events": warehouse.table(tables.ANOMALY_EVENTS).read(),
        "in_digest": digests.select("client_id", F.inline("anomalies")),
    }
    for flag_column, anomalies in stored_anomalies.items():
        flags = anomalies.select(*SERIES_KEY, F.lit(True).alias(flag_column))
        evaluated = evaluated.join(flags, list(SERIES_KEY), "left")
    result_columns = (
        "value",
        "prior_value",
        "lower_bound",
        "upper_bound",
        "is_anomaly",
    )
    return evaluated.fillna(False, list(stored_anomalies)).select(
        *SERIES_KEY, *result_columns, *stored_anomalies
    )


def morning_cycle(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Run the weather load and the digest job, then return each client's morning report."""
    return run_morning(Inputs(spark, folder), Warehouse.scratch(spark), as_of)


def digest_catch_up(
    spark: SparkSession, folder: Folder, now: datetime = REPORT_MOMENT
) -> DataFrame:
    """Backfill missed periods into a copy of the snapshot history and return the inserted rows."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.METRIC_SNAPSHOTS).append(inputs["metric_snapshots"])
    return backfill_snapshots(Feeds.read(inputs), inputs["digest_runs"], warehouse, now)


def last_good_snapshot(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each run's display values, falling back to last good channel data marked as stale."""
    inputs = Inputs(spark, folder)
    snapshots = changes.deduplicate_snapshots(inputs["metric_snapshots"])
    display_values = cards.get_display_values(
        inputs["digest_runs"], inputs["channel_fetches"], snapshots
    )
    return display_values.filter(F.isnotnull("metric")).select(
        *SNAPSHOT_KEY, "source_run_id", "value", "period_end", "fetched_at", "is_stale"
    )


def digest_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarize spend, conversions, blended CPA and their deltas per run and client."""
    inputs = Inputs(spark, folder)
    deltas = changes.compute_as_of_deltas(
        changes.deduplicate_snapshots(inputs["metric_snapshots"])
    )
    return cards.build_summaries(
        inputs["digest_runs"], inputs["channel_fetches"], deltas
    )


def channel_cards(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a card per run, client and channel: headline metrics, deltas, flags and freshness."""
    inputs = Inputs(spark, folder)
    return cards.channel_cards(
        _build_channel_views(inputs, _evaluate_snapshots(inputs))
    )


def client_digest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Store a digest document for each completed run and client, then read it back."""
    inputs = Inputs(spark, folder)
    store = DigestStore(Warehouse.scratch(spark))
    store.store(inputs["digest_runs"], _build_completed_digests(inputs))
    return store.read().drop("narrative")


def digest_narrative(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the three-sentence summary stored with each digest."""
    inputs = Inputs(spark, folder)
    store = DigestStore(Warehouse.scratch(spark))
    store.store(inputs["digest_runs"], with_narrative(_build_completed_digests(inputs)))
    return store.read(fields=[*DIGEST_KEY, "period_end", "narrative"])


def digest_messages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Enqueue every completed digest with its anomaly and channel alerts and return the outbox."""
    inputs = Inputs(spark, folder)
    outbox = Outbox(Warehouse.scratch(spark))
    outbox.queue(
        _build_completed_digests(inputs), _fetches(inputs), inputs["workspaces"]
    )
    return outbox.messages.read()


def anomaly_events(spark: SparkSession, folder: Folder) -> DataFrame:
    """Store and return each run's anomaly events, based on the data available as of that run."""
    events = Warehouse.scratch(spark).table(tables.ANOMALY_EVENTS)
    events.append_new(
        changes.get_anomaly_events(_evaluate_snapshots(Inputs(spark, folder)))
    )
    return events.read()


def run_log(spark: SparkSession, folder: Folder) -> DataFrame:
    """Upsert a log entry for every digest run and return the run log."""
    inputs = Inputs(spark, folder)
    log_table = Warehouse.scratch(spark).keyed_table(tables.RUN_LOG)
    log_table.upsert(
        runs.run_log(
            inputs["digest_runs"], _fetches(inputs), _evaluate_snapshots(inputs)
        )
    )
    return log_table.read()


def recent_runs_panel(spark: SparkSession, folder: Folder, count: int = 3) -> DataFrame:
    """Build a panel of the most recent runs for each active client."""
    inputs = Inputs(spark, folder)
    return runs.recent_runs_panel(
        inputs["workspaces"],
        inputs["digest_runs"],
        _fetches(inputs),
        inputs["metric_snapshots"],
        inputs["anomaly_thresholds"],
        count,
    )


def run_alignment_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find mismatches between the fetch log and the snapshot store, which a crash can cause."""
    inputs = Inputs(spark, folder)
    return runs.find_fetch_snapshot_mismatches(
        inputs["digest_runs"], _fetches(inputs), inputs["metric_snapshots"]
    )


def missed_digests(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find the dates on which an active client received no digest, with the reason."""
    inputs = Inputs(spark, folder)
    return runs.missed_digests(
        inputs["workspaces"], inputs["digest_runs"], inputs["metric_snapshots"]
    )


def portfolio_health(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rank all active clients by their need for attention in the latest completed run."""
    inputs = Inputs(spark, folder)
    digest_runs = inputs["digest_runs"]
    snapshots = inputs["metric_snapshots"]
    latest_run = runs.get_recent_runs(
        digest_runs.filter(F.isnotnull("completed_at")), 1
    ).first()
    run_id = latest_run and latest_run.run_id
    run_snapshots = materialize(snapshots.filter(F.col("run_id") == run_id))
    fallback_snapshots = cards.get_fallback_snapshots(
        digest_runs, inputs["channel_fetches"], run_snapshots, snapshots, run_id
    )
    evaluated = materialize(
        _evaluate_snapshots(inputs, run_snapshots.unionByName(fallback_snapshots))
    )
    views = cards.build_channel_views_for_run(
        inputs["channel_fetches"], evaluated, run_id
    )
    events = changes.get_anomaly_events(evaluated).filter(F.col("run_id") == run_id)
    return portfolio.portfolio_health(inputs["workspaces"], views, events)


def client_scoped_store(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish the snapshot history for per-client reads and return each workspace's inventory."""
    inputs = Inputs(spark, folder)
    store = ClientStore(Warehouse.scratch(spark))
    store.publish(inputs["workspaces"], inputs["metric_snapshots"])
    return store.inventory(inputs["workspaces"])
