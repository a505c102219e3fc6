"""Run the daily digest and backfill snapshots for missed periods."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.errors import UnknownRunError
from squallmark.jobs.fetch import ChannelFetch, Platform
from squallmark.jobs.history import History
from squallmark.jobs.stores import DigestStore
from squallmark.operators.digest import cards, changes, freshness, runs
from squallmark.operators.digest.adapters import Feeds
from squallmark.operators.digest.fields import (
    CHANNEL_KEY,
    FETCH_KEY,
    PERIOD_DAYS,
    POINT_KEY,
    SERIES_KEY,
    SNAPSHOT_COLUMNS,
)
from squallmark.operators.models.expected_ranges import flag_outside_ranges
from squallmark.operators.pruning import collect_distinct_values
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.inputs import Inputs
from squallmark.sources.warehouse import WriteResult, Warehouse

log = logging.getLogger(__name__)

BACKFILL_PREFIX = "catch-up-"

# Takes a run and its metric rows after threshold evaluation. Returns the same rows with
# ``is_anomaly`` overridden, plus any extra columns.
Detector = Callable[["DigestRun", DataFrame], DataFrame]


@dataclass(frozen=True)
class DigestInputs:
    """Input tables for a digest run. ``history`` holds snapshots that predate the warehouse's."""

    feeds: Feeds
    calendar: DataFrame
    attempts: DataFrame
    history: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "DigestInputs":
        """Read the digest's tables from an input folder."""
        return cls(
            feeds=Feeds.read(inputs),
            calendar=inputs["digest_runs"],
            attempts=inputs["channel_fetches"],
            history=inputs.optional("metric_snapshots"),
            overrides=inputs.optional("anomaly_thresholds"),
        )


def learned_ranges(run: "DigestRun", judged: DataFrame) -> DataFrame:
    """Detector that flags values outside the range learned from the feeds' earlier periods."""
    prior_runs = run.inputs.calendar.filter(F.col("period_end") < run.period_end)
    return flag_outside_ranges(judged, run.inputs.feeds.metric_rows(prior_runs))


def run_digest(
    inputs: DigestInputs,
    warehouse: Warehouse,
    run_id: str | None = None,
    detector: Detector | None = None,
) -> DataFrame:
    """Execute the given run, by default the most recently started; see ``DigestRun.execute``."""
    candidates = (
        inputs.calendar
        if run_id is None
        else inputs.calendar.filter(F.col("run_id") == run_id)
    )
    if run := runs.get_recent_runs(candidates, 1).first():
        return DigestRun(
            inputs, warehouse, run.run_id, run.period_end, detector
        ).execute()
    if run_id is not None:
        raise UnknownRunError(f"The run calendar has no run {run_id}.")
    log.warning("The run calendar is empty, so there is nothing to digest")
    return DigestRun(
        inputs, warehouse, "", date.today(), detector
    ).compare_with_prior_week()


class DigestRun:
    """A single digest run for all clients.

    Each step is idempotent and reads the previous step's persisted output, so a restart with the
    same run id completes the same digest even if the feeds have changed since.
    Metrics are flagged by the threshold rule, unless a ``detector`` is given to override it.
    """

    def __init__(
        self,
        inputs: DigestInputs,
        warehouse: Warehouse,
        run_id: str,
        period_end: date,
        detector: Detector | None = None,
    ) -> None:
        self.inputs = inputs
        self.warehouse = warehouse
        self.run_id = run_id
        self.period_end = period_end
        self.detector = detector
        self.snapshots = warehouse.table(tables.METRIC_SNAPSHOTS)
        self.run_log = warehouse.keyed_table(tables.RUN_LOG)
        self._is_this_run = F.col("run_id") == self.run_id
        self._run = inputs.calendar.filter(self._is_this_run)

    def execute(self) -> DataFrame:
        """Run the remaining steps and return the metric rows with deltas and anomaly flags.

        The run is logged as incomplete, along with any error that stopped it, until the last step
        writes its final log entry.
        """
        status = self._logged_status()
        if status not in (None, runs.INCOMPLETE):
            log.info("Run %s has already ended as %s", self.run_id, status)
            return self.compare_with_prior_week()
        if status is None:
            self.run_log.upsert(runs.build_incomplete_log_entries(self._run))
        try:
            self.store_snapshots()
            evaluated = materialize(self.compare_with_prior_week())
            self.store_events(evaluated)
            self.store_digests(evaluated)
        except Exception as error:
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            self.run_log.upsert(runs.build_incomplete_log_entries(self._run, [reason]))
            raise
        self.close_log(evaluated)
        return evaluated

    def store_snapshots(self) -> WriteResult:
        """Write metric snapshots per channel. Failed channels are skipped and don't fail the run."""
        feeds = self.inputs.feeds.for_periods_ending(self.period_end, self.period_end)
        usable_fetches = self._fetches.filter(~freshness.has_failed())
        metrics = feeds.metric_rows(self._run).join(
            usable_fetches.select(*FETCH_KEY, "fetched_at", "is_stale"),
            list(CHANNEL_KEY),
        )
        if not self.snapshots.is_unwritten():
            # Imported rows for this run may be in another partition, which the append won't check.
            other_periods = self.snapshots.read().filter(
                F.col("period_end") != self.period_end
            )
            metrics = metrics.join(
                other_periods.filter(self._is_this_run), [*SERIES_KEY], "left_anti"
            )
        return self.snapshots.append_new(metrics.select(*SNAPSHOT_COLUMNS))

    def compare_with_prior_week(self) -> DataFrame:
        """Compare this run's snapshots with the latest stored values for the prior week."""
        is_prior_week = F.col("period_end") == self.period_end - timedelta(PERIOD_DAYS)
        priors = self._all_snapshots().filter(is_prior_week)
        evaluated = _compare_with_priors(
            self._own_rows(), priors, self.inputs.overrides
        )
        return self.detector(self, evaluated) if self.detector else evaluated

    def store_events(self, judged: DataFrame) -> WriteResult:
        """Append the flagged metrics to the anomaly events table."""
        events = self.warehouse.table(tables.ANOMALY_EVENTS)
        return events.append_new(changes.get_anomaly_events(judged))

    def store_digests(self, judged: DataFrame) -> int:
        """Write each client's digest.

        A channel without valid data falls back to its last good snapshots, marked stale. The cards
        and anomaly strip share one evaluation of the run's rows: the detector's if there is one,
        otherwise the threshold rule's against the prior values as of fetch time.
        """
        calendar = self.inputs.calendar
        current = self._own_rows()
        snapshots = self._all_snapshots()
        fallback = cards.get_fallback_snapshots(
            calendar, self._fetches, current, snapshots, self.run_id
        )
        to_evaluate = fallback if self.detector else fallback.unionByName(current)
        metrics = changes.evaluate_snapshots(
            snapshots, self.inputs.overrides, only=to_evaluate
        )
        if self.detector:
            metrics = metrics.unionByName(judged, allowMissingColumns=True)
        metrics = materialize(metrics)
        views = cards.build_channel_views_for_run(self._fetches, metrics, self.run_id)
        events = changes.get_anomaly_events(metrics.filter(self._is_this_run))
        digests = cards.build_client_digests(calendar, views, events)
        return DigestStore(self.warehouse).store(self._run, digests)

    def close_log(self, judged: DataFrame) -> None:
        """Write the run's final log entry."""
        completed_run = self._run.withColumn("completed_at", F.current_timestamp())
        self.run_log.upsert(runs.run_log(completed_run, self._fetches, judged))

    @cached_property
    def _fetches(self) -> DataFrame:
        return materialize(
            freshness.get_final_fetches(self.inputs.attempts.filter(self._is_this_run))
        )

    def _logged_status(self) -> str | None:
        if not self.run_log.revision():
            return None
        entry = self.run_log.read(self._is_this_run).select("status").first()
        return entry and entry.status

    def _own_rows(self) -> DataFrame:
        return self.snapshots.read_partitions([self.period_end]).filter(
            self._is_this_run
        )

    def _all_snapshots(self) -> DataFrame:
        return self.inputs.history.unionByName(self.snapshots.read())


def _compare_with_priors(
    df: DataFrame, priors: DataFrame, overrides: DataFrame
) -> DataFrame:
    latest_priors = changes.get_latest_snapshots(priors).withColumnRenamed(
        "value", "prior_value"
    )
    joined = df.join(
        latest_priors.select(*SERIES_KEY, "prior_value"), list(SERIES_KEY), "left"
    )
    deltas = changes.with_change(joined.select(*SNAPSHOT_COLUMNS, "prior_value"))
    return changes.flag_anomalies(deltas, overrides).drop("threshold_source")


def fetch_and_digest(
    inputs: Inputs,
    platforms: Mapping[str, Platform],
    warehouse: Warehouse,
    run_id: str,
    period_end: date,
    detector: Detector | None = None,
) -> DataFrame:
    """Register a run in the warehouse's calendar, fetch the feeds and run the digest.

    A restart keeps the period and start time that the run was first registered with.
    """
    history = History(warehouse)
    run = history.enter_run(run_id, period_end)
    fetch = ChannelFetch(platforms, warehouse, run_id, run.period_end)
    attempts = fetch.execute(inputs["workspaces"], run.started_at)
    stored_runs = history.calendar()
    input_only_runs = inputs.optional("digest_runs").join(
        stored_runs, "run_id", "left_anti"
    )
    digest_inputs = DigestInputs(
        feeds=fetch.feeds(),
        calendar=materialize(input_only_runs.unionByName(stored_runs)),
        attempts=attempts,
        history=inputs.optional("metric_snapshots"),
        overrides=inputs.optional("anomaly_thresholds"),
    )
    return DigestRun(
        digest_inputs, warehouse, run_id, run.period_end, detector
    ).execute()


def backfill_snapshots(
    feeds: Feeds, calendar: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Backfill snapshots for periods with no completed run, and return the new rows.

    Existing values are preserved, and new ones are marked stale because they arrive late. All
    periods are computed in one pass and logged afterwards. Run ids are derived from the period end
    dates, so a restart picks up the rows written by an interrupted pass.
    """
    snapshots = warehouse.table(tables.METRIC_SNAPSHOTS)
    backfill_log = warehouse.table(tables.CATCH_UP_LOG)
    pending = runs.find_missed_periods(calendar).join(
        backfill_log.read(), "period_end", "left_anti"
    )
    period_ends = collect_distinct_values(pending, "period_end")
    if not period_ends:
        return snapshots.read_partitions([])

    started_at = F.lit(now or datetime.now(UTC))
    run_id = F.concat(F.lit(BACKFILL_PREFIX), F.col("period_end").cast("string"))
    periods = warehouse.spark.range(1).select(
        F.explode(F.lit(period_ends)).alias("period_end")
    )
    metrics = feeds.for_periods_ending(min(period_ends), max(period_ends)).metric_rows(
        periods
    )
    metadata_cols = {
        "run_id": run_id,
        "fetched_at": started_at,
        "is_stale": F.lit(True),
    }
    snapshots.append_new(metrics.withColumns(metadata_cols), POINT_KEY)

    timestamp_cols = {"started_at": started_at, "completed_at": F.current_timestamp()}
    backfill_log.append(periods.withColumns({"run_id": run_id, **timestamp_cols}))
    return snapshots.read_partitions(period_ends).filter(F.col("run_id") == run_id)
