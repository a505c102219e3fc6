"""Channel freshness, outage and delay metrics derived from the connector fetch log.

Windows are partitioned by client and channel, so each partition has one fetch per digest run.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.dates import utc_date, week_start
from squallmark.operators.digest.fields import CHANNEL_KEY, FETCH_KEY, FETCH_ORDER
from squallmark.operators.versions import get_latest_per_key

FRESH = "fresh"
LATE = "late"
PARTIAL = "partial"
FAILED = "failed"
MAX_DELAY = timedelta(hours=1)

_STATUS_COUNTS = ("fetch_count", "failed_count")


def _delay_seconds() -> Column:
    return (F.unix_micros("fetched_at") - F.unix_micros("scheduled_at")) / 1e6


def _succeeded_at() -> Column:
    return F.when(F.col("state").isin(FRESH, LATE), F.col("fetched_at"))


def has_failed() -> Column:
    """Return a predicate matching failed fetches, which returned no data at all."""
    return F.col("state") == FAILED


def get_final_fetches(
    attempts: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the last attempt for each run, client and channel, with its freshness state."""
    outcome = F.col("outcome")
    state = (
        F.when(outcome == "partial", PARTIAL)
        .when(~outcome.eqNullSafe("ok"), FAILED)
        .when(_delay_seconds() > max_delay.total_seconds(), LATE)
        .otherwise(FRESH)
    )
    return get_latest_per_key(attempts, FETCH_KEY, ["attempt"]).select(
        *FETCH_KEY,
        F.col("attempt").alias("attempts"),
        "scheduled_at",
        "fetched_at",
        "error",
        state.alias("state"),
        (state != FRESH).alias("is_stale"),
    )


def with_last_success(fetches: DataFrame) -> DataFrame:
    """Add ``last_success_at``, the channel's latest complete fetch as of each scheduled fetch."""
    running_window = Window.partitionBy(*CHANNEL_KEY).orderBy("scheduled_at")
    return fetches.withColumn(
        "last_success_at", F.max(_succeeded_at()).over(running_window)
    )


def channel_status(fetches: DataFrame) -> DataFrame:
    """Return each channel's latest fetch, last success time, and fetch and failure counts."""
    return (
        _to_partial_status(fetches)
        .groupBy(*CHANNEL_KEY)
        .agg(*_merge_partial_statuses())
    )


def update_channel_status(
    status: DataFrame, old_fetches: DataFrame, new_fetches: DataFrame
) -> DataFrame:
    """Incrementally update a result of ``channel_status``.

    Retracts ``old_fetches``, which are already counted in ``status``, and applies ``new_fetches``,
    which holds both updated and inserted fetches. ``needs_history`` flags channels whose last
    success or latest fetch was retracted and cannot be recomputed from these inputs alone.
    """
    is_retraction = F.col("fetch_count") < 0
    retractions = _to_partial_status(old_fetches).withColumns(
        {name: -F.col(name) for name in _STATUS_COUNTS}
    )
    latest_retracted = retractions.groupBy(*CHANNEL_KEY).agg(
        F.max(F.struct(*FETCH_ORDER)).alias("revoked_fetch"),
        F.max("last_success_at").alias("revoked_success"),
    )
    is_still_latest = ~F.struct(*FETCH_ORDER).eqNullSafe(F.col("revoked_fetch"))
    retained_status = status.join(
        latest_retracted, list(CHANNEL_KEY), "left"
    ).withColumns(
        {
            "scheduled_at": F.when(is_still_latest, F.col("scheduled_at")),
            "last_success_at": F.nullif("last_success_at", "revoked_success"),
        }
    )

    def has_regressed(value: Column) -> Column:
        retracted_max = F.max(F.when(is_retraction, value))
        current_max = F.max(F.when(~is_retraction, value))
        return F.coalesce(current_max < retracted_max, retracted_max.isNotNull())

    needs_history = has_regressed(F.struct(*FETCH_ORDER)) | has_regressed(
        F.col("last_success_at")
    )
    partials = retractions.unionByName(_to_partial_status(new_fetches)).unionByName(
        retained_status.select(*retractions.columns)
    )
    return partials.groupBy(*CHANNEL_KEY).agg(
        *_merge_partial_statuses(), needs_history.alias("needs_history")
    )


def _to_partial_status(fetches: DataFrame) -> DataFrame:
    """Convert each fetch to a partial channel status covering only that fetch."""
    return fetches.select(
        *FETCH_KEY,
        "scheduled_at",
        "state",
        "error",
        _succeeded_at().alias("last_success_at"),
        F.lit(1).alias("fetch_count"),
        has_failed().cast("int").alias("failed_count"),
    )


def _merge_partial_statuses() -> list[Column]:
    """Return aggregates that merge partial statuses. Retraction rows only affect the counts."""
    is_active = F.col("fetch_count") > 0
    latest_fetch = F.max(F.when(is_active, F.struct(*FETCH_ORDER, "state", "error")))
    return [
        *[
            latest_fetch[name].alias(name)
            for name in ("run_id", "scheduled_at", "state", "error")
        ],
        F.max(F.when(is_active, F.col("last_success_at"))).alias("last_success_at"),
        *[F.sum(name).alias(name) for name in _STATUS_COUNTS],
    ]


def find_outages(fetches: DataFrame) -> DataFrame:
    """Group consecutive failures into outages, with the most frequent error and recovery time."""
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy(*FETCH_ORDER)
    failures = fetches.withColumns(
        {
            "outage": F.count_if(~has_failed()).over(channel_window),
            "recovered_at": F.lead(F.when(~has_failed(), F.col("fetched_at"))).over(
                channel_window
            ),
        }
    ).filter(has_failed())
    return (
        failures.groupBy(*CHANNEL_KEY, "outage")
        .agg(
            F.min_by("run_id", F.struct(*FETCH_ORDER)).alias("first_run_id"),
            F.min("scheduled_at").alias("first_failed_at"),
            F.max("scheduled_at").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
            F.sum("attempts").alias("total_attempts"),
            F.mode("error", deterministic=True).alias("main_error"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .drop("outage")
    )


def platform_incidents(fetches: DataFrame, min_failure_rate: float = 0.5) -> DataFrame:
    """Find runs in which a channel failed for at least ``min_failure_rate`` of its clients.

    Each row includes the most frequent error. Widespread failures indicate a problem with the
    platform or its adapter rather than with a client's credentials.
    """
    failed_clients = F.sum("failed")
    top_error = F.min(F.when(F.isnotnull("error"), F.struct(-F.col("failed"), "error")))
    return (
        fetches.groupBy(
            "run_id", "channel", F.when(has_failed(), F.col("error")).alias("error")
        )
        .agg(
            F.min("scheduled_at").alias("scheduled_at"),
            F.count("*").alias("clients"),
            F.count_if(has_failed()).alias("failed"),
        )
        .groupBy("run_id", "channel")
        .agg(
            F.min("scheduled_at").alias("scheduled_at"),
            F.sum("clients").alias("clients"),
            failed_clients.alias("failed_clients"),
            top_error["error"].alias("main_error"),
        )
        .filter(F.col("failed_clients") >= F.col("clients") * min_failure_rate)
    )


def compute_delay_quantiles(fetches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the fetch delay quantiles per channel and week (rank error 1/``accuracy``)."""
    delay = _delay_seconds()
    quantiles = F.percentile_approx(delay, [0.50, 0.95, 0.99], accuracy)
    return (
        fetches.filter(~has_failed())
        .groupBy("channel", week_start(utc_date("scheduled_at")).alias("week_start"))
        .agg(
            F.count("*").alias("fetch_count"),
            F.count_if(delay > 3600).alias("over_one_hour"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )
