"""Week-over-week changes and anomaly flags.

Windows are partitioned by series and applied after deduplication. A series grows by one row per
digest run, so partitions stay small regardless of the number of clients, metrics or duplicates.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squallmark.functions.numbers import AMOUNT_TYPE, relative_change
from squallmark.operators.digest.fields import (
    PERIOD_DAYS,
    POINT_KEY,
    SERIES_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_ORDER,
)
from squallmark.operators.joins import lookup, with_join_hint
from squallmark.operators.versions import get_latest_per_key
from squallmark.session import materialize

DEFAULT_THRESHOLD = Decimal("0.30")

EVENT_COLUMNS = (
    *SNAPSHOT_KEY,
    "period_end",
    "fetched_at",
    "value",
    "prior_value",
    "abs_change",
    "rel_change",
    "threshold",
)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each series and period, even if it is stale or null."""
    # Snapshots arrive in period order, so leading with period_end minimizes sorting.
    return get_latest_per_key(snapshots, ["period_end", *SERIES_KEY], SNAPSHOT_ORDER)


def lookback_window(min_days: int, max_days: int) -> WindowSpec:
    """Return a per-series window of periods ending ``min_days`` to ``max_days`` days earlier."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("period_end"))
    return series_window.rangeBetween(-max_days, -min_days)


def value_unless_stale() -> Column:
    """Return the value, or null if it is stale."""
    return F.when(~F.col("is_stale"), F.col("value"))


def with_change(df: DataFrame) -> DataFrame:
    """Add the absolute and relative change from ``prior_value`` to ``value``."""
    return df.withColumns(
        {
            "abs_change": (F.col("value") - F.col("prior_value")).cast(AMOUNT_TYPE),
            "rel_change": relative_change("value", "prior_value"),
        }
    )


def compute_period_deltas(snapshots: DataFrame) -> DataFrame:
    """Compare each period's latest value with that of the period exactly one week earlier."""
    prior = F.first("value").over(lookback_window(PERIOD_DAYS, PERIOD_DAYS))
    points = get_latest_snapshots(snapshots).select(
        *POINT_KEY, "run_id", "value", "is_stale"
    )
    return with_change(points.withColumn("prior_value", prior))


def compute_as_of_deltas(distinct_snapshots: DataFrame) -> DataFrame:
    """Compare each deduplicated snapshot with the prior week's value as of its fetch time."""
    day_offsets = F.explode(F.lit([0, PERIOD_DAYS]))
    return _join_prior_as_of(
        distinct_snapshots.repartition(*SERIES_KEY).withColumn("days_on", day_offsets)
    )


def compute_as_of_deltas_for_subset(
    subset: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute as-of deltas for a small ``subset``, shuffling only the matching prior snapshots."""
    subset = materialize(deduplicate_snapshots(subset))
    prior_keys = subset.select(
        *SERIES_KEY, F.date_sub("period_end", PERIOD_DAYS).alias("period_end")
    )
    period_counts = dict(prior_keys.groupBy("period_end").count().collect())
    candidates = snapshots.filter(F.col("period_end").isin(*period_counts))
    matched = candidates.join(
        with_join_hint(prior_keys, sum(period_counts.values())),
        list(POINT_KEY),
        "left_semi",
    )
    prior_snapshots = deduplicate_snapshots(matched)
    offset_snapshots = subset.withColumn("days_on", F.lit(0)).unionByName(
        prior_snapshots.withColumn("days_on", F.lit(PERIOD_DAYS))
    )
    return _join_prior_as_of(offset_snapshots)


def _join_prior_as_of(offset_snapshots: DataFrame) -> DataFrame:
    """Perform an as-of join using a window instead of a self-join.

    Rows are partitioned by series and ``period_end`` plus ``days_on``, which is 0 for current rows
    and one week for prior rows. A single pass in fetch order then gives each current row the
    latest prior value as of its fetch time.
    """
    is_current = F.col("days_on") == 0
    as_of_window = (
        Window.partitionBy(*SERIES_KEY, F.date_add("period_end", "days_on"))
        .orderBy("fetched_at", F.desc("days_on"), "run_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_prior = F.last(F.when(~is_current, F.struct("value")), ignorenulls=True)
    joined = offset_snapshots.withColumn(
        "prior_value", last_prior.over(as_of_window)["value"]
    )
    return with_change(joined.filter(is_current).drop("days_on"))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and drop ``period_start``, which can be derived from ``period_end``."""
    return snapshots.drop("period_start").distinct()


def change_meets_threshold(threshold: Column | Decimal) -> Column:
    """Check whether the value changed by at least ``threshold`` of a non-zero prior; never null.

    The comparison uses decimals. With doubles, 7 to 9.1 would fall just short of 30%.
    """
    value = F.col("value")
    prior = F.col("prior_value")
    return (
        (prior != 0) & (F.abs(value - prior) >= F.abs(prior) * threshold)
    ).eqNullSafe(True)


def flag_anomalies(
    deltas: DataFrame, overrides: DataFrame, default: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``threshold``, ``threshold_source`` and ``is_anomaly``.

    Precedence is client-specific override, then metric-level override, then the default. If
    overrides conflict, the lowest threshold applies.
    """
    client_overrides = (
        overrides.filter(F.isnotnull("client_id"))
        .groupBy("client_id", "metric")
        .agg(F.min("threshold").alias("_of_client"))
    )
    metric_overrides = (
        overrides.filter(F.isnull("client_id"))
        .groupBy("metric")
        .agg(F.min("threshold").alias("_of_metric"))
    )
    threshold = F.coalesce(
        "_of_client", "_of_metric", F.lit(default).cast("decimal(6,4)")
    )
    source = (
        F.when(F.isnotnull("_of_client"), "client")
        .when(F.isnotnull("_of_metric"), "metric")
        .otherwise("default")
    )
    joined = lookup(deltas, client_overrides, ["client_id", "metric"], "left")
    return lookup(joined, metric_overrides, ["metric"], "left").select(
        *deltas.columns,
        threshold.alias("threshold"),
        source.alias("threshold_source"),
        change_meets_threshold(threshold).alias("is_anomaly"),
    )


def evaluate_snapshots(
    snapshots: DataFrame, overrides: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Deduplicate snapshots and add the change and anomaly flag as of each snapshot's run.

    Pass ``only`` to evaluate a subset of the snapshots.
    """
    if only is None:
        return flag_anomalies(
            compute_as_of_deltas(deduplicate_snapshots(snapshots)), overrides
        )
    return flag_anomalies(compute_as_of_deltas_for_subset(only, snapshots), overrides)


def get_anomaly_events(evaluated: DataFrame) -> DataFrame:
    """Return the evaluated snapshots that are flagged as anomalies."""
    return evaluated.filter("is_anomaly").select(*EVENT_COLUMNS)
