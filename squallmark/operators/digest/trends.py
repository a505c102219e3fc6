"""Rolling baselines and weekly trends for metric series."""

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.numbers import safe_divide
from squallmark.operators.digest.changes import (
    value_unless_stale,
    get_latest_snapshots,
    lookback_window,
)
from squallmark.operators.digest.fields import PERIOD_DAYS, POINT_KEY, SERIES_KEY


def compute_rolling_baseline(
    snapshots: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute each current value's z-score against the non-stale values of the preceding days."""
    baseline_window = lookback_window(1, lookback_days)
    points = get_latest_snapshots(snapshots).withColumn(
        "clean", value_unless_stale().cast("double")
    )
    baselines = points.select(
        *POINT_KEY,
        "value",
        F.count("clean").over(baseline_window).alias("baseline_days"),
        F.avg("clean").over(baseline_window).alias("baseline_mean"),
        F.stddev_samp("clean").over(baseline_window).alias("baseline_stddev"),
    )
    deviation = F.col("value").cast("double") - F.col("baseline_mean")
    return baselines.withColumn("z_score", safe_divide(deviation, "baseline_stddev"))


def compute_weekly_trends(
    snapshots: DataFrame, min_weeks: int = 4, last_weekday: int = calendar.SATURDAY
) -> DataFrame:
    """Return each series' non-stale, non-overlapping weekly values and their least-squares slope.

    The sums use decimal arithmetic, so a constant series has a slope of exactly 0.
    """
    weekly_snapshots = snapshots.filter(F.weekday("period_end") == int(last_weekday))
    count, value = F.count("*"), F.col("value")
    week_index = F.floor(F.unix_date("period_end") / PERIOD_DAYS)
    slope = safe_divide(
        count * F.sum(week_index * value) - F.sum(week_index) * F.sum(value),
        count * F.sum(week_index * week_index) - F.sum(week_index) * F.sum(week_index),
    )
    return (
        get_latest_snapshots(weekly_snapshots)
        .filter(value_unless_stale().isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count.alias("week_count"),
            F.sort_array(F.collect_list(F.struct("period_end", "value"))).alias(
                "points"
            ),
            slope.alias("slope_per_week"),
        )
        .filter(F.col("week_count") >= min_weeks)
    )
