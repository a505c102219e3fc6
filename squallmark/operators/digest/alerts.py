"""Build alerts from anomaly flags and measure alert fatigue."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.numbers import safe_divide, sum_or_zero
from squallmark.operators.digest.changes import change_meets_threshold
from squallmark.operators.digest.fields import DIGEST_KEY, SERIES_KEY
from squallmark.operators.streaks import streak_id


def anomaly_alerts(events: DataFrame) -> DataFrame:
    """Aggregate events into one alert per run and client, reporting the largest relative change."""
    magnitude = F.round(F.abs("rel_change"), 9)
    top_event = F.min(F.struct(-magnitude, "channel", "metric", "rel_change"))
    return events.groupBy(*DIGEST_KEY).agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(F.col("abs_change") > 0).alias("rises"),
        F.count_if(F.col("abs_change") < 0).alias("falls"),
        top_event["channel"].alias("top_channel"),
        top_event["metric"].alias("top_metric"),
        top_event["rel_change"].alias("top_change"),
    )


def alert_fatigue(
    flags: DataFrame, threshold_pcts: Sequence[int] = (20, 30, 50)
) -> DataFrame:
    """Compute anomaly frequency and duration per series, and backtest fixed thresholds."""
    backtest_flags = {
        f"flagged_at_{pct}": change_meets_threshold(Decimal(pct) / 100)
        for pct in threshold_pcts
    }
    streaks = (
        flags.filter(F.isnotnull("rel_change"))
        .withColumn("stretch", streak_id([*SERIES_KEY, "is_anomaly"], "period_end"))
        .groupBy(*SERIES_KEY, "is_anomaly", "stretch")
        .agg(
            F.count("*").alias("days"),
            *[
                F.count_if(is_flagged).alias(name)
                for name, is_flagged in backtest_flags.items()
            ],
        )
    )
    flagged_days = F.when(F.col("is_anomaly"), F.col("days")).otherwise(0)
    return streaks.groupBy(*SERIES_KEY).agg(
        sum_or_zero("days").alias("compared_days"),
        sum_or_zero(flagged_days).alias("flagged_days"),
        safe_divide(sum_or_zero(flagged_days), sum_or_zero("days")).alias(
            "flagged_share"
        ),
        F.count_if("is_anomaly").alias("episodes"),
        F.max(flagged_days).alias("longest_episode"),
        *[sum_or_zero(name).alias(name) for name in backtest_flags],
    )
