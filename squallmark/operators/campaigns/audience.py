"""Unique visitor estimates and goal attribution for client sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import business_date
from squallmark.functions.numbers import sum_or_zero
from squallmark.functions.text import plain_label
from squallmark.operators.digest.adapters import explode_to_periods
from squallmark.operators.ordered import with_slice_id, with_running_totals


def goal_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute goals per client and medium with first-touch, last-touch and linear models.

    A conversion path is the visitor's sessions up to and including the conversion. Paths are never
    materialized: a conversion at step n credits 1/n of its goals to each step so far, so linear
    (even-split) credit is a reverse running total. Running totals are computed in slices to spread
    high-volume visitors across tasks. A session with a null ``visitor_id`` forms its own path.
    """
    touchpoints = sessions.select(
        "client_id",
        F.coalesce("visitor_id", "session_id").alias("path_id"),
        F.isnull("visitor_id").alias("is_anonymous"),
        "started_at",
        "session_id",
        F.coalesce(F.nullif(plain_label("medium"), F.lit("")), F.lit("unknown")).alias(
            "medium"
        ),
        F.greatest("goal_completions", F.lit(0)).alias("goals"),
    ).distinct()

    path_key = ["client_id", "path_id", "is_anonymous"]
    order_by = ["started_at", "session_id"]
    goals, step = F.col("goals"), F.col("step")
    steps = with_running_totals(
        with_slice_id(touchpoints, path_key, order_by),
        path_key,
        order_by,
        {"step": F.lit(1)},
    )
    reverse_totals = {"goals_ahead": goals, "shares_ahead": goals / step}
    return (
        with_running_totals(steps, path_key, order_by, reverse_totals, backwards=True)
        .groupBy("client_id", "medium")
        .agg(
            F.count("*").alias("session_count"),
            sum_or_zero(F.when(step == 1, F.col("goals_ahead"))).alias(
                "first_touch_goals"
            ),
            sum_or_zero(goals).alias("last_touch_goals"),
            sum_or_zero("shares_ahead").alias("even_split_goals"),
        )
    )


def estimate_unique_visitors(
    sessions: DataFrame, periods: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the distinct visitor count per client and seven-day period.

    Daily theta sketches are merged per period to avoid shuffling each session seven times. A sketch
    is exact up to 2**``sketch_bits`` visitors, with about 1% error beyond that. It depends only on
    the set of visitors, not on row order or duplicates.
    """
    daily_sketches = (
        sessions.filter(F.isnotnull("visitor_id"))
        .groupBy("client_id", business_date("started_at").alias("day"))
        .agg(F.theta_sketch_agg("visitor_id", sketch_bits).alias("sketch"))
    )
    return (
        explode_to_periods(daily_sketches)
        .join(periods.select("period_end"), "period_end", "left_semi")
        .groupBy("client_id", "period_end")
        .agg(
            F.count("*").alias("active_days"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
                "visitors"
            ),
        )
    )
