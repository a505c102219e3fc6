"""Monthly budget pacing and period-over-period comparison of paid spend."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import (
    AMOUNT_TYPE,
    safe_divide,
    relative_change,
    sum_or_zero,
)
from squallmark.operators.digest.changes import DEFAULT_THRESHOLD
from squallmark.operators.digest.fields import CHANNEL_KEY
from squallmark.operators.joins import large


def budget_pacing(
    workspaces: DataFrame,
    campaign_days: DataFrame,
    start_date: date,
    end_date: date,
    tolerance: Decimal = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare month-to-date spend with the prorated budget, per budgeted client and day."""
    month_start = start_date.replace(day=1)
    daily_spend = (
        campaign_days.filter(F.col("report_date").between(month_start, end_date))
        .groupBy("client_id", "report_date")
        .agg(F.sum("spend").alias("spend"))
    )
    month_end = F.last_day("report_date")
    mtd_window = Window.partitionBy("client_id", month_end).orderBy("report_date")
    client_days = (
        workspaces.filter(F.col("monthly_budget") > 0)
        .withColumn(
            "report_date", F.explode(F.sequence(F.lit(month_start), F.lit(end_date)))
        )
        .join(large(daily_spend), ["client_id", "report_date"], "left")
        .withColumn("day_spend", F.coalesce("spend", F.lit(0)).cast(AMOUNT_TYPE))
        .withColumn(
            "month_spend", F.sum("day_spend").over(mtd_window).cast(AMOUNT_TYPE)
        )
    )
    # Multiply both sides by the number of days in the month to keep the comparison exact.
    actual = F.col("month_spend") * F.dayofmonth(month_end)
    planned = F.col("monthly_budget") * F.dayofmonth("report_date")
    status = (
        F.when(actual >= planned * (1 + tolerance), "over")
        .when(actual <= planned * (1 - tolerance), "under")
        .otherwise("on_track")
    )
    return client_days.filter(
        F.col("report_date").between(start_date, end_date)
    ).select(
        "client_id",
        "report_date",
        "day_spend",
        "month_spend",
        safe_divide(actual, planned).alias("pace"),
        status.alias("pace_status"),
    )


def compare_to_prior_range(
    campaign_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare an inclusive date range with the prior equal-length range, by channel and ``all``."""
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}."
        )
    prior_start = start_date - (end_date - start_date) - timedelta(1)
    is_current = F.col("report_date") >= start_date
    aggregations = {
        f"{prefix}{name}": sum_or_zero(F.when(is_included, F.col(name)))
        for name in ("spend", "conversions")
        for prefix, is_included in (("", is_current), ("prior_", ~is_current))
    }
    return (
        campaign_days.filter(F.col("report_date").between(prior_start, end_date))
        .groupBy(*CHANNEL_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
        .groupBy(*CHANNEL_KEY)
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .withColumns(
            {
                "spend": F.col("spend").cast(AMOUNT_TYPE),
                "prior_spend": F.col("prior_spend").cast(AMOUNT_TYPE),
                "cpa": safe_divide("spend", "conversions"),
                "prior_cpa": safe_divide("prior_spend", "prior_conversions"),
                "spend_change": relative_change("spend", "prior_spend"),
                "conversions_change": relative_change(
                    "conversions", "prior_conversions"
                ),
            }
        )
    )
