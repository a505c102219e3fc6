"""Digest drill-downs: monthly client reports, top campaign movers and export restatements."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.dates import business_date
from squallmark.functions.numbers import (
    AMOUNT_TYPE,
    safe_divide,
    relative_change,
    sum_or_zero,
)
from squallmark.functions.risk import HIGH
from squallmark.operators.digest.fields import CAMPAIGN_KEY, CHANNEL_KEY, PERIOD_DAYS
from squallmark.operators.joins import large, lookup
from squallmark.operators.versions import get_latest_per_key, get_top_n_per_key
from squallmark.session import materialize

_MONTH_KEY = ["client_id", "month"]


def build_monthly_report(
    workspaces: DataFrame,
    weather_days: DataFrame,
    sessions: DataFrame,
    leads: DataFrame,
) -> DataFrame:
    """Return one row per current client and calendar month with any paid, web or CRM activity.

    ``weather_days`` holds daily campaign rows with a ``risk_category``; ``sessions`` and ``leads``
    come from ``feeds``. The month-over-month comparison uses CPA because, unlike a total, it is
    comparable for a partial month.
    """
    web = sessions.groupBy("client_id", _truncate_to_month(F.col("day"))).agg(
        F.count("*").alias("organic_sessions"),
        sum_or_zero("goal_completions").alias("organic_goals"),
    )
    crm = leads.groupBy(
        "client_id", _truncate_to_month(business_date("created_at"))
    ).agg(
        F.count("*").alias("new_leads"),
        sum_or_zero("deal_value").alias("pipeline_value"),
    )
    monthly_metrics = (
        _aggregate_paid_by_month(weather_days)
        .join(web, _MONTH_KEY, "full")
        .join(crm, _MONTH_KEY, "full")
    )

    amount_cols = ["spend", "high_risk_spend", "pipeline_value"]
    count_cols = ["conversions", "organic_sessions", "organic_goals", "new_leads"]
    month_index = F.year("month") * 12 + F.month("month")
    prior_month_window = (
        Window.partitionBy("client_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    cpa = safe_divide("spend", "conversions")
    return (
        monthly_metrics.join(workspaces, "client_id")
        .fillna(0, amount_cols + count_cols)
        .select(
            *_MONTH_KEY,
            *[F.col(name).cast(AMOUNT_TYPE) for name in amount_cols],
            *count_cols,
            safe_divide("spend", "monthly_budget").alias("budget_used"),
            cpa.alias("cpa"),
            relative_change(cpa, F.first(cpa).over(prior_month_window)).alias(
                "cpa_change"
            ),
            "top_channel",
            "top_campaign_id",
        )
    )


def _truncate_to_month(date_col: Column) -> Column:
    return F.trunc(date_col, "month").alias("month")


def _aggregate_paid_by_month(weather_days: DataFrame) -> DataFrame:
    aggregations = {
        "spend": sum_or_zero("spend"),
        "high_risk_spend": sum_or_zero(
            F.when(F.col("risk_category") == HIGH, F.col("spend"))
        ),
        "conversions": sum_or_zero("conversions"),
    }
    top_campaign = F.min(F.struct(-F.col("conversions"), *CAMPAIGN_KEY))
    return (
        weather_days.groupBy(
            "client_id", _truncate_to_month(F.col("report_date")), *CAMPAIGN_KEY
        )
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy(*_MONTH_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in aggregations],
            *[top_campaign[name].alias(f"top_{name}") for name in CAMPAIGN_KEY],
        )
    )


def campaign_movers(
    campaign_days: DataFrame, period_end: date, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` campaigns per client and channel by absolute weekly conversion change.

    ``movement_share`` is a campaign's share of the sum of absolute changes in its channel, so it
    stays meaningful when increases and decreases cancel out in ``channel_change``.
    """
    week = timedelta(PERIOD_DAYS)
    report_date = F.col("report_date")
    change = F.col("conversions_change")
    sign = F.when(report_date > period_end - week, 1).otherwise(-1)
    campaign_changes = materialize(
        campaign_days.filter(
            (report_date > period_end - 2 * week) & (report_date <= period_end)
        )
        .groupBy(*CHANNEL_KEY, "campaign_id")
        .agg(
            sum_or_zero(sign * F.col("conversions")).alias("conversions_change"),
            sum_or_zero(sign * F.col("spend")).cast(AMOUNT_TYPE).alias("spend_change"),
        )
        .filter(change != 0)
    )
    channel_totals = campaign_changes.groupBy(*CHANNEL_KEY).agg(
        F.sum(change).alias("channel_change"), F.sum(F.abs(change)).alias("movement")
    )
    return (
        get_top_n_per_key(
            campaign_changes, CHANNEL_KEY, [F.abs(change).desc(), "campaign_id"], top_n
        )
        .join(channel_totals, list(CHANNEL_KEY))
        .withColumn("movement_share", safe_divide(F.abs(change), "movement"))
        .drop("movement")
    )


def export_settling(exports: DataFrame) -> DataFrame:
    """Measure export error against the final figures, by channel and days since the report date.

    Platforms keep restating past days. This shows how long a day's metrics take to stabilize.
    """
    key = [*CAMPAIGN_KEY, "report_date"]
    measures = ("spend", "conversions")
    versions = exports.select(*key, "exported_at", F.struct(*measures).alias("said"))
    latest_versions = get_latest_per_key(versions, key, ["exported_at"]).select(
        *key, F.col("said").alias("final")
    )
    reported, final = F.col("said"), F.col("final")

    def compute_relative_error(name: str) -> Column:
        baseline = F.when(reported[name].isNotNull(), F.abs(final[name]))
        return safe_divide(F.sum(F.abs(reported[name] - final[name])), F.sum(baseline))

    age_days = F.datediff(business_date("exported_at"), "report_date")
    return (
        lookup(versions.distinct(), large(latest_versions), key)
        .groupBy("channel", age_days.alias("age_days"))
        .agg(
            F.count("*").alias("exports"),
            F.count_if(reported != final).alias("restated"),
            *[compute_relative_error(name).alias(f"{name}_error") for name in measures],
        )
    )
