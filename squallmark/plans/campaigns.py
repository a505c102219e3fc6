"""Campaign performance reports covering weather impact, budgets and traffic sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallmark.operators.campaigns import audience, budgets, reviews, weather_impact
from squallmark.operators.digest import feeds
from squallmark.plans.channels import paid_campaign_days
from squallmark.plans.defaults import (
    CUSTOM_RANGE_START,
    LAST_FEED_DAY,
    PACING_START,
    REPORT_DAY,
)
from squallmark.plans.metrics import anomaly_flags
from squallmark.plans.weather_reports import latest_observations
from squallmark.sources.inputs import Folder, Inputs


def _load_campaign_days_and_weather(
    spark: SparkSession, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    return paid_campaign_days(spark, folder), latest_observations(spark, folder)


def performance_by_risk_band(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate each client's paid performance by low, medium and high risk band."""
    return weather_impact.performance_by_risk_band(
        *_load_campaign_days_and_weather(spark, folder)
    )


def weather_performance_correlation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Correlate each weather factor with conversion rates, per client category."""
    workspaces = Inputs(spark, folder)["workspaces"]
    rates = weather_impact.relative_rates(
        *_load_campaign_days_and_weather(spark, folder), workspaces
    )
    return weather_impact.compute_factor_correlations(rates)


def extreme_day_performance(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare each campaign's conversion performance on its three highest- and lowest-risk days."""
    return weather_impact.extreme_day_performance(
        *_load_campaign_days_and_weather(spark, folder)
    )


def spend_at_risk(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Identify where each client's spend is exposed to high-risk weather in the coming week."""
    workspaces = Inputs(spark, folder)["workspaces"]
    return weather_impact.spend_at_risk(
        workspaces, *_load_campaign_days_and_weather(spark, folder), as_of
    )


def anomaly_weather_context(spark: SparkSession, folder: Folder) -> DataFrame:
    """Enrich each conversion or CPA anomaly with weather context."""
    flags = anomaly_flags(spark, folder)
    return weather_impact.anomaly_weather_context(
        flags, *_load_campaign_days_and_weather(spark, folder)
    )


def budget_pacing(
    spark: SparkSession,
    folder: Folder,
    first: date = PACING_START,
    last: date = LAST_FEED_DAY,
) -> DataFrame:
    """Compare each client's month-to-date spend with its prorated budget."""
    workspaces = Inputs(spark, folder)["workspaces"]
    return budgets.budget_pacing(
        workspaces, paid_campaign_days(spark, folder), first, last
    )


def custom_range_metrics(
    spark: SparkSession,
    folder: Folder,
    first: date = CUSTOM_RANGE_START,
    last: date = LAST_FEED_DAY,
) -> DataFrame:
    """Compare paid metrics for a date range with the preceding range of the same length."""
    return budgets.compare_to_prior_range(
        paid_campaign_days(spark, folder), first, last
    )


def client_monthly_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarize budget, paid performance, weather, web traffic and leads per client and month."""
    inputs = Inputs(spark, folder)
    return reviews.build_monthly_report(
        inputs["workspaces"],
        weather_impact.with_weather(
            *_load_campaign_days_and_weather(spark, folder), "left"
        ),
        feeds.deduplicate_organic_sessions(inputs["web_sessions"]),
        feeds.current_leads(inputs["crm_lead_changes"]),
    )


def campaign_movers(
    spark: SparkSession, folder: Folder, period_end: date = LAST_FEED_DAY
) -> DataFrame:
    """Return the top three campaigns driving each paid channel's weekly change in conversions."""
    return reviews.campaign_movers(paid_campaign_days(spark, folder), period_end)


def export_settling(spark: SparkSession, folder: Folder) -> DataFrame:
    """Measure for how many days, and by how much, each ad platform restates its metrics."""
    inputs = Inputs(spark, folder)
    exports = feeds.union_paid_exports(
        inputs["paid_search_feed"], inputs["paid_social_feed"]
    )
    return reviews.export_settling(exports)


def goal_attribution(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare web goals per traffic medium under three attribution models."""
    return audience.goal_attribution(Inputs(spark, folder)["web_sessions"])


def period_visitors_approx(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate unique visitors to each client's site per period."""
    inputs = Inputs(spark, folder)
    return audience.estimate_unique_visitors(
        inputs["web_sessions"], inputs["digest_runs"]
    )
