"""Channel adapters that convert cleaned feeds to seven-day metrics in a common long-format schema.

An adapter aggregates its feed by client and day, then passes its metric expressions to
``compute_period_metrics``. Adding a channel requires one adapter function and an entry in
``Feeds``, with no downstream changes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import BUSINESS_ZONE, business_date
from squallmark.functions.numbers import AMOUNT_TYPE, rounded_ratio, sum_or_zero
from squallmark.operators.digest import feeds
from squallmark.operators.digest.fields import (
    CHANNEL_KEY,
    CRM,
    PAID_SEARCH,
    PAID_SOCIAL,
    PERIOD_DAYS,
    WEB,
)
from squallmark.sources.inputs import Inputs

QUALIFIED_STAGES = ("mql", "opportunity", "won")

# Input table for each channel. The order must match the fields of ``Feeds``.
FEED_TABLES = {
    PAID_SEARCH: "paid_search_feed",
    PAID_SOCIAL: "paid_social_feed",
    WEB: "web_sessions",
    CRM: "crm_lead_changes",
}


def explode_to_periods(df: DataFrame) -> DataFrame:
    """Explode each row to one per ``period_end`` whose seven-day period contains its ``day``."""
    days_to_end = F.explode(F.lit(list(range(PERIOD_DAYS))))
    return df.withColumn("period_end", days_to_end).withColumn(
        "period_end", F.date_add("day", "period_end")
    )


def compute_period_metrics(
    daily_totals: DataFrame,
    periods: DataFrame,
    metric_exprs: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Aggregate ``daily_totals`` to one row per client, channel, metric and non-empty period.

    ``periods`` holds the requested ``period_end`` values. ``metric_exprs`` maps channel and metric
    to an aggregate over a period's days, so a rate is a ratio of sums and not a mean of ratios.

    A channel has only one row per day, so the input is repartitioned by client and channel first
    and the sevenfold explode happens after the shuffle.
    """
    channel_metric_maps = [
        F.when(
            F.col("channel") == channel,
            F.map_from_arrays(
                F.lit(list(metrics)),
                F.array(*[value.cast(AMOUNT_TYPE) for value in metrics.values()]),
            ),
        )
        for channel, metrics in metric_exprs.items()
    ]
    return (
        explode_to_periods(daily_totals.repartition(*CHANNEL_KEY))
        .join(periods.select("period_end"), "period_end", "left_semi")
        .groupBy(*CHANNEL_KEY, "period_end")
        .agg(F.coalesce(*channel_metric_maps).alias("metrics"))
        .select(
            *CHANNEL_KEY,
            F.explode("metrics").alias("metric", "value"),
            F.date_sub("period_end", PERIOD_DAYS - 1).alias("period_start"),
            "period_end",
        )
    )


def compute_paid_metrics(campaign_days: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute spend, volume and efficiency metrics for paid search and paid social."""
    sum_columns = ("spend", "impressions", "click_count", "conversions", "reach_7d")
    daily_totals = campaign_days.groupBy(
        *CHANNEL_KEY, F.col("report_date").alias("day")
    ).agg(*[F.sum(name).alias(name) for name in sum_columns])
    common = {
        "spend": sum_or_zero("spend"),
        "conversions": sum_or_zero("conversions"),
        "cpa": rounded_ratio(sum_or_zero("spend"), sum_or_zero("conversions"), 6),
    }
    search = {
        **common,
        "impressions": sum_or_zero("impressions"),
        "clicks": sum_or_zero("click_count"),
    }
    social = {
        **common,
        # Reach is a seven-day count of unique users and is not additive, so use only the last day.
        "reach": sum_or_zero(
            F.when(F.col("day") == F.col("period_end"), F.col("reach_7d"))
        ),
        "ctr": rounded_ratio(sum_or_zero("click_count"), sum_or_zero("impressions"), 6),
    }
    return compute_period_metrics(
        daily_totals, periods, {PAID_SEARCH: search, PAID_SOCIAL: social}
    )


def aggregate_sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Aggregate the output of ``feeds.deduplicate_organic_sessions`` by client and day."""
    return sessions.groupBy("client_id", "day").agg(
        F.count("*").alias("session_count"),
        F.count_if("bounced").alias("bounces"),
        sum_or_zero("goal_completions").alias("goal_completions"),
    )


def compute_web_metrics(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute session count, goal completions and bounce rate for organic sessions."""
    daily_totals = aggregate_sessions_by_day(
        feeds.deduplicate_organic_sessions(sessions)
    ).withColumn("channel", F.lit(WEB))
    metrics = {
        "sessions": sum_or_zero("session_count"),
        "goal_completions": sum_or_zero("goal_completions"),
        "bounce_rate": rounded_ratio(
            sum_or_zero("bounces"), sum_or_zero("session_count"), 6
        ),
    }
    return compute_period_metrics(daily_totals, periods, {WEB: metrics})


def compute_crm_metrics(lead_changes: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute lead count, MQL rate and deal value by creation period, using current lead state."""
    daily_totals = (
        feeds.current_leads(lead_changes)
        .groupBy("client_id", business_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(F.col("stage").isin(*QUALIFIED_STAGES)).alias("qualified"),
            F.sum("deal_value").alias("deal_value"),
        )
        .withColumn("channel", F.lit(CRM))
    )
    metrics = {
        "new_leads": sum_or_zero("leads"),
        "mql_rate": rounded_ratio(sum_or_zero("qualified"), sum_or_zero("leads"), 6),
        "pipeline_value": sum_or_zero("deal_value"),
    }
    return compute_period_metrics(daily_totals, periods, {CRM: metrics})


@dataclass(frozen=True)
class Feeds:
    """The raw feeds of all channels."""

    search: DataFrame
    social: DataFrame
    sessions: DataFrame
    lead_changes: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Feeds":
        """Read all feeds from an input directory."""
        return cls(*[inputs[name] for name in FEED_TABLES.values()])

    def for_periods_ending(self, first_end: date, last_end: date) -> "Feeds":
        """Filter the feeds to the rows needed for the given periods, using predicate pushdown.

        A later version may change a lead's creation date, so lead changes are kept starting from
        the earliest change whose ``created_at`` falls in those periods.
        """
        start_date = first_end - timedelta(PERIOD_DAYS - 1)
        zone = ZoneInfo(BUSINESS_ZONE)
        start_ts = datetime.combine(start_date, time.min, zone)
        end_ts = datetime.combine(last_end, time.max, zone)
        changes_in_range = self.lead_changes.filter(
            F.col("created_at").between(start_ts, end_ts)
        )
        min_updated_at = changes_in_range.agg(F.min("updated_at")).scalar()
        return Feeds(
            self.search.filter(F.col("report_date").between(start_date, last_end)),
            self.social.filter(F.col("date_start").between(start_date, last_end)),
            self.sessions.filter(F.col("started_at").between(start_ts, end_ts)),
            self.lead_changes.filter(F.col("updated_at") >= min_updated_at),
        )

    def metric_rows(self, periods: DataFrame) -> DataFrame:
        """Compute the metrics of every channel for the given ``period_end`` values."""
        return (
            compute_paid_metrics(
                feeds.paid_campaign_days(self.search, self.social), periods
            )
            .unionByName(compute_web_metrics(self.sessions, periods))
            .unionByName(compute_crm_metrics(self.lead_changes, periods))
        )
