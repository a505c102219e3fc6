"""Weather impact analysis for paid campaign performance.

``campaign_days`` comes from ``feeds.paid_campaign_days``. ``observations`` has one scored row
per location and day, so joins do not duplicate campaign days when several runs stored the weather.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.numbers import (
    AMOUNT_TYPE,
    safe_divide,
    sum_or_zero,
    has_variation,
)
from squallmark.functions.risk import HIGH
from squallmark.operators.digest.fields import (
    CAMPAIGN_KEY,
    CHANNEL_KEY,
    PERIOD_DAYS,
    POINT_KEY,
)
from squallmark.operators.joins import lookup

RISK_INDEX_COLUMN = "campaign_risk_index"
WEATHER_FACTORS = (
    RISK_INDEX_COLUMN,
    "max_temp_c",
    "temp_variance_c",
    "precipitation_prob",
    "precipitation_mm",
    "windspeed_kmh",
)
WEATHER_COLUMNS = ("location", "fetch_date", *WEATHER_FACTORS, "risk_category")


def with_weather(
    campaign_days: DataFrame, observations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the weather factors and risk band on ``location`` and ``report_date``."""
    weather = observations.select(*WEATHER_COLUMNS).withColumnRenamed(
        "fetch_date", "report_date"
    )
    return lookup(campaign_days, weather, ["location", "report_date"], how)


def with_category(
    df: DataFrame, workspaces: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the client's business category on ``client_id``."""
    return lookup(
        df, workspaces.select("client_id", "category").dropna(), ["client_id"], how
    )


def get_target_locations(workspaces: DataFrame) -> DataFrame:
    """Return one row per client and distinct target ``location``."""
    locations = F.array_distinct(F.array_compact("target_locations"))
    return workspaces.withColumn("location", F.explode(locations)).drop(
        "target_locations"
    )


def has_conversion_rate() -> Column:
    """Check whether a campaign day has clicks and a non-negative conversion count."""
    return (F.col("click_count") > 0) & (F.col("conversions") >= 0)


def relative_rates(
    campaign_days: DataFrame, observations: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Normalize daily conversion rates by the campaign's overall rate; add weather and category.

    A campaign has one row per day, so window partition size is bounded by the number of days.
    """
    window = Window.partitionBy(*CAMPAIGN_KEY)
    clicks = F.col("click_count").cast("double")
    conversions = F.col("conversions").cast("double")
    # Use a single division so that equal fractions produce the same double.
    rate = safe_divide(
        conversions * F.sum(clicks).over(window),
        clicks * F.sum(conversions).over(window),
    )
    rates = campaign_days.filter(has_conversion_rate()).withColumn(
        "relative_rate", rate
    )
    valid_rates = rates.filter(F.isnotnull("relative_rate"))
    return with_weather(with_category(valid_rates, workspaces), observations)


def performance_by_risk_band(
    campaign_days: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate paid performance by client, channel and risk band (UNKNOWN if missing)."""
    risk_band = F.coalesce("risk_category", F.lit("UNKNOWN")).alias("risk_category")
    spend = sum_or_zero("spend")
    clicks = sum_or_zero("click_count")
    conversions = sum_or_zero("conversions")
    return (
        with_weather(campaign_days, observations, "left")
        .groupBy(*CHANNEL_KEY, risk_band)
        .agg(
            F.count("*").alias("campaign_days"),
            spend.cast(AMOUNT_TYPE).alias("spend"),
            clicks.alias("click_count"),
            conversions.alias("conversions"),
            safe_divide(spend, conversions).alias("cpa"),
            safe_divide(conversions, clicks).alias("conversion_rate"),
        )
    )


def compute_factor_correlations(rates: DataFrame) -> DataFrame:
    """Compute each weather factor's Pearson correlation with ``relative_rate``, per category."""

    def build_correlation(factor: str) -> Column:
        rate = F.when(F.isnotnull(factor), F.col("relative_rate"))
        pearson = safe_divide(
            F.covar_pop(factor, rate), F.stddev_pop(factor) * F.stddev_pop(rate)
        )
        return F.struct(
            F.lit(factor).alias("factor"),
            F.count(factor).alias("pairs"),
            F.when(has_variation(factor) & has_variation(rate), pearson).alias(
                "correlation"
            ),
        )

    return (
        rates.groupBy("category")
        .agg(F.array(*map(build_correlation, WEATHER_FACTORS)).alias("factors"))
        .select("category", F.inline("factors"))
        .filter(F.col("pairs") > 0)
    )


def extreme_day_performance(
    campaign_days: DataFrame, observations: DataFrame, num_days: int = 3
) -> DataFrame:
    """Compare each campaign's conversion rate on its ``num_days`` highest- and lowest-risk days."""
    valid_days = campaign_days.filter(
        (F.col("click_count") > 0) & F.isnotnull("conversions")
    )
    window = Window.partitionBy(*CAMPAIGN_KEY)
    ranks = {
        "worst": F.row_number().over(
            window.orderBy(F.desc(RISK_INDEX_COLUMN), "report_date")
        ),
        "best": F.row_number().over(window.orderBy(RISK_INDEX_COLUMN, "report_date")),
    }

    def when_top_n(rank_col: str, value: Column) -> Column:
        return F.when(F.col(rank_col) <= num_days, value)

    def collect_dates(rank_col: str) -> Column:
        return F.sort_array(
            F.collect_list(when_top_n(rank_col, F.struct(rank_col, "report_date")))
        )["report_date"]

    def compute_rate(rank_col: str) -> Column:
        return safe_divide(
            F.sum(when_top_n(rank_col, F.col("conversions"))),
            F.sum(when_top_n(rank_col, F.col("click_count"))),
        )

    return (
        with_weather(valid_days, observations)
        .filter(F.isnotnull(RISK_INDEX_COLUMN))
        .withColumns(ranks)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("scored_days"),
            collect_dates("worst").alias("worst_dates"),
            collect_dates("best").alias("best_dates"),
            compute_rate("worst").alias("worst_rate"),
            compute_rate("best").alias("best_rate"),
            (compute_rate("worst") < compute_rate("best")).alias("dipped"),
        )
        .filter(F.col("scored_days") >= 2 * num_days)
    )


def spend_at_risk(
    workspaces: DataFrame,
    campaign_days: DataFrame,
    observations: DataFrame,
    as_of: date,
) -> DataFrame:
    """Project last week's spend onto next week's high-risk days, per client and target location."""
    one_week = timedelta(PERIOD_DAYS)
    one_day = timedelta(1)
    is_high_risk = F.col("risk_category") == HIGH
    forecast = (
        observations.filter(
            F.col("fetch_date").between(as_of, as_of + one_week - one_day)
        )
        .groupBy("location")
        .agg(
            F.count(RISK_INDEX_COLUMN).alias("scored_days"),
            F.count_if(is_high_risk).alias("high_days"),
            F.min(F.when(is_high_risk, F.col("fetch_date"))).alias("first_high_date"),
        )
    )
    last_week_spend = (
        campaign_days.filter(
            F.col("report_date").between(as_of - one_week, as_of - one_day)
        )
        .groupBy("client_id", "location")
        .agg(F.sum("spend").alias("spend"))
    )
    location_spend = get_target_locations(workspaces).join(
        last_week_spend, ["client_id", "location"], "left"
    )
    spend = F.coalesce("spend", F.lit(0)).cast(AMOUNT_TYPE)
    return (
        lookup(location_spend, forecast, ["location"], "left")
        .fillna(0, ["scored_days", "high_days"])
        .select(
            "client_id",
            "location",
            "scored_days",
            "high_days",
            "first_high_date",
            spend.alias("last_week_spend"),
            safe_divide(spend * F.col("high_days"), F.lit(PERIOD_DAYS)).alias(
                "exposed_spend"
            ),
        )
    )


def anomaly_weather_context(
    flags: DataFrame, campaign_days: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add current- and prior-week spend-weighted risk to each conversions or CPA anomaly.

    Spend is pre-aggregated by client, channel and day. The anomalies are then unioned with those
    daily rows, and each of the two weeks is aggregated with a range window.
    """
    spend = F.col("spend").cast("double")
    daily_exposure = (
        with_weather(campaign_days.filter(F.col("spend") > 0), observations)
        .filter(F.isnotnull(RISK_INDEX_COLUMN))
        .groupBy(*CHANNEL_KEY, F.col("report_date").alias("period_end"))
        .agg(
            F.count("*").alias("campaigns"),
            F.sum(spend).alias("spend"),
            F.sum(spend * F.col(RISK_INDEX_COLUMN)).alias("risk_times_spend"),
        )
    )
    anomalies = flags.filter(
        F.col("is_anomaly") & F.col("metric").isin("conversions", "cpa")
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy(F.unix_date("period_end"))

    def build_weekly_columns(prefix: str, offset_days: int) -> list[Column]:
        window = channel_window.rangeBetween(
            1 - PERIOD_DAYS - offset_days, -offset_days
        )
        count = F.coalesce(F.sum("campaigns").over(window), F.lit(0))
        risk = safe_divide(
            F.sum("risk_times_spend").over(window), F.sum("spend").over(window)
        )
        return [count.alias(f"{prefix}exposures"), risk.alias(f"{prefix}weighted_risk")]

    return (
        anomalies.select(*POINT_KEY, "rel_change")
        .unionByName(daily_exposure, allowMissingColumns=True)
        .select(
            *POINT_KEY,
            "rel_change",
            *build_weekly_columns("", 0),
            *build_weekly_columns("prior_", PERIOD_DAYS),
        )
        .filter(F.isnotnull("metric"))
    )
