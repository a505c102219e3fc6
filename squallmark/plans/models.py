"""Plans for model calibration and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallmark.operators.campaigns import weather_impact
from squallmark.operators.digest.changes import flag_anomalies
from squallmark.operators.models import (
    allocation,
    conversions,
    thresholds,
    weather_effects,
)
from squallmark.operators.models.expected_ranges import compute_expected_ranges
from squallmark.plans.channels import paid_campaign_days
from squallmark.plans.defaults import (
    FORECAST_TRAINED_THROUGH,
    RANGES_TRAINED_THROUGH,
    REPORT_DAY,
)
from squallmark.plans.metrics import wow_deltas
from squallmark.plans.weather_reports import latest_observations
from squallmark.sources.inputs import Folder, Inputs


def _load_model_inputs(
    spark: SparkSession, folder: Folder
) -> tuple[DataFrame, DataFrame, DataFrame]:
    workspaces = Inputs(spark, folder)["workspaces"]
    return (
        paid_campaign_days(spark, folder),
        latest_observations(spark, folder),
        workspaces,
    )


def threshold_calibration(spark: SparkSession, folder: Folder) -> DataFrame:
    """Propose an anomaly threshold per client and metric from its typical weekly variation."""
    return thresholds.calibrate_thresholds(wow_deltas(spark, folder))


def threshold_backtest(
    spark: SparkSession, folder: Folder, train_through: date = RANGES_TRAINED_THROUGH
) -> DataFrame:
    """Compare alerts from the proposed thresholds with actual alerts after the training cutoff."""
    flags = flag_anomalies(
        wow_deltas(spark, folder), Inputs(spark, folder)["anomaly_thresholds"]
    )
    return thresholds.backtest_thresholds(flags, train_through)


def learned_anomaly_detector(
    spark: SparkSession, folder: Folder, train_through: date = RANGES_TRAINED_THROUGH
) -> DataFrame:
    """Flag anomalies after the training cutoff using ranges learned from each metric's history."""
    return compute_expected_ranges(wow_deltas(spark, folder), train_through)


def risk_band_lift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the conversion rate lift of each risk band per client category."""
    campaign_days, observations, workspaces = _load_model_inputs(spark, folder)
    campaign_days = weather_impact.with_category(campaign_days, workspaces)
    return weather_effects.estimate_risk_band_lift(
        weather_impact.with_weather(campaign_days, observations)
    )


def risk_weight_calibration(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fit the risk index weights that best explain each category's lost conversions."""
    rates = weather_impact.relative_rates(*_load_model_inputs(spark, folder))
    return weather_effects.calibrate_weights(rates)


def client_risk_outlook(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Forecast the coming week's risk per client location using its category's fitted weights."""
    _, observations, workspaces = _load_model_inputs(spark, folder)
    weights = risk_weight_calibration(spark, folder)
    return weather_effects.forecast_client_risk(
        workspaces, observations, weights, as_of
    )


def spend_response_curves(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fit a response curve of clicks against daily spend for each campaign."""
    return conversions.fit_spend_response_curves(paid_campaign_days(spark, folder))


def conversion_forecast(
    spark: SparkSession, folder: Folder, train_through: date = FORECAST_TRAINED_THROUGH
) -> DataFrame:
    """Predict daily conversions from spend and weather for dates after the training cutoff."""
    return conversions.backtest(
        conversions.build_model_dataset(*_load_model_inputs(spark, folder)),
        train_through,
    )


def budget_suggestions(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Suggest how to allocate each client's budget for next week across channels and locations."""
    return allocation.suggest_budgets(*_load_model_inputs(spark, folder), as_of)
