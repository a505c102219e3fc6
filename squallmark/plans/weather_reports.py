"""Reports on the stored weather history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from squallmark.operators.weather import history, reports, requests
from squallmark.operators.weather.fields import SCORE_COLUMNS
from squallmark.operators.weather.scoring import score, with_finite_measures
from squallmark.plans.defaults import HISTORY_START, REPORT_DAY
from squallmark.sources.inputs import Folder, Inputs


def _load_readings(spark: SparkSession, folder: Folder) -> DataFrame:
    return Inputs(spark, folder)["weather_readings"]


def risk_score(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every reading with its temperature range and midpoint, risk index and risk band."""
    return score(_load_readings(spark, folder)).select(
        "pipeline_run_id",
        "location",
        "fetch_date",
        "max_temp_c",
        "min_temp_c",
        "precipitation_prob",
        "windspeed_kmh",
        *SCORE_COLUMNS,
    )


def weekly_risk_summary(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Summarize campaign risk, temperature and rain per location and week for the last 30 days."""
    return reports.weekly_risk_summary(score(_load_readings(spark, folder)), as_of)


def risk_ranking(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank all locations by this week's mean risk."""
    return reports.risk_ranking(score(_load_readings(spark, folder)), as_of)


def risk_trend(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the last 14 days of readings with a moving average and row-over-row delta."""
    return reports.risk_trend(score(_load_readings(spark, folder)), as_of)


def extreme_days(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each location's three highest-risk and three lowest-risk days of the last 30."""
    return reports.extreme_days(score(_load_readings(spark, folder)), as_of)


def heat_stress(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute each location's share of hot days in the last 30 and recommend a campaign mix."""
    return reports.heat_stress(
        with_finite_measures(_load_readings(spark, folder)), as_of
    )


def run_audit(spark: SparkSession, folder: Folder, runs: int = 10) -> DataFrame:
    """Audit coverage and null rates for the latest weather runs."""
    return reports.run_audit(
        score(reports.filter_latest_runs(_load_readings(spark, folder), runs))
    )


def risk_quantiles_approx(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute approximate median and tail risk quantiles over each location's full history."""
    return reports.compute_risk_quantiles(score(_load_readings(spark, folder)))


def latest_observations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the latest scored record for each location and date."""
    return history.latest_observations(_load_readings(spark, folder))


def missing_dates(
    spark: SparkSession,
    folder: Folder,
    first: date = HISTORY_START,
    last: date = REPORT_DAY,
) -> DataFrame:
    """Find the dates that still need to be fetched for each configured location."""
    inputs = Inputs(spark, folder)
    return history.missing_dates(
        inputs["locations"], inputs["weather_readings"], first, last
    )


def backfill_requests(
    spark: SparkSession,
    folder: Folder,
    first: date = HISTORY_START,
    last: date = REPORT_DAY,
) -> DataFrame:
    """Build requests to backfill gaps in the history, skipping locations that have no gaps."""
    inputs = Inputs(spark, folder)
    gaps = history.find_gaps(
        inputs["locations"], inputs["weather_readings"], first, last
    )
    return requests.build_backfill_requests(gaps)


def duplicate_load_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the refreshes, reloads and exact duplicates in each day's stored weather rows."""
    return history.duplicate_load_audit(_load_readings(spark, folder))


def forecast_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute risk forecast error against the final score per location and lead time in days."""
    return history.forecast_drift(score(_load_readings(spark, folder)))


def high_risk_spells(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find streaks of consecutive high-risk days, when outdoor spend should be reduced."""
    return history.high_risk_spells(latest_observations(spark, folder))
