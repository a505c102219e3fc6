"""Channel feeds normalized to common schemas, and connector health reports."""

from pyspark.sql import DataFrame, SparkSession

from squallmark.operators.digest import adapters, feeds, freshness
from squallmark.sources.inputs import Folder, Inputs


def _load_final_fetches(spark: SparkSession, folder: Folder) -> DataFrame:
    return freshness.get_final_fetches(Inputs(spark, folder)["channel_fetches"])


def paid_campaign_days(spark: SparkSession, folder: Folder) -> DataFrame:
    """Normalize both ad feeds to one schema, keeping the latest export per campaign and day."""
    inputs = Inputs(spark, folder)
    return feeds.paid_campaign_days(
        inputs["paid_search_feed"], inputs["paid_social_feed"]
    )


def paid_period_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute seven-day advertising metrics per client for every period in the run calendar."""
    periods = Inputs(spark, folder)["digest_runs"]
    return adapters.compute_paid_metrics(paid_campaign_days(spark, folder), periods)


def web_period_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute seven-day organic web metrics per client for every period in the run calendar."""
    inputs = Inputs(spark, folder)
    return adapters.compute_web_metrics(inputs["web_sessions"], inputs["digest_runs"])


def crm_period_metrics(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute seven-day lead metrics per client for every period in the run calendar."""
    inputs = Inputs(spark, folder)
    return adapters.compute_crm_metrics(
        inputs["crm_lead_changes"], inputs["digest_runs"]
    )


def channel_freshness(spark: SparkSession, folder: Folder) -> DataFrame:
    """Classify each fetch as fresh, late, partial or failed, and add the channel's last success."""
    return freshness.with_last_success(_load_final_fetches(spark, folder))


def channel_outages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group consecutive failed fetches into outages per client and channel, with cause and recovery."""
    return freshness.find_outages(_load_final_fetches(spark, folder))


def platform_incidents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find runs with a platform-wide outage, as opposed to individual client connection failures."""
    return freshness.platform_incidents(_load_final_fetches(spark, folder))


def fetch_delay_quantiles_approx(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute approximate fetch delay quantiles per platform and week."""
    return freshness.compute_delay_quantiles(_load_final_fetches(spark, folder))
