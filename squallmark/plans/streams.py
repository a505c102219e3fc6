"""Plans that run each streaming query over all data available in the input folder."""

from pyspark.sql import DataFrame, SparkSession

from squallmark.sources import tables
from squallmark.sources.inputs import Inputs
from squallmark.sources.warehouse import TableSpec, Warehouse
from squallmark.streaming.catalogue import start_stream


def _run_stream_to_completion(
    spark: SparkSession, folder: str, table: TableSpec
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start_stream(table, Inputs(spark, folder), warehouse).awaitTermination()
    return warehouse


def _run_stream_and_read(
    spark: SparkSession, folder: str, table: TableSpec
) -> DataFrame:
    return _run_stream_to_completion(spark, folder, table).keyed_table(table).read()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing log as a stream and return the fact table."""
    return (
        _run_stream_to_completion(spark, folder, tables.DAILY_WEATHER)
        .table(tables.DAILY_WEATHER)
        .read()
    )


def stream_latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current risk per location and date, maintained from the readings stream."""
    return _run_stream_and_read(spark, folder, tables.CURRENT_RISK)


def stream_weekly_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly risk summary, updated as forecasts are revised."""
    return _run_stream_and_read(spark, folder, tables.WEEKLY_RISK)


def stream_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per run and client, maintained from the snapshot stream."""
    return _run_stream_and_read(spark, folder, tables.ANOMALY_ALERTS)


def stream_channel_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel freshness statuses, maintained from the stream of fetch attempts."""
    return _run_stream_and_read(spark, folder, tables.CHANNEL_STATUS)


def stream_web_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the session stream into organic web metrics over sliding seven-day windows."""
    return _run_stream_and_read(spark, folder, tables.WEB_PERIODS)


def stream_lead_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert leads from the CRM change stream and return their current state."""
    return _run_stream_and_read(spark, folder, tables.CURRENT_LEADS)
