"""Registry mapping each target table to its streaming query and source table."""

from pyspark.sql.streaming import StreamingQuery

from squallmark.jobs.weather import WeatherLoader
from squallmark.operators.weather.scoring import score
from squallmark.sources import tables
from squallmark.sources.inputs import Inputs
from squallmark.sources.warehouse import TableSpec, Warehouse
from squallmark.streaming import channels, digest, weather

# Maps each stream's target table to the name of its source table.
STREAMED_TABLES = {
    tables.DAILY_WEATHER: "weather_responses",
    tables.CURRENT_RISK: "weather_readings",
    tables.WEEKLY_RISK: "weather_readings",
    tables.ANOMALY_ALERTS: "metric_snapshots",
    tables.CHANNEL_STATUS: "channel_fetches",
    tables.WEB_PERIODS: "web_sessions",
    tables.CURRENT_LEADS: "crm_lead_changes",
}


def start_stream(
    table: TableSpec,
    inputs: Inputs,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream for ``table``. See ``runner.start`` for the trigger interval."""
    source_df = inputs.stream(STREAMED_TABLES[table])
    match table:
        case tables.DAILY_WEATHER:
            return weather.start_ingest_stream(
                source_df,
                WeatherLoader(warehouse, inputs["locations"]),
                trigger_interval,
            )
        case tables.CURRENT_RISK:
            return weather.current_risk(score(source_df), warehouse, trigger_interval)
        case tables.WEEKLY_RISK:
            return weather.weekly_risk(score(source_df), warehouse, trigger_interval)
        case tables.ANOMALY_ALERTS:
            overrides = inputs.optional("anomaly_thresholds")
            return digest.anomaly_alerts(
                source_df, overrides, warehouse, trigger_interval
            )
        case tables.CHANNEL_STATUS:
            return digest.channel_status(source_df, warehouse, trigger_interval)
        case tables.WEB_PERIODS:
            return channels.start_web_metrics_stream(
                source_df, warehouse, trigger_interval
            )
        case tables.CURRENT_LEADS:
            return channels.current_leads(source_df, warehouse, trigger_interval)
    raise KeyError(table.name)
