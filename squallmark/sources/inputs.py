"""Input table readers. Each table is one file or directory, read with an explicit schema."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from squallmark.errors import MissingTableError

log = logging.getLogger(__name__)

# CSV and JSON tables are often edited by hand, so fail on malformed values instead of nulling them.
_READ_OPTIONS_BY_FORMAT = {
    "parquet": {},
    "csv": {"header": True, "enforceSchema": False, "escape": '"', "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}

SCHEMAS = {
    "locations": "location string, latitude double, longitude double",
    "weather_responses": """
        pipeline_run_id string, location string, attempt int, received_at timestamp,
        status int, error string, body string""",
    "weather_readings": """
        fetch_date date, location string, country string, latitude double, longitude double,
        max_temp_c double, min_temp_c double, precipitation_mm double, precipitation_prob double,
        windspeed_kmh double, weathercode double, pipeline_run_id string, ingested_at timestamp""",
    "workspaces": """
        client_id bigint, client_name string, category string, monthly_budget decimal(14,2),
        channels array<string>, target_locations array<string>""",
    "paid_search_feed": """
        campaign_id bigint, client_id bigint, location string, report_date date,
        cost_micros bigint, impressions bigint, click_count bigint, conversions bigint,
        exported_at timestamp""",
    "paid_social_feed": """
        campaign_id bigint, client_id bigint, location string, date_start date, spend string,
        impressions bigint, reach_7d bigint,
        actions array<struct<action_type: string, action_count: bigint>>, exported_at timestamp""",
    "web_sessions": """
        session_id bigint, client_id bigint, visitor_id bigint, started_at timestamp,
        received_at timestamp, medium string, landing_page string, bounced boolean,
        goal_completions int""",
    "crm_lead_changes": """
        lead_id bigint, client_id bigint, created_at timestamp, updated_at timestamp,
        stage string, deal_value decimal(14,2), is_deleted boolean""",
    "digest_runs": "run_id string, period_end date, started_at timestamp, completed_at timestamp",
    "channel_fetches": """
        run_id string, client_id bigint, channel string, attempt int, scheduled_at timestamp,
        fetched_at timestamp, outcome string, error string, error_detail string""",
    "metric_snapshots": """
        run_id string, client_id bigint, channel string, metric string, value decimal(24,6),
        period_start date, period_end date, fetched_at timestamp, is_stale boolean""",
    "anomaly_thresholds": "metric string, client_id bigint, threshold decimal(6,4)",
}

# (name, latitude, longitude) of the locations used when no locations table is provided.
_DEFAULT_LOCATIONS = [
    ("Mumbai", 19.0760, 72.8777),
    ("Delhi", 28.6139, 77.2090),
    ("Bangalore", 12.9716, 77.5946),
    ("Chennai", 13.0827, 80.2707),
    ("Kolkata", 22.5726, 88.3639),
]


def get_default_locations(spark: SparkSession) -> DataFrame:
    """Return the five default Indian cities with the ``locations`` schema."""
    return spark.createDataFrame(_DEFAULT_LOCATIONS, SCHEMAS["locations"])


@dataclass(frozen=True)
class InputOverlay:
    """An input folder where the DataFrames in ``tables`` override tables of the same name."""

    folder: str
    tables: Mapping[str, DataFrame]

    def __str__(self) -> str:
        return self.folder


Folder = str | InputOverlay


@dataclass(frozen=True)
class Inputs:
    """Reads tables from ``<folder>/<name>.parquet``, falling back to ``.csv``, then ``.json``."""

    spark: SparkSession
    folder: Folder

    def __getitem__(self, name: str) -> DataFrame:
        if isinstance(self.folder, InputOverlay) and name in self.folder.tables:
            return self.folder.tables[name]
        return self._read(name, _READ_OPTIONS_BY_FORMAT)

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, such as a history table. Return an empty DataFrame if missing."""
        try:
            return self[name]
        except MissingTableError as error:
            log.warning("%s Taking it as empty.", error)
            return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def stream(self, name: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Stream the table's Parquet files, reading about ``batch_bytes`` per micro-batch."""
        # Fail fast on a missing table; the stream would otherwise silently read nothing.
        self._read(name, ["parquet"])
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # A file stream requires a directory or a glob; this glob also matches a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    def _read(self, name: str, formats: Iterable[str]) -> DataFrame:
        for fmt in formats:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                .format(fmt)
                .options(**_READ_OPTIONS_BY_FORMAT[fmt])
            )
            try:
                return reader.load(f"{self.folder}/{name}.{fmt}")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        raise MissingTableError(f"{self.folder} has no table {name}.")
