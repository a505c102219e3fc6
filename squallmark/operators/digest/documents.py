"""Convert digests to and from the JSON documents used by chat messages and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squallmark.operators.digest.fields import DIGEST_KEY

DOCUMENT_SCHEMA = """
    run_id string, client_id bigint, period_end date,
    summary struct<
        total_spend: decimal(24,6), total_conversions: decimal(24,6), blended_cpa: double,
        spend_change: double, conversions_change: double, cpa_change: double, is_stale: boolean>,
    cards array<struct<
        channel: string, is_stale: boolean,
        metrics: array<struct<
            metric: string, value: decimal(24,6), rel_change: double, is_anomaly: boolean,
            fetched_at: timestamp>>>>,
    anomalies array<struct<channel: string, metric: string, rel_change: double>>,
    narrative string"""

# By default, Spark truncates timestamps to milliseconds and writes them in the session time zone.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_documents(digests: DataFrame) -> DataFrame:
    """Serialize each digest to a JSON ``document`` column, keyed by run and client."""
    return digests.select(
        *DIGEST_KEY, F.to_json(F.struct("*"), _JSON_OPTIONS).alias("document")
    )


def from_documents(documents: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse JSON ``documents`` into digests. Parsing only selected ``fields`` is much faster.

    ``narrative`` is null if none has been added.
    """
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    read_schema = StructType([schema[name] for name in fields]) if fields else schema
    return documents.select(
        F.from_json("document", read_schema).alias("digest")
    ).select("digest.*")
