"""Streaming ingestion of weather API responses and streaming aggregations of the readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squallmark.functions.dates import week_start
from squallmark.functions.numbers import rounded_mean, rounded_sum
from squallmark.functions.risk import HIGH, LOW, MEDIUM
from squallmark.jobs.weather import Quarantine, WeatherLoader
from squallmark.operators.versions import get_earliest_per_key
from squallmark.operators.weather import requests, verdicts
from squallmark.operators.weather.fields import DAY_KEY, RESPONSE_KEY, VERSION_ORDER
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.warehouse import Warehouse
from squallmark.streaming.runner import start


def start_ingest_stream(
    responses: DataFrame, loader: WeatherLoader, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load or quarantine each successful response as it arrives.

    A request's attempts may arrive out of order and in different micro-batches, so each is
    validated independently. The first row loaded for a run, location and day is kept.
    """
    quarantine = Quarantine(loader.warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = get_earliest_per_key(batch_df, RESPONSE_KEY, ["received_at"])
        validated_df = materialize(
            verdicts.validate_responses(deduplicated_df, loader.settings)
        )
        quarantine.add(validated_df)
        loader.facts.append_new(loader.fact_rows_once(validated_df))

    checkpoint = loader.warehouse.stream_checkpoint(loader.facts.spec.name)
    return start(
        responses.filter(requests.is_successful_response()),
        process_batch,
        checkpoint,
        trigger_interval,
    )


def _latest_reading(*value_cols: str, where: Column | None = None) -> Column:
    """Build an aggregate that returns the latest reading's version columns and ``value_cols``."""
    reading = F.struct(*VERSION_ORDER, *value_cols)
    return F.max(reading if where is None else F.when(where, reading))


def current_risk(
    facts: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest risk per location and day, and the time it was first rated high.

    Max and min are unaffected by ordering and duplicates, so the state is one row per key.
    """
    table = warehouse.keyed_table(tables.CURRENT_RISK)
    rated_high_at = F.when(F.col("risk_category") == HIGH, F.col("ingested_at"))
    daily_df = facts.groupBy(*DAY_KEY).agg(
        _latest_reading("campaign_risk_index", "risk_category").alias("newest"),
        F.min(rated_high_at).alias("first_high_at"),
    )
    updates_df = daily_df.select(*DAY_KEY, "newest.*", "first_high_at")
    return start(
        updates_df,
        table.upsert,
        warehouse.stream_checkpoint(table.spec.name),
        trigger_interval,
    )


def weekly_risk(
    facts: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a risk summary per location and week, counting each day once.

    A week's state holds the latest reading for each weekday. A revised reading overwrites the
    previous one, so no retractions are needed.
    """
    table = warehouse.keyed_table(tables.WEEKLY_RISK)
    value_cols = ("campaign_risk_index", "risk_category", "precipitation_mm")
    weekday_aggs = [
        _latest_reading(*value_cols, where=F.weekday("fetch_date") == weekday)
        for weekday in range(7)
    ]
    weekly_df = facts.groupBy(
        "location", week_start("fetch_date").alias("week_start")
    ).agg(F.array_compact(F.array(*weekday_aggs)).alias("days"))

    def process_batch(batch_df: DataFrame) -> None:
        risk_category = F.col("risk_category")
        table.upsert(
            batch_df.select("location", "week_start", F.inline("days"))
            .groupBy("location", "week_start")
            .agg(
                F.count("*").alias("day_count"),
                F.count_if(risk_category == HIGH).alias("high_days"),
                F.count_if(risk_category == MEDIUM).alias("medium_days"),
                F.count_if(risk_category == LOW).alias("low_days"),
                F.count_if(risk_category.isNull()).alias("unscored_days"),
                rounded_mean("campaign_risk_index", 3).alias("avg_risk_score"),
                rounded_sum("precipitation_mm", 1).alias("total_rainfall_mm"),
            )
        )

    return start(
        weekly_df,
        process_batch,
        warehouse.stream_checkpoint(table.spec.name),
        trigger_interval,
    )
