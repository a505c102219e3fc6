"""Streaming queries over the web and CRM feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squallmark.functions.numbers import safe_divide
from squallmark.operators.digest import adapters, feeds
from squallmark.operators.digest.fields import PERIOD_DAYS
from squallmark.operators.pruning import collect_distinct_values, matching
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.warehouse import Warehouse
from squallmark.streaming.runner import start


def start_web_metrics_stream(
    sessions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain organic session, bounce and goal counts per client and sliding seven-day period.

    Sessions are stored partitioned by day, so duplicates are detected however late they arrive.
    Each micro-batch recomputes the daily totals for the affected clients and days, then
    re-aggregates the periods containing those days.
    """
    sessions_table = warehouse.table(tables.ORGANIC_SESSIONS)
    daily_table = warehouse.keyed_table(tables.WEB_DAYS)
    period_table = warehouse.keyed_table(tables.WEB_PERIODS)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        dates = collect_distinct_values(batch_df, "day")
        if not dates:
            return
        sessions_table.append_new(batch_df)

        affected_keys = materialize(batch_df.select(*daily_table.spec.keys).distinct())
        affected_sessions = matching(
            sessions_table.read_partitions(dates), affected_keys, daily_table.spec.keys
        )
        daily_table.upsert(adapters.aggregate_sessions_by_day(affected_sessions))

        deltas = [timedelta(offset) for offset in range(1 - PERIOD_DAYS, PERIOD_DAYS)]
        daily_totals = daily_table.read(
            F.col("day").isin({day + delta for day in dates for delta in deltas})
        )
        period_totals = (
            adapters.explode_to_periods(
                matching(daily_totals, affected_keys, ["client_id"])
            )
            .transform(
                matching,
                adapters.explode_to_periods(affected_keys),
                period_table.spec.keys,
            )
            .groupBy(*period_table.spec.keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in daily_table.columns
                    if name not in daily_table.spec.keys
                ]
            )
        )
        period_table.upsert(
            period_totals.withColumn(
                "bounce_rate", safe_divide("bounces", "session_count")
            )
        )

    checkpoint = warehouse.stream_checkpoint(period_table.spec.name)
    return start(
        feeds.filter_organic_sessions(sessions),
        process_batch,
        checkpoint,
        trigger_interval,
    )


def current_leads(
    changes: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply CDC inserts, updates and deletes to the current leads table.

    Deleted leads stay in the state store as tombstones, so an older version that arrives late
    cannot reinsert them.
    """
    table = warehouse.keyed_table(tables.CURRENT_LEADS)
    value_cols = [name for name in changes.columns if name != "lead_id"]
    latest_df = (
        changes.groupBy("lead_id")
        .agg(F.max_by(F.struct(*value_cols), "updated_at").alias("version"))
        .select("lead_id", "version.*")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, remove_if=F.col("is_deleted"))

    return start(
        latest_df,
        upsert_batch,
        warehouse.stream_checkpoint(table.spec.name),
        trigger_interval,
    )
