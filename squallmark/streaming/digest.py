"""Streaming jobs for anomaly alerts and channel freshness status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squallmark.operators.digest import alerts, changes, freshness
from squallmark.operators.digest.fields import (
    CHANNEL_KEY,
    DIGEST_KEY,
    FETCH_KEY,
    PERIOD_DAYS,
)
from squallmark.operators.pruning import (
    collect_distinct_values,
    matching,
    semi_join_on_id,
)
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.warehouse import Warehouse
from squallmark.streaming.runner import start

_WEEK = timedelta(PERIOD_DAYS)


def anomaly_alerts(
    snapshots: DataFrame,
    overrides: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per run and client with anomalous metrics.

    A snapshot affects its own period and is the baseline for the period a week later. Each
    micro-batch re-evaluates both periods for its clients, which may create, update or delete alerts.
    """
    history_table = warehouse.table(tables.STREAMED_SNAPSHOTS)
    events_table = warehouse.keyed_table(tables.OPEN_ANOMALIES)
    alerts_table = warehouse.keyed_table(tables.ANOMALY_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        history_table.append_new(batch_df, distinct=True)

        batch_periods = collect_distinct_values(batch_df, "period_end")
        affected_periods = {*batch_periods, *[end + _WEEK for end in batch_periods]}
        history_df = history_table.read_partitions(
            [*affected_periods, *[end - _WEEK for end in batch_periods]]
        )
        client_history_df = semi_join_on_id(history_df, batch_df, "client_id")
        flagged_df = changes.flag_anomalies(
            changes.compute_as_of_deltas(client_history_df), overrides
        )
        is_affected = F.col("period_end").isin(affected_periods)
        period_keys_df = client_history_df.filter(is_affected).select(
            *DIGEST_KEY, "period_end"
        )
        affected_keys_df = materialize(period_keys_df.distinct())
        events_table.replace(
            affected_keys_df, changes.get_anomaly_events(flagged_df.filter(is_affected))
        )

        digest_keys_df = affected_keys_df.select(*DIGEST_KEY).distinct()
        alerts_table.replace(
            digest_keys_df,
            alerts.anomaly_alerts(events_table.read_within(digest_keys_df)),
        )

    return start(
        snapshots,
        process_batch,
        warehouse.stream_checkpoint(alerts_table.spec.name),
        trigger_interval,
    )


def channel_status(
    attempts: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest state, last success and failure count per client and channel.

    Each micro-batch reads only the partitions of its runs. For each fetch in the batch, it retracts
    the previous final attempt from the status table and applies the new one. Attempts are stored
    with the status table's revision at arrival, so a replayed batch can tell whether they have
    already been applied. A channel is recomputed from its full history only when a retry
    invalidates its last success or latest fetch.
    """
    history_table = warehouse.table(tables.STREAMED_FETCHES)
    status_table = warehouse.keyed_table(tables.CHANNEL_STATUS)

    def process_batch(batch_df: DataFrame) -> None:
        revision = status_table.revision()
        revision_col = F.lit(revision).cast("bigint")
        history_table.append_new(
            batch_df.distinct().withColumn("board_revision", revision_col)
        )
        if not revision:
            status_table.upsert(
                freshness.channel_status(
                    freshness.get_final_fetches(history_table.read())
                )
            )
            return

        history_df = history_table.read_partitions(
            collect_distinct_values(batch_df, "run_id")
        )
        matched_df = materialize(matching(history_df, batch_df, FETCH_KEY))
        old_fetches_df = freshness.get_final_fetches(
            matched_df.filter(F.col("board_revision") < revision)
        )
        new_fetches_df = freshness.get_final_fetches(matched_df)
        old_status_df = status_table.read_within(
            matched_df.select(*CHANNEL_KEY).distinct()
        )
        status_df = materialize(
            freshness.update_channel_status(
                old_status_df, old_fetches_df, new_fetches_df
            )
        )

        unresolved_df = status_df.filter("needs_history")
        if not unresolved_df.isEmpty():
            all_fetches_df = freshness.get_final_fetches(
                matching(history_table.read(), unresolved_df, CHANNEL_KEY)
            )
            resolved_df = status_df.filter(~F.col("needs_history")).drop(
                "needs_history"
            )
            status_df = resolved_df.unionByName(
                freshness.channel_status(all_fetches_df)
            )
        status_table.upsert(status_df)

    checkpoint = warehouse.stream_checkpoint(status_table.spec.name)
    return start(
        attempts.drop("error_detail"), process_batch, checkpoint, trigger_interval
    )
