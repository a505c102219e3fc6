"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from squallmark.session import generate_scratch_name


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass new or changed rows to ``on_batch``, resuming from ``checkpoint``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits a scheduled job.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, _batch_id: on_batch(
                _rebind_to_session(stream_df.sparkSession, batch_df)
            )
        )
        .start()
    )


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Return the micro-batch as a DataFrame bound to the caller's session.

    A stateful stream disables adaptive query execution (AQE) in its own session. Without AQE,
    writes are not rebalanced, and every task writes a small file to every partition.
    """
    view_name = generate_scratch_name()
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
