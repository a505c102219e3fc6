"""Portfolio health rankings and peer benchmarks across all current clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallmark.functions.numbers import safe_divide
from squallmark.operators.digest.cards import build_summary_bar
from squallmark.operators.digest.changes import value_unless_stale, get_latest_snapshots
from squallmark.operators.digest.fields import POINT_KEY
from squallmark.operators.joins import lookup
from squallmark.operators.ordered import compute_rank_counts, with_rank
from squallmark.session import materialize

# Metrics that do not depend on a client's size, and so can be compared between clients.
COMPARABLE_METRICS = ("cpa", "ctr", "bounce_rate", "mql_rate")
_PEER_KEY = ("category", "channel", "metric", "period_end")


def portfolio_health(
    workspaces: DataFrame, views: DataFrame, events: DataFrame
) -> DataFrame:
    """Rank clients by anomaly count, then stale card count, using one run's views and events."""
    client_summaries = views.groupBy("client_id").agg(
        build_summary_bar().alias("summary"),
        F.count("card").alias("card_count"),
        F.count_if("card.is_stale").alias("stale_cards"),
    )
    anomaly_counts = events.groupBy("client_id").agg(
        F.count("*").alias("anomaly_count")
    )
    count_cols = ["card_count", "stale_cards", "anomaly_count"]
    clients = (
        workspaces.join(client_summaries, "client_id", "left")
        .join(anomaly_counts, "client_id", "left")
        .fillna(0, count_cols)
        .select(
            "client_id",
            "category",
            "summary.total_spend",
            "summary.spend_change",
            "summary.blended_cpa",
            *count_cols,
        )
    )
    return with_rank(
        clients, [-F.col("anomaly_count"), -F.col("stale_cards")], "attention_rank"
    )


def peer_benchmarks(
    workspaces: DataFrame,
    snapshots: DataFrame,
    metrics: Sequence[str] = COMPARABLE_METRICS,
) -> DataFrame:
    """Return each non-stale value with its client category's exact median and its percent rank.

    Categories can be heavily skewed, so ranks are counted in range partitions to avoid processing
    a whole category in a single task.
    """
    categories = workspaces.select("client_id", "category").dropna()
    points = get_latest_snapshots(snapshots.filter(F.col("metric").isin(*metrics)))
    fresh_points = points.filter(value_unless_stale().isNotNull()).select(
        *POINT_KEY, "value"
    )
    values = materialize(lookup(fresh_points, categories, ["client_id"]))

    peer_counts = values.groupBy(*_PEER_KEY).agg(F.count("*").alias("peer_count"))
    rank_counts = lookup(
        compute_rank_counts(values, _PEER_KEY, ["value"]), peer_counts, _PEER_KEY
    )
    count_below = F.col("below")
    midpoint = F.col("peer_count") / 2
    medians = (
        rank_counts.filter(midpoint.between(count_below, count_below + F.col("tied")))
        .groupBy(*_PEER_KEY)
        .agg(F.avg("value").cast("double").alias("peer_median"))
    )
    return lookup(
        lookup(values, rank_counts, [*_PEER_KEY, "value"]), medians, _PEER_KEY
    ).select(
        *POINT_KEY,
        "category",
        "value",
        "peer_count",
        "peer_median",
        safe_divide(count_below, F.col("peer_count") - 1).alias("share_below"),
    )
