"""Three-sentence narrative summary of a digest.

Sentences are rendered from fixed templates using only the digest's fields, so the output is
deterministic and every value can be traced back to the digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.wording import (
    COUNT,
    MONEY,
    format_change,
    format_metric,
    format_name,
)


def with_narrative(digests: DataFrame) -> DataFrame:
    """Add ``narrative``: one sentence each on paid results, the largest anomaly and freshness."""
    summary, anomalies, cards = map(F.col, ("summary", "anomalies", "cards"))
    sentences = (
        _describe_paid_results(summary),
        _describe_largest_anomaly(anomalies),
        _describe_freshness(cards),
    )
    return digests.withColumn("narrative", F.concat_ws(" ", *sentences))


def _describe_paid_results(summary: Column) -> Column:
    metrics_text = F.concat_ws(
        ", ",
        format_metric(
            "spend was", summary["total_spend"], MONEY, summary["spend_change"]
        ),
        format_metric(
            "conversions were",
            summary["total_conversions"],
            COUNT,
            summary["conversions_change"],
        ),
        format_metric(
            "blended CPA was", summary["blended_cpa"], MONEY, summary["cpa_change"]
        ),
    )
    return F.when(
        metrics_text != "", F.format_string("This week %s.", metrics_text)
    ).otherwise("There are no paid results to report this week.")


def _describe_largest_anomaly(anomalies: Column) -> Column:
    keyed_by_magnitude = F.transform(
        anomalies,
        lambda anomaly: F.struct(-F.abs(anomaly["rel_change"]), anomaly.alias("flag")),
    )
    largest = F.array_min(keyed_by_magnitude)["flag"]
    return F.when(
        F.size(anomalies) == 0, "No metric was flagged as unusual."
    ).otherwise(
        F.format_string(
            "The %s flagged move is %s on %s, %s.",
            F.when(F.size(anomalies) == 1, "only").otherwise("largest"),
            format_name(largest["metric"]),
            format_name(largest["channel"]),
            format_change(largest["rel_change"]),
        )
    )


def _describe_freshness(cards: Column) -> Column:
    stale_channels = F.array_join(
        F.filter(cards, lambda card: card["is_stale"])["channel"], " and "
    )
    return F.when(stale_channels == "", "All channels are up to date.").otherwise(
        F.format_string(
            "Figures for %s are stale, so read them with care.",
            format_name(stale_channels),
        )
    )
