"""Chat messages for a digest run. Messages report facts and never recommend actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import business_date
from squallmark.functions.wording import (
    ANY_METRIC,
    COUNT,
    MONEY,
    format_change,
    format_metric,
    parenthesize,
    format_name,
)
from squallmark.operators.digest.fields import DIGEST_KEY
from squallmark.operators.digest.freshness import has_failed
from squallmark.operators.joins import lookup

MISSED = "missed"

_MISSED_REASONS = {
    "no_run": "no run was started",
    "run_incomplete": "its run stopped early",
    "no_data": "no channel delivered data",
}


def build_chat_messages(
    digests: DataFrame, fetches: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Build the ``text`` for each applicable message ``kind`` of a current client's digest.

    A ``digest`` message is always emitted. An ``anomaly_alert`` is added if a metric was flagged,
    and a ``channel_alert`` if a fetch failed. Alerts are separate messages so that they stand out.
    """
    failure_text = F.concat_ws(
        " ", format_name(F.col("channel")), parenthesize(F.col("error"))
    )
    failures = (
        fetches.filter(has_failed())
        .groupBy(*DIGEST_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_list(failure_text)), ", ").alias(
                "failures"
            )
        )
    )
    texts = {
        "digest": F.concat_ws(
            "\n",
            "title",
            _format_summary_line(F.col("summary")),
            F.concat(F.lit("Flagged: "), "moves"),
            F.transform("cards", _format_card_line),
        ),
        "anomaly_alert": F.concat("title", F.lit("\nUnusual movement: "), "moves"),
        "channel_alert": F.concat(
            "title", F.lit("\nCould not be fetched: "), "failures"
        ),
    }
    text_by_kind = F.map_from_arrays(F.lit(list(texts)), F.array(*texts.values()))
    return (
        _with_title(digests, workspaces)
        .join(failures, list(DIGEST_KEY), "left")
        .withColumn("moves", _moves(F.col("anomalies")))
        .select(*DIGEST_KEY, F.explode(text_by_kind).alias("kind", "text"))
        .filter(F.isnotnull("text"))
    )


def missed_day_id() -> Column:
    """Return a synthetic run ID for missed-day messages, which have no associated run."""
    return F.concat(F.lit(f"{MISSED}-"), "period_end")


def build_missed_day_messages(
    missed_digests: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Build a ``missed`` message for each row returned by ``runs.missed_digests``."""
    text_by_reason = F.map_from_arrays(
        F.lit(list(_MISSED_REASONS)), F.lit(list(_MISSED_REASONS.values()))
    )
    text = F.concat_ws(
        "\n",
        "title",
        F.concat(
            F.lit("The digest did not complete: "), text_by_reason[F.col("reason")]
        ),
        F.concat(
            F.lit("The last one before it is for the week ending "), "last_served"
        ),
    )
    return _with_title(missed_digests, workspaces).select(
        missed_day_id().alias("run_id"),
        "client_id",
        F.lit(MISSED).alias("kind"),
        text.alias("text"),
    )


def _with_title(df: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Filter to current clients and add a ``title`` with the client name and period."""
    display_name = F.coalesce(
        F.trim("client_name"), F.concat(F.lit("Client "), "client_id")
    )
    joined = lookup(
        df, workspaces.select("client_id", display_name.alias("name")), ["client_id"]
    )
    return joined.withColumn(
        "title", F.concat("name", F.lit(", week ending "), "period_end")
    )


def _format_summary_line(summary: Column) -> Column:
    spend = summary["total_spend"]
    conversions = summary["total_conversions"]
    metrics_text = F.concat_ws(
        ", ",
        format_metric("spend", spend, MONEY, summary["spend_change"]),
        format_metric("conversions", conversions, COUNT, summary["conversions_change"]),
        format_metric(
            "blended CPA", summary["blended_cpa"], MONEY, summary["cpa_change"]
        ),
    )
    label = F.when(summary["is_stale"], "Total (stale): ").otherwise("Total: ")
    return F.when(
        F.coalesce(spend, conversions).isNotNull(), F.concat(label, metrics_text)
    )


def _moves(anomalies: Column) -> Column:
    def format_anomaly(anomaly: Column) -> Column:
        label = format_name(F.concat_ws(" ", anomaly["channel"], anomaly["metric"]))
        return F.concat_ws(" ", label, format_change(anomaly["rel_change"]))

    return F.when(
        F.size(anomalies) > 0,
        F.array_join(F.transform(anomalies, format_anomaly), ", "),
    )


def _format_card_line(card: Column) -> Column:
    def format_entry(entry: Column) -> Column:
        return format_metric(
            format_name(entry["metric"]),
            entry["value"],
            ANY_METRIC,
            entry["rel_change"],
        )

    metrics = card["metrics"]
    oldest_fetch_text = F.concat(
        F.lit("fetched "), business_date(F.array_min(metrics["fetched_at"]))
    )
    warning = F.when(
        card["is_stale"],
        parenthesize(F.concat_ws(", ", F.lit("stale"), oldest_fetch_text)),
    )
    has_values = F.array_max(metrics["value"]).isNotNull()
    return F.concat_ws(
        ": ",
        F.concat_ws(" ", format_name(card["channel"]), warning),
        F.when(
            has_values, F.array_join(F.transform(metrics, format_entry), ", ")
        ).otherwise("no data"),
    )
