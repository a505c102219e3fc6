"""Normalize and deduplicate each platform's feed to one row per campaign day, session or lead."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import business_date
from squallmark.functions.numbers import AMOUNT_TYPE
from squallmark.functions.text import parse_amount, plain_label
from squallmark.operators.digest.fields import PAID_SEARCH, PAID_SOCIAL
from squallmark.operators.versions import split_scan_tasks, get_latest_per_key


def paid_campaign_days(search: DataFrame, social: DataFrame) -> DataFrame:
    """Union both paid feeds and keep the entire latest exported row for each campaign and day."""
    dedup_key = ["campaign_id", "report_date", "channel"]
    exports = split_scan_tasks(
        union_paid_exports(search, social), F.xxhash64("campaign_id", "report_date")
    )
    return get_latest_per_key(exports, dedup_key, ["exported_at"]).drop("exported_at")


def union_paid_exports(search: DataFrame, social: DataFrame) -> DataFrame:
    """Normalize both paid feeds to a common schema and union them without deduplicating."""
    return _normalize_search_feed(search).unionByName(_normalize_social_feed(social))


def _normalize_search_feed(feed: DataFrame) -> DataFrame:
    """Map the search feed to the common schema, converting cost from micros."""
    return feed.select(
        F.lit(PAID_SEARCH).alias("channel"),
        "campaign_id",
        "report_date",
        "client_id",
        "location",
        (F.col("cost_micros") * Decimal("1e-6")).cast(AMOUNT_TYPE).alias("spend"),
        "impressions",
        "click_count",
        "conversions",
        F.lit(None).cast("bigint").alias("reach_7d"),
        "exported_at",
    )


def _normalize_social_feed(feed: DataFrame) -> DataFrame:
    """Map the social feed to the common schema, parsing spend strings and summing action counts."""
    return feed.select(
        F.lit(PAID_SOCIAL).alias("channel"),
        "campaign_id",
        F.col("date_start").alias("report_date"),
        "client_id",
        "location",
        parse_amount(F.col("spend")).cast(AMOUNT_TYPE).alias("spend"),
        "impressions",
        _sum_actions("link_click").alias("click_count"),
        _sum_actions("conversion").alias("conversions"),
        "reach_7d",
        "exported_at",
    )


def _sum_actions(action_type: str) -> Column:
    """Sum the counts for ``action_type`` in the ``actions`` array.

    The platform omits zero counts, so the result is null only when the array itself is null.
    """

    def add_count(acc: Column, action: Column) -> Column:
        count = F.when(action["action_type"] == action_type, action["action_count"])
        return acc + F.coalesce(count, F.lit(0))

    return F.aggregate("actions", F.lit(0).cast("bigint"), add_count)


def filter_organic_sessions(sessions: DataFrame) -> DataFrame:
    """Filter to organic sessions and add ``day``, the business date on which each started."""
    return (
        sessions.filter(plain_label("medium") == "organic")
        .withColumn("day", business_date("started_at"))
        .select("session_id", "client_id", "day", "bounced", "goal_completions")
    )


def deduplicate_organic_sessions(sessions: DataFrame) -> DataFrame:
    """Return organic sessions with duplicate rows removed."""
    return filter_organic_sessions(sessions).distinct()


def current_leads(lead_changes: DataFrame) -> DataFrame:
    """Return the latest version of each lead, excluding deleted leads."""
    latest = get_latest_per_key(lead_changes, ["lead_id"], ["updated_at"])
    return latest.filter(~F.col("is_deleted").eqNullSafe(True)).drop("is_deleted")
