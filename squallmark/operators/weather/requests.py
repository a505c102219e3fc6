"""Build weather API requests and determine their outcomes from the recorded attempts."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import BUSINESS_ZONE
from squallmark.operators.versions import get_earliest_per_key
from squallmark.operators.weather import payloads
from squallmark.operators.weather.fields import MEASURES, REQUEST_KEY
from squallmark.sources.http import DEFAULT_RETRIES, MIN_ERROR_STATUS, RetryPolicy


def build_requests(
    locations: DataFrame, past_days: int = 7, timezone: str = BUSINESS_ZONE
) -> DataFrame:
    """Build one request per location for the last ``past_days`` days and the default forecast."""
    return locations.select(
        "location",
        "latitude",
        "longitude",
        F.lit(list(MEASURES)).alias("daily"),
        F.lit(timezone).alias("timezone"),
        F.lit(past_days).alias("past_days"),
    )


def build_backfill_requests(
    gaps: DataFrame, timezone: str = BUSINESS_ZONE
) -> DataFrame:
    """Build one request per gap from ``history.find_gaps``, so stored days are not refetched."""
    return gaps.select(
        "location",
        "latitude",
        "longitude",
        F.lit(list(MEASURES)).alias("daily"),
        F.lit(timezone).alias("timezone"),
        F.col("gap_start").alias("start_date"),
        F.col("gap_end").alias("end_date"),
        (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("missing_days"),
    )


def is_successful_response() -> Column:
    """Return whether an attempt has a non-error HTTP status; null if there was no response."""
    return F.col("status") < MIN_ERROR_STATUS


def get_final_attempts(
    responses: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRIES
) -> DataFrame:
    """Return each request's first successful or non-retryable attempt, or else its last allowed one.

    Error bodies can be large and are never used, so they are dropped before the shuffle.
    """
    attempt = F.col("attempt")
    is_terminal = is_successful_response() | F.col("status").isin(
        *retry_policy.final_statuses
    )
    allowed_attempts = responses.filter(attempt.between(1, retry_policy.max_attempts))
    return get_earliest_per_key(
        allowed_attempts.withColumn(
            "body", F.when(is_successful_response(), F.col("body"))
        ),
        REQUEST_KEY,
        [F.when(is_terminal, attempt).asc_nulls_last(), attempt.desc()],
    )


def classify_outcome(retry_policy: RetryPolicy = DEFAULT_RETRIES) -> Column:
    """Classify a parsed final attempt as ``ok``, ``unreadable``, ``rejected`` or ``exhausted``."""
    return (
        F.when(is_successful_response() & F.col("is_readable"), "ok")
        .when(is_successful_response(), "unreadable")
        .when(F.col("status").isin(*retry_policy.final_statuses), "rejected")
        .otherwise("exhausted")
    )


def summarize_fetch_outcomes(
    responses: DataFrame, retry_policy: RetryPolicy = DEFAULT_RETRIES
) -> DataFrame:
    """Return one row per request with its outcome, attempt count and total backoff time.

    Bodies are parsed map-side, so only a flag per body is shuffled.
    """
    cumulative_backoff = list(
        accumulate(
            map(retry_policy.wait_before, range(1, retry_policy.max_attempts + 1))
        )
    )
    return get_final_attempts(payloads.parse(responses), retry_policy).select(
        *REQUEST_KEY,
        classify_outcome(retry_policy).alias("outcome"),
        F.col("attempt").alias("attempts"),
        "status",
        "received_at",
        F.element_at(F.lit(cumulative_backoff), F.col("attempt")).alias("wait_seconds"),
    )
