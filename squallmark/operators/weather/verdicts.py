"""Per-response validation results, from which all loads, dead letters and reports are derived.

Each result has the response's run, location, attempt and received timestamp, plus:

``outcome``
    The fetch outcome; see ``requests.classify_outcome``.
``stage``, ``rule``, ``body``
    The failed stage, violated rule and raw body of an invalid response; otherwise null.
``days``
    The scored rows of an accepted response; otherwise null.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.evaluation import evaluate_once
from squallmark.functions.numbers import rounded_mean, sum_or_zero
from squallmark.functions.risk import DEFAULT_RISK_MODEL, RiskModel
from squallmark.operators.joins import lookup
from squallmark.operators.weather import payloads, quality, requests
from squallmark.operators.weather.fields import (
    FACT_COLUMNS,
    MEASURES,
    REQUEST_KEY,
    RESPONSE_KEY,
    SCORE_COLUMNS,
)
from squallmark.operators.weather.scoring import score
from squallmark.session import materialize
from squallmark.sources.http import DEFAULT_RETRIES, RetryPolicy

LOADED = "loaded"


@dataclass(frozen=True)
class LoadSettings:
    """Settings for parsing and scoring responses. See ``payloads.parse`` for ``spellings``."""

    country: str = "India"
    model: RiskModel = DEFAULT_RISK_MODEL
    retries: RetryPolicy = DEFAULT_RETRIES
    spellings: Mapping[str, str] = field(default_factory=dict)


DEFAULT_SETTINGS = LoadSettings()


def validate_requests(
    responses: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each request's final attempt, returning one result per run and location."""
    return validate_responses(
        requests.get_final_attempts(responses, settings.retries), settings
    )


def validate_responses(
    responses: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the schema, then the scored rows, returning one result per distinct response.

    Each group holds the days of one payload. If the responses are already partitioned by request,
    as they are after deduplication, flattening and regrouping them requires no additional shuffle.
    """
    parsed = payloads.parse(responses, settings.spellings)
    parsed = parsed.withColumn("last_index", F.array_size("series.time") - 1)
    scored = score(payloads.flatten(parsed), settings.model)
    quality.require_columns(scored)
    # Keep the body only on the last row, as the aggregation buffer is copied for each later row.
    is_last_row = F.col("day_index").eqNullSafe(F.col("last_index"))
    scored = scored.withColumn(
        "body", evaluate_once(F.when(is_last_row, F.col("body")))
    )

    daily_record = F.struct(
        "fetch_date", *MEASURES.values(), *SCORE_COLUMNS, "coerced_values"
    )
    validated = scored.groupBy(
        *RESPONSE_KEY,
        "received_at",
        requests.classify_outcome(settings.retries).alias("outcome"),
        F.col("shape_fault.rule").alias("shape_rule"),
    ).agg(
        F.get(quality.row_faults(), 0)["rule"].alias("row_rule"),
        F.first("body", ignorenulls=True).alias("body"),
        F.collect_list(daily_record).alias("days"),
    )

    is_fetched = F.col("outcome") == "ok"
    rejection = (
        F.when(F.col("outcome") == "unreadable", _build_rejection("fetch", "outcome"))
        .when(
            is_fetched & F.isnotnull("shape_rule"),
            _build_rejection("payload", "shape_rule"),
        )
        .when(
            is_fetched & F.isnotnull("row_rule"), _build_rejection("rows", "row_rule")
        )
    )
    return validated.withColumn("refusal", rejection).select(
        *RESPONSE_KEY,
        "received_at",
        "outcome",
        "refusal.*",
        F.when(F.isnotnull("refusal"), F.col("body")).alias("body"),
        F.when(is_fetched & F.isnull("refusal"), F.col("days")).alias("days"),
    )


def _build_rejection(stage: str, rule_column: str) -> Column:
    return F.struct(F.lit(stage).alias("stage"), F.col(rule_column).alias("rule"))


def get_well_formed_payloads(
    responses: DataFrame, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return parsed final attempts that pass schema validation, ready for ``payloads.flatten``."""
    final_attempts = requests.get_final_attempts(responses, settings.retries)
    return payloads.parse(final_attempts, settings.spellings).filter(
        F.isnull("shape_fault")
    )


def get_accepted_days(validation_results: DataFrame) -> DataFrame:
    """Explode accepted responses into scored daily rows, keeping the response metadata."""
    return validation_results.select("*", F.inline("days")).drop(
        "days", "stage", "rule", "body"
    )


def fact_rows(
    validation_results: DataFrame,
    locations: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build fact table rows from accepted responses.

    Coordinates come from ``locations``, since the API snaps its own to a coarse grid. Unmatched
    locations are loaded with null coordinates.
    """
    coordinates = locations.select("location", "latitude", "longitude")
    metadata_columns = {
        "country": F.lit(settings.country),
        "ingested_at": F.col("received_at"),
    }
    enriched = lookup(validation_results, coordinates, ["location"], "left")
    return (
        get_accepted_days(enriched).withColumns(metadata_columns).select(*FACT_COLUMNS)
    )


def get_dead_letters(validation_results: DataFrame) -> DataFrame:
    """Return responses that failed validation, with the rejection reason and raw body."""
    rejected = validation_results.filter(F.isnotnull("rule"))
    return rejected.select(*RESPONSE_KEY, "received_at", "stage", "rule", "body")


def summarize_run_outcomes(validation_results: DataFrame) -> DataFrame:
    """Return one summary row per run, using all-or-nothing load semantics.

    A failed fetch only skips its location. A fetched payload that violates a rule fails the whole
    run, as it suggests that the API has changed.
    """
    is_fetched = F.col("outcome") == "ok"
    skipped_locations = F.collect_list(F.when(~is_fetched, F.col("location")))
    run_stats = validation_results.groupBy("pipeline_run_id").agg(
        F.count("*").alias("locations_requested"),
        F.count_if(is_fetched).alias("locations_fetched"),
        F.sort_array(skipped_locations).alias("skipped_locations"),
        F.count_if(is_fetched & F.isnotnull("rule")).alias("invalid_payloads"),
        sum_or_zero(F.array_size("days")).alias("accepted_rows"),
    )
    status = (
        F.when(F.col("locations_fetched") == 0, "all_fetches_failed")
        .when(F.col("invalid_payloads") > 0, "validation_failed")
        .otherwise(LOADED)
    )
    return run_stats.select(
        "pipeline_run_id",
        status.alias("status"),
        (status != LOADED).cast("int").alias("exit_code"),
        "locations_requested",
        "locations_fetched",
        "skipped_locations",
        "invalid_payloads",
        F.when(status == LOADED, F.col("accepted_rows"))
        .otherwise(0)
        .alias("rows_written"),
    )


def profile_batch(validation_results: DataFrame) -> DataFrame:
    """Report row counts, mean risk and coerced values per accepted payload, with its run's row count."""
    profiles = materialize(
        get_accepted_days(validation_results)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count("campaign_risk_index").alias("scored_rows"),
            rounded_mean("campaign_risk_index", 3).alias("avg_risk_index"),
            F.sum("coerced_values").alias("coerced_values"),
        )
    )
    run_totals = profiles.groupBy("pipeline_run_id").agg(
        F.sum("row_count").alias("run_row_count")
    )
    return lookup(profiles, run_totals, ["pipeline_run_id"])
