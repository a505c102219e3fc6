"""Deduplicate, merge and analyse weather history, where overlapping runs store many versions of a day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.dates import business_date, utc_date
from squallmark.functions.numbers import to_thousandths
from squallmark.functions.risk import HIGH
from squallmark.operators.joins import large, lookup
from squallmark.operators.streaks import streak_id
from squallmark.operators.versions import (
    get_earliest_per_key,
    split_scan_tasks,
    get_latest_per_key,
)
from squallmark.operators.weather.fields import DAY_KEY, FACT_COLUMNS, VERSION_ORDER
from squallmark.operators.weather.scoring import as_facts


def get_latest_daily_records(history: DataFrame) -> DataFrame:
    """Return the latest record per location and day. Nulls are not filled from older versions."""
    return get_latest_per_key(history, DAY_KEY, VERSION_ORDER)


def get_earliest_daily_records(history: DataFrame) -> DataFrame:
    """Return the earliest record per location and day."""
    return get_earliest_per_key(history, DAY_KEY, VERSION_ORDER)


def latest_observations(readings: DataFrame) -> DataFrame:
    """Return the latest reading per location and day as a fact row, deduplicating before scoring.

    Scan tasks are split by a hash of the full key, since an input split of a date-partitioned
    table may contain only one date.
    """
    return as_facts(
        get_latest_daily_records(split_scan_tasks(readings, F.xxhash64(*DAY_KEY)))
    )


def merge_days(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert source fact rows into the target, keeping the latest version per location and day.

    Each input must have at most one row per key. ``merge_action`` is ``inserted``, ``updated`` or
    ``kept``. Ties keep the target row, so the merge is idempotent.
    """
    merged_record = F.when(F.col("merge_action") == "kept", F.col("stored")).otherwise(
        F.col("offered")
    )
    return _select_merged_columns(
        _join_with_merge_action(target_df, source_df, "full"), merged_record
    )


def get_upserted_days(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return only the rows that ``merge_days`` would insert or update."""
    joined_df = _join_with_merge_action(target_df, source_df, "right")
    return _select_merged_columns(
        joined_df.filter(F.col("merge_action") != "kept"), F.col("offered")
    )


def _join_with_merge_action(
    target_df: DataFrame, source_df: DataFrame, how: str
) -> DataFrame:
    values = F.struct(*[name for name in FACT_COLUMNS if name not in DAY_KEY])

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        version = F.struct(*VERSION_ORDER).alias(f"{name}_version")
        return df.select(*DAY_KEY, version, values.alias(name))

    action = (
        F.when(F.isnull("stored_version"), "inserted")
        .when(F.col("offered_version") > F.col("stored_version"), "updated")
        .otherwise("kept")
    )
    joined_df = pack_columns(target_df, "stored").join(
        large(pack_columns(source_df, "offered")), list(DAY_KEY), how
    )
    return joined_df.withColumn("merge_action", action)


def _select_merged_columns(joined_df: DataFrame, merged_record: Column) -> DataFrame:
    unpacked_df = joined_df.withColumn("winner", merged_record).select(
        *DAY_KEY, "winner.*", "merge_action"
    )
    return unpacked_df.select(*FACT_COLUMNS, "merge_action")


def find_gaps(
    locations: DataFrame, history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each location's missing date ranges from ``start_date`` to ``end_date``, inclusive.

    Each location's set of stored dates is aggregated map-side and is bounded by the date range.
    """
    stored_dates_df = (
        history.filter(F.col("fetch_date").between(start_date, end_date))
        .groupBy("location")
        .agg(F.sort_array(F.collect_set("fetch_date")).alias("days"))
    )
    dates = F.coalesce("days", F.array())
    candidate_gaps = F.zip_with(
        F.array_prepend(dates, start_date - timedelta(1)),
        F.array_append(dates, end_date + timedelta(1)),
        lambda previous_date, next_date: F.struct(
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
        ),
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap["gap_start"] <= gap["gap_end"])
    return locations.join(stored_dates_df, "location", "left").select(
        "location", "latitude", "longitude", F.inline(gaps)
    )


def missing_dates(
    locations: DataFrame, history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per location and date to backfill, with the bounds of its gap."""
    return find_gaps(locations, history, start_date, end_date).select(
        "location",
        F.explode(F.sequence("gap_start", "gap_end")).alias("fetch_date"),
        "latitude",
        "longitude",
        "gap_start",
        "gap_end",
    )


def duplicate_load_audit(history: DataFrame) -> DataFrame:
    """Count initial loads, refreshes, same-day reloads and exact duplicates for each date.

    The dates for a run and location are colocated, so they are shuffled as a single set. All
    collected sets contain dates, so their size is bounded by the date range.
    """
    load_day = utc_date("ingested_at").alias("load_day")
    version_counts = (
        history.groupBy("pipeline_run_id", "location", load_day)
        .agg(F.collect_set("fetch_date").alias("dates"))
        .withColumn("fetch_date", F.explode("dates"))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.size(F.collect_set("load_day")).alias("load_days"),
        )
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("location_count"),
            F.sum("versions").alias("versions"),
            F.sum("load_days").alias("load_days"),
            F.max("versions").alias("max_versions"),
        )
    )
    row_counts = history.groupBy("fetch_date").agg(F.count("*").alias("stored_rows"))
    versions = F.col("versions")
    load_days = F.col("load_days")
    return row_counts.join(version_counts, "fetch_date").select(
        "fetch_date",
        "stored_rows",
        "location_count",
        (F.col("stored_rows") - versions).alias("exact_copies"),
        (versions - load_days).alias("same_day_reloads"),
        (load_days - F.col("location_count")).alias("refreshes"),
        "max_versions",
    )


def forecast_drift(facts: DataFrame) -> DataFrame:
    """Compute forecast error against each day's final score, per location and lead time.

    A day's score is final if its latest record was ingested after the day ended.
    """
    lead_days = F.datediff("fetch_date", business_date("ingested_at"))
    versions = facts.select(
        *DAY_KEY,
        *VERSION_ORDER,
        lead_days.alias("lead_days"),
        to_thousandths("campaign_risk_index").alias("points"),
        F.col("risk_category").alias("band"),
    )
    is_forecast = F.col("lead_days") >= 0
    is_scored = F.isnotnull("points")
    # Rows ingested after the day ended are newer than its forecasts, so drop forecasts before ranking.
    actuals = (
        get_latest_daily_records(versions.filter(~is_forecast))
        .filter(is_scored)
        .select(
            *DAY_KEY,
            F.col("points").alias("final_points"),
            F.col("band").alias("final_band"),
        )
    )
    forecasts = versions.filter(is_forecast & is_scored).distinct()

    error = F.col("points") - F.col("final_points")
    is_forecast_high = F.col("band") == HIGH
    is_actual_high = F.col("final_band") == HIGH
    return (
        lookup(forecasts, large(actuals), DAY_KEY)
        .groupBy("location", "lead_days")
        .agg(
            F.count("*").alias("pairs"),
            (F.avg(error) / 1000).alias("mean_error"),
            (F.avg(F.abs(error)) / 1000).alias("mean_abs_error"),
            F.count_if(F.col("band") == F.col("final_band")).alias("same_band"),
            F.count_if(is_actual_high & ~is_forecast_high).alias("missed_high"),
            F.count_if(is_forecast_high & ~is_actual_high).alias("false_high"),
        )
    )


def high_risk_spells(observations: DataFrame) -> DataFrame:
    """Return streaks of consecutive high-risk days. Expects one scored row per location and day."""
    risk_index = F.col("campaign_risk_index")
    streaks = (
        observations.filter(F.col("risk_category") == HIGH)
        .withColumn("spell", streak_id(["location"], "fetch_date"))
        .groupBy("location", "spell")
        .agg(
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.max(risk_index).alias("peak_risk_index"),
            F.min_by("fetch_date", F.struct(-risk_index, "fetch_date")).alias(
                "peak_date"
            ),
        )
    )
    previous_end = F.lag("last_date").over(
        Window.partitionBy("location").orderBy("spell")
    )
    gap_days = F.datediff("first_date", previous_end).cast("bigint")
    return streaks.withColumn("days_since_previous", gap_days).drop("spell")
