"""Reports on scored weather data.

Reports do not deduplicate their input. On the full history, a day is counted once per run that
loaded it; pass ``history.get_latest_daily_records(facts)`` to count it only once. Lookback windows
have no upper bound, so forecasts are included. ``as_of`` defaults to today.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallmark.functions.dates import days_before, today, utc_date, week_start
from squallmark.functions.numbers import (
    percent,
    rounded_mean,
    rounded_sum,
    to_thousandths,
)
from squallmark.functions.risk import BANDS
from squallmark.operators.ordered import sort_with_lead_values, with_rank
from squallmark.operators.versions import split_scan_tasks, get_top_n_per_key
from squallmark.operators.weather.fields import VERSION_ORDER

RISK_INDEX_COLUMN = "campaign_risk_index"

# Campaign mix recommendations, keyed by the minimum percentage of hot days at a location.
MIX_SIGNALS = {
    50: "HIGH — consider digital-first mix",
    25: "MODERATE — monitor outdoor performance",
    0: "LOW — outdoor conditions acceptable",
}


@dataclass(frozen=True)
class DayBuckets:
    """Risk index thresholds for the weekly summary. Borderline days fall between the buckets."""

    high_from: float = 0.70
    medium_from: float = 0.40
    medium_through: float = 0.69
    low_below: float = 0.30


DEFAULT_BUCKETS = DayBuckets()


def _filter_lookback(facts: DataFrame, as_of: date | None, days: int) -> DataFrame:
    return facts.filter(F.col("fetch_date") >= days_before(as_of, days))


def weekly_risk_summary(
    facts: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    buckets: DayBuckets = DEFAULT_BUCKETS,
) -> DataFrame:
    """Aggregate risk, temperature and rain by location and week, latest week and highest risk first."""
    risk_index = F.col(RISK_INDEX_COLUMN)
    is_medium = risk_index.between(buckets.medium_from, buckets.medium_through)
    return (
        _filter_lookback(facts, as_of, days)
        .groupBy("location", week_start("fetch_date").alias("week_start"))
        .agg(
            rounded_mean(risk_index, 3).alias("avg_risk_score"),
            rounded_mean("avg_temp_c", 1).alias("avg_temp_c"),
            rounded_mean("precipitation_prob", 1).alias("avg_precip_prob_pct"),
            rounded_sum("precipitation_mm", 1).alias("total_rainfall_mm"),
            F.count_if(risk_index >= buckets.high_from).alias("high_risk_days"),
            F.count_if(is_medium).alias("medium_risk_days"),
            F.count_if(risk_index < buckets.low_below).alias("low_risk_days"),
        )
        .orderBy(F.desc("week_start"), F.desc("avg_risk_score"), "location")
    )


def risk_ranking(
    facts: DataFrame, as_of: date | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Rank locations by their unrounded mean risk since the start of this week.

    The dominant category is the most severe daily category. ``also`` adds custom aggregations.
    """
    # Aggregate on a numeric severity, since aggregating strings requires a sort.
    bands = F.lit(list(BANDS))
    severity = F.array_position(bands, F.col("risk_category")).cast("int")
    location_stats = (
        facts.filter(F.col("fetch_date") >= week_start(F.lit(as_of or today())))
        .groupBy("location")
        .agg(
            rounded_mean(RISK_INDEX_COLUMN, 3).alias("avg_risk_this_week"),
            rounded_mean("avg_temp_c", 1).alias("avg_temp_c"),
            rounded_mean("precipitation_prob", 1).alias("avg_rain_probability_pct"),
            rounded_sum("precipitation_mm", 1).alias("total_rainfall_mm"),
            rounded_mean("windspeed_kmh", 1).alias("avg_windspeed_kmh"),
            F.get(bands, F.max(severity) - 1).alias("dominant_risk_category"),
            F.avg(to_thousandths(RISK_INDEX_COLUMN)).alias("exact_mean"),
            *also,
        )
    )
    sort_key = F.coalesce(-F.col("exact_mean"), F.lit(float("inf")))
    ranked = with_rank(location_stats, [sort_key], "risk_rank")
    return ranked.drop("exact_mean").orderBy("risk_rank", "location")


def risk_trend(
    facts: DataFrame, as_of: date | None = None, days: int = 14, window: int = 3
) -> DataFrame:
    """Compute the rolling average risk over ``window`` rows and the change from the previous row.

    Both are row-based rather than date-based, and exclude rows before the lookback window.
    """
    output_columns = [
        "location",
        "fetch_date",
        RISK_INDEX_COLUMN,
        "risk_category",
        "avg_temp_c",
        "precipitation_prob",
        "precipitation_mm",
        "windspeed_kmh",
    ]
    recent_facts = _filter_lookback(facts, as_of, days).select(
        *output_columns, *VERSION_ORDER
    )
    newest_first = [F.desc(name) for name in ("fetch_date", *VERSION_ORDER)]
    sorted_facts = sort_with_lead_values(
        recent_facts, ["location"], newest_first, RISK_INDEX_COLUMN, max(window - 1, 1)
    )

    previous_values = F.col("next")
    window_values = [
        F.col(RISK_INDEX_COLUMN),
        *[previous_values[offset] for offset in range(window - 1)],
    ]
    rolling_avg = F.try_divide(
        sum(F.coalesce(to_thousandths(value), F.lit(0.0)) for value in window_values),
        sum(value.isNotNull().cast("int") for value in window_values),
    )
    rounded_avg = F.signum(rolling_avg) * F.floor(
        F.abs(rolling_avg) + 0.5
    )  # Round half away from zero.
    delta = to_thousandths(RISK_INDEX_COLUMN) - to_thousandths(previous_values[0])
    return sorted_facts.select(
        *output_columns,
        (rounded_avg / 1000).alias(f"risk_{window}day_rolling_avg"),
        (delta / 1000).alias("risk_delta_vs_yesterday"),
    )


def extreme_days(
    facts: DataFrame, as_of: date | None = None, days: int = 30, count: int = 3
) -> DataFrame:
    """Rank each location's ``count`` highest- and lowest-risk rows, breaking ties by earliest date."""
    candidates = (
        split_scan_tasks(_filter_lookback(facts, as_of, days), F.hash("location"))
        .filter(F.isnotnull(RISK_INDEX_COLUMN))
        .select("location", "fetch_date", RISK_INDEX_COLUMN, "risk_category")
        .withColumn("sign", F.explode(F.lit([-1, 1])))
    )
    sort_keys = [F.col("sign") * F.col(RISK_INDEX_COLUMN), "fetch_date"]
    ranked_day = F.struct(
        "place", F.struct("fetch_date", RISK_INDEX_COLUMN, "risk_category").alias("day")
    )

    def collect_ranked_days(sign: int) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("sign") == sign, ranked_day)))[
            "day"
        ]

    return (
        get_top_n_per_key(candidates, ["location", "sign"], sort_keys, count)
        .groupBy("location")
        .agg(
            collect_ranked_days(-1).alias(f"top_{count}_worst_days"),
            collect_ranked_days(1).alias(f"top_{count}_best_days"),
        )
        .orderBy("location")
    )


def heat_stress(
    facts: DataFrame,
    as_of: date | None = None,
    days: int = 30,
    hot_from_c: float = 35,
    extreme_from_c: float = 40,
) -> DataFrame:
    """Compute each location's percentage of hot days and its campaign mix recommendation."""
    max_temp = F.col("max_temp_c")
    total_days = F.count("*")
    hot_days = F.count_if(max_temp >= hot_from_c)
    signals = [
        F.when(hot_days * 100 >= total_days * min_pct, label)
        for min_pct, label in MIX_SIGNALS.items()
    ]
    return (
        _filter_lookback(facts, as_of, days)
        .groupBy("location")
        .agg(
            total_days.alias("total_days"),
            hot_days.alias("heat_stress_days"),
            F.count_if(max_temp >= extreme_from_c).alias("extreme_heat_days"),
            percent(hot_days, total_days).alias("heat_stress_pct"),
            F.round(F.max(max_temp), 1).alias("peak_temp_c"),
            rounded_mean(max_temp, 1).alias("avg_max_temp_c"),
            F.coalesce(*signals).alias("campaign_mix_signal"),
        )
        .orderBy(F.desc("heat_stress_pct"), "location")
    )


def filter_latest_runs(history: DataFrame, count: int = 10) -> DataFrame:
    """Filter to the ``count`` most recent runs, by ingestion start time.

    The runs are identified by scanning only two columns. Their IDs and earliest ingestion time are
    then pushed down as filters, so the other columns are read only from files that may match.
    """
    runs = (
        history.groupBy("pipeline_run_id")
        .agg(F.unix_micros(F.min("ingested_at")).alias("started"))
        .orderBy(F.desc("started"), "pipeline_run_id")
        .take(count)
    )
    earliest_start = F.timestamp_micros(
        F.lit(min((run.started for run in runs), default=0))
    )
    is_selected_run = F.col("pipeline_run_id").isin(
        [run.pipeline_run_id for run in runs]
    )
    return history.filter(is_selected_run & (F.col("ingested_at") >= earliest_start))


def run_audit(facts: DataFrame, expected_locations: int = 5) -> DataFrame:
    """Report coverage and null rates per run, newest first. See also ``filter_latest_runs``."""
    row_count = F.count("*")
    location_count = F.count_distinct("location")
    first_day = F.min("fetch_date")
    last_day = F.max("fetch_date")
    warning = F.format_string(
        f"WARNING — only %d/{expected_locations} locations", location_count
    )
    coverage = F.when(location_count >= expected_locations, "OK").otherwise(warning)
    return (
        facts.groupBy("pipeline_run_id")
        .agg(
            utc_date(F.min("ingested_at")).alias("run_date"),
            location_count.alias("locations_loaded"),
            coverage.alias("location_coverage"),
            row_count.alias("total_rows"),
            percent(row_count - F.count(RISK_INDEX_COLUMN), row_count).alias(
                "risk_null_rate_pct"
            ),
            percent(row_count - F.count("precipitation_mm"), row_count).alias(
                "precip_null_rate_pct"
            ),
            first_day.alias("earliest_fetch_date"),
            last_day.alias("latest_fetch_date"),
            (F.datediff(last_day, first_day) + 1).cast("bigint").alias("days_covered"),
            F.min("ingested_at").alias("started"),
        )
        .orderBy(F.desc("started"), "pipeline_run_id")
        .drop("started")
    )


def compute_risk_quantiles(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate risk quantiles per location using mergeable sketches (rank error 1/``accuracy``)."""
    quantiles = F.percentile_approx(RISK_INDEX_COLUMN, [0.50, 0.90, 0.99], accuracy)
    return (
        facts.filter(F.isnotnull(RISK_INDEX_COLUMN))
        .groupBy("location")
        .agg(
            F.count("*").alias("scored_rows"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
            F.max(RISK_INDEX_COLUMN).alias("peak_risk_index"),
        )
    )
