"""Plans that validate and load the weather API responses in the landing log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallmark.functions.dates import days_before, week_start
from squallmark.jobs.compaction import compact_facts
from squallmark.jobs.weather import (
    Quarantine,
    WeatherLoader,
    merge_current_weather,
    init_current_weather,
)
from squallmark.operators.weather import (
    history,
    payloads,
    quality,
    reports,
    requests,
    verdicts,
)
from squallmark.operators.weather.fields import MEASURES, FIELD_ALIASES, REQUEST_KEY
from squallmark.operators.weather.scoring import as_facts, score
from squallmark.plans.defaults import REPORT_DAY, SECOND_LOAD_FROM
from squallmark.session import materialize
from squallmark.sources import tables
from squallmark.sources.inputs import Folder, Inputs
from squallmark.sources.warehouse import AppendTable, Warehouse


def _read_responses(spark: SparkSession, folder: Folder) -> DataFrame:
    return Inputs(spark, folder)["weather_responses"]


def _build_valid_fact_rows(inputs: Inputs) -> DataFrame:
    validated = verdicts.validate_requests(inputs["weather_responses"])
    return verdicts.fact_rows(validated, inputs["locations"])


def _create_scratch_loader(inputs: Inputs) -> WeatherLoader:
    return WeatherLoader(Warehouse.scratch(inputs.spark), inputs["locations"])


def _load_in_two_batches(inputs: Inputs, second_load_from: datetime) -> AppendTable:
    readings = inputs["weather_readings"]
    facts = Warehouse.scratch(inputs.spark).table(tables.DAILY_WEATHER)
    in_first_batch = (F.col("ingested_at") < second_load_from).eqNullSafe(True)
    facts.append(readings.filter(in_first_batch), derive=as_facts)
    facts.append(readings.filter(~in_first_batch), derive=as_facts)
    return facts


def request_table(spark: SparkSession, folder: Folder, past_days: int = 7) -> DataFrame:
    """Build a weather API request for each configured location."""
    return requests.build_requests(Inputs(spark, folder)["locations"], past_days)


def fetch_outcomes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarize the final outcome of each logged request under the retry policy."""
    return requests.summarize_fetch_outcomes(_read_responses(spark, folder))


def payload_violations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find successful responses with malformed payloads and the first rule that each violates."""
    return payloads.find_shape_violations(
        _read_responses(spark, folder).filter(requests.is_successful_response())
    )


def payload_schema_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report which daily fields the API returned on each date, to detect schema drift early."""
    return payloads.detect_schema_drift(
        _read_responses(spark, folder).filter(requests.is_successful_response())
    )


def flatten_daily(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flatten each well-formed payload into one typed row per day."""
    daily_rows = payloads.flatten(
        verdicts.get_well_formed_payloads(_read_responses(spark, folder))
    )
    return daily_rows.select(
        *REQUEST_KEY, "day_index", "fetch_date", *MEASURES.values(), "ingested_at"
    )


def row_violations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find payloads whose rows have missing dates, out-of-range scores or duplicate dates."""
    return quality.row_violations(score(flatten_daily(spark, folder)))


def batch_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile row counts, mean risk and unparseable values per run and location."""
    return verdicts.profile_batch(
        verdicts.validate_requests(_read_responses(spark, folder))
    )


def weather_run_outcomes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarize each weather run's load status, skipped locations and output row count."""
    return verdicts.summarize_run_outcomes(
        verdicts.validate_requests(_read_responses(spark, folder))
    )


def weather_ingest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load the landing log, all-or-nothing per run, and return the fact table."""
    inputs = Inputs(spark, folder)
    loader = _create_scratch_loader(inputs)
    loader.load_runs(inputs["weather_responses"])
    return loader.facts.read()


def weather_ingest_lenient(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load valid payloads, quarantine invalid ones and return the fact table."""
    inputs = Inputs(spark, folder)
    loader = _create_scratch_loader(inputs)
    loader.load_payloads(inputs["weather_responses"])
    return loader.facts.read()


def dead_letters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Quarantine every response that cannot be loaded and return the dead-letter records."""
    quarantine = Quarantine(Warehouse.scratch(spark))
    quarantine.add(verdicts.validate_requests(_read_responses(spark, folder)))
    return quarantine.letters()


def dead_letter_replay(spark: SparkSession, folder: Folder) -> DataFrame:
    """Replay dead letters, accepting the API's newer field names, and return each outcome."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    Quarantine(warehouse).add(verdicts.validate_requests(inputs["weather_responses"]))
    replay_settings = verdicts.LoadSettings(spellings=FIELD_ALIASES)
    return WeatherLoader(warehouse, inputs["locations"], replay_settings).replay()


def append_roundtrip(
    spark: SparkSession,
    folder: Folder,
    as_of: date = REPORT_DAY,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load the history into a fact table in two batches and read back the last 30 days."""
    facts = _load_in_two_batches(Inputs(spark, folder), second_load_from)
    return facts.read_days(days_before(as_of, 30))


def fact_table_compaction(
    spark: SparkSession, folder: Folder, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Load a fact table in two batches, then deduplicate it and compact each day's files."""
    facts = _load_in_two_batches(Inputs(spark, folder), second_load_from)
    compact_facts(facts)
    return facts.read()


def idempotent_append(
    spark: SparkSession, folder: Folder, offers: int = 2
) -> DataFrame:
    """Return the history after repeated idempotent appends of the landed rows to mimic retries."""
    inputs = Inputs(spark, folder)
    facts = Warehouse.scratch(spark).table(tables.DAILY_WEATHER)
    facts.append(inputs["weather_readings"], derive=as_facts)
    validated = materialize(verdicts.validate_requests(inputs["weather_responses"]))
    for _ in range(offers):
        facts.append_new(verdicts.fact_rows(validated, inputs["locations"]))
    return facts.read()


def incremental_load(spark: SparkSession, folder: Folder) -> DataFrame:
    """Load only the dates missing from the history and return the inserted rows."""
    inputs = Inputs(spark, folder)
    loader = _create_scratch_loader(inputs)
    loader.facts.append(inputs["weather_readings"], derive=as_facts)
    return loader.load_new_days(inputs["weather_responses"])


def current_weather_upsert(spark: SparkSession, folder: Folder) -> DataFrame:
    """Upsert landed rows into the current weather table; return it with each row's merge action."""
    inputs = Inputs(spark, folder)
    observations = history.latest_observations(inputs["weather_readings"])
    current_weather = init_current_weather(Warehouse.scratch(spark), observations)
    merge_current_weather(current_weather, _build_valid_fact_rows(inputs))
    return current_weather.read()


def ingest_and_rank(
    spark: SparkSession, folder: Folder, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank this week's risk using the latest record for each day, including landed responses."""
    inputs = Inputs(spark, folder)
    in_current_week = F.col("fetch_date") >= week_start(F.lit(as_of))
    daily_rows = history.merge_days(
        history.latest_observations(inputs["weather_readings"].filter(in_current_week)),
        history.get_latest_daily_records(
            _build_valid_fact_rows(inputs).filter(in_current_week)
        ),
    )
    count_aggs = [
        F.count("*").alias("day_count"),
        F.count_if(F.col("merge_action") != "kept").alias("fresh_days"),
    ]
    return reports.risk_ranking(daily_rows, as_of, also=count_aggs).select(
        "location",
        "day_count",
        "fresh_days",
        "avg_risk_this_week",
        "total_rainfall_mm",
        "dominant_risk_category",
        "risk_rank",
    )
