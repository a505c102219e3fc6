"""Check that streams match batch results on out-of-order input, across crashes and restarts."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from squallmark.jobs.weather import Quarantine, WeatherLoader
from squallmark.plans import sql, streams
from squallmark.sources import tables
from squallmark.streaming import weather
from squallmark.streaming.catalogue import STREAMED_TABLES, start_stream
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_timestamp,
    fetch,
    append_input_file,
    make_lead,
    make_payload,
    select_values,
    reading,
    make_response,
    collect_rows,
    session,
    snapshot,
)
from tests.comparing import assert_matches_sql, run_duckdb_query
from tests.crashing import (
    crash_after_upserting,
    crash_after_writing,
    crash_before_writing,
    crash_while_writing,
)

KEYED_TABLES = [spec for spec in STREAMED_TABLES if spec != tables.DAILY_WEATHER]
HELPER_TABLES = {
    tables.ANOMALY_ALERTS: tables.STREAMED_SNAPSHOTS,
    tables.CHANNEL_STATUS: tables.STREAMED_FETCHES,
    tables.WEB_PERIODS: tables.ORGANIC_SESSIONS,
}


@pytest.fixture
def feed(warehouse):
    """Return a helper that appends input rows, runs a stream to completion and reads its table."""

    def append_and_process(spec, inputs, rows):
        if rows:
            append_input_file(inputs.folder, STREAMED_TABLES[spec], rows)
        start_stream(spec, inputs, warehouse).awaitTermination()
        return warehouse.keyed_table(spec).read()

    return append_and_process


@pytest.mark.parametrize("spec", KEYED_TABLES, ids=lambda spec: spec.name)
def test_stream_matches_batch_result_after_crashes(given, feed, spec):
    data = generate_edge_case_tables(seed=11)
    rows = data[STREAMED_TABLES[spec]]
    inputs = given(anomaly_thresholds=data["anomaly_thresholds"])
    with crash_while_writing(spec):
        feed(spec, inputs, rows[10::2])
    feed(spec, inputs, [])
    with crash_while_writing(HELPER_TABLES.get(spec, spec)):
        feed(spec, inputs, rows[11::2])
    with crash_before_writing(spec):
        feed(spec, inputs, [])
    with crash_after_upserting(spec):
        feed(spec, inputs, rows[:5])
    assert_matches_sql(
        feed(spec, inputs, rows[5:10]), inputs.folder, sql.load_statement(spec.name)
    )


def test_small_batch_writes_one_file_per_partition(given, feed):
    readings = [
        reading(day, location=str(location_id))
        for day in (1, 2)
        for location_id in range(50)
    ]
    assert len(feed(tables.CURRENT_RISK, given(), readings).inputFiles()) == 2


def test_late_prior_snapshots_raise_then_retract_alert(given, feed):
    inputs = given()

    def process_snapshot(row):
        return select_values(
            collect_rows(feed(tables.ANOMALY_ALERTS, inputs, [row])),
            "run_id",
            "top_change",
        )

    assert process_snapshot(snapshot(8, 200)) == []
    assert process_snapshot(snapshot(1, 100)) == [("r8", 1.0)]
    assert (
        process_snapshot(snapshot(1, 190, run_id="rerun", fetched_at=make_timestamp(3)))
        == []
    )


def test_channel_status_counts_fetches_once_and_applies_retries(given, feed):
    inputs = given()

    def process_fetches(*rows):
        status_rows = collect_rows(feed(tables.CHANNEL_STATUS, inputs, list(rows)))
        return select_values(
            status_rows,
            "run_id",
            "state",
            "last_success_at",
            "fetch_count",
            "failed_count",
        )

    assert process_fetches(fetch(2)) == [("r2", "fresh", make_timestamp(3, 3.5), 1, 0)]
    assert process_fetches(fetch(1), fetch(3, "failed")) == [
        ("r3", "failed", make_timestamp(3, 3.5), 3, 1)
    ]
    with crash_after_writing(tables.CHANNEL_STATUS):
        process_fetches(fetch(4, "failed"))
    assert process_fetches() == [("r4", "failed", make_timestamp(3, 3.5), 4, 2)]
    assert process_fetches(fetch(3, attempt=2)) == [
        ("r4", "failed", make_timestamp(4, 3.5), 4, 1)
    ]
    assert process_fetches(fetch(3, "failed", attempt=3)) == [
        ("r4", "failed", make_timestamp(3, 3.5), 4, 2)
    ]
    backdated_retry = fetch(4, "failed", attempt=2, scheduled_at=make_timestamp(0))
    assert process_fetches(backdated_retry) == [
        ("r3", "failed", make_timestamp(3, 3.5), 4, 2)
    ]


@pytest.mark.parametrize(
    ("spec", "old", "first", "late"),
    [
        (
            tables.CHANNEL_STATUS,
            fetch(1, client=2),
            fetch(30, "failed"),
            fetch(30, attempt=2),
        ),
        (tables.ANOMALY_ALERTS, snapshot(1, 5), snapshot(37, 9), snapshot(30, 1)),
        (tables.WEB_PERIODS, session(1, 1), session(2, 30), session(3, 29)),
        (tables.CURRENT_LEADS, make_lead(1, 21), make_lead(2, 21), make_lead(1, 22)),
        (tables.CURRENT_RISK, reading(1), reading(30), reading(30, run="w1")),
        (tables.WEEKLY_RISK, reading(1), reading(30), reading(31)),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_micro_batch_does_not_read_unaffected_files(
    given, feed, warehouse, spec, old, first, late
):
    inputs = given()
    feed(spec, inputs, [old])
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    existing_files = list(Path(urlsplit(warehouse.folder).path).rglob("*.parquet"))
    for file in existing_files:
        file.write_bytes(b"no longer a Parquet file")
    feed(spec, inputs, [first])
    feed(spec, inputs, [late])
    assert existing_files and warehouse.keyed_table(spec).revision() == 3


def test_only_newer_version_restores_deleted_lead(given, warehouse):
    inputs = given()
    table = warehouse.keyed_table(tables.CURRENT_LEADS)
    query = start_stream(table.spec, inputs, warehouse, "100 milliseconds")

    def process_lead_change(row):
        append_input_file(inputs.folder, "crm_lead_changes", [row])
        query.processAllAvailable()
        return select_values(collect_rows(table.read()), "stage")

    try:
        assert process_lead_change(make_lead(1, 22, is_deleted=True)) == []
        assert process_lead_change(make_lead(1, 21, "mql")) == []
        assert process_lead_change(make_lead(1, 23, "won")) == ["won"]
    finally:
        query.stop()


def test_ingest_loads_or_quarantines_each_response_exactly_once(given, warehouse):
    # The truncated body is synthetic test data.
    valid = make_response("Ash", attempt=2)
    malformed = make_response("Ash", '{"daily": {"ti')
    inputs = given(
        weather_responses=[valid, malformed, make_response("Elm", status=503)]
    )
    loader = WeatherLoader(warehouse, inputs["locations"])

    def run_ingest():
        weather.start_ingest_stream(
            inputs.stream("weather_responses"), loader
        ).awaitTermination()

    with crash_while_writing(tables.DAILY_WEATHER):
        run_ingest()
    three_day_responses = [
        make_response("Ash", make_payload(3), attempt=attempt) for attempt in (4, 5)
    ]
    append_input_file(
        inputs.folder, "weather_responses", [valid, malformed, *three_day_responses]
    )
    run_ingest()
    stored_days = select_values(collect_rows(loader.facts.read()), "fetch_date")
    assert sorted(day.day for day in stored_days) == [20, 21, 22]
    assert select_values(
        collect_rows(Quarantine(warehouse).letters()), "attempt", "body"
    ) == [(1, malformed["body"])]


def test_streaming_ingest_matches_lenient_batch_load(spark, sample_folder):
    result_df = streams.stream_ingest(spark, sample_folder)
    assert_matches_sql(
        result_df, sample_folder, sql.load_statement("weather_ingest_lenient")
    )


def test_streaming_ingest_stores_one_valid_row_per_key(spark, given):
    data = generate_edge_case_tables(seed=11)
    responses = data["weather_responses"]
    locations = data["locations"]
    isolated_responses = [
        {
            **row,
            "pipeline_run_id": f"{row['attempt']}{row['pipeline_run_id']}",
            "attempt": 1,
        }
        for row in responses
    ]
    isolated_folder = given(
        weather_responses=isolated_responses, locations=locations
    ).folder
    valid_rows = [
        {**row, "pipeline_run_id": row["pipeline_run_id"][1:]}
        for row in run_duckdb_query(
            isolated_folder, sql.load_statement("weather_ingest_lenient")
        ).to_pylist()
    ]
    input_folder = given(weather_responses=responses, locations=locations).folder
    stored_rows = collect_rows(streams.stream_ingest(spark, input_folder))
    keys = tables.DAILY_WEATHER.keys
    assert sorted(select_values(stored_rows, *keys)) == sorted(
        set(select_values(valid_rows, *keys))
    )
    assert len(valid_rows) > len(stored_rows) and all(
        row in valid_rows for row in stored_rows
    )
