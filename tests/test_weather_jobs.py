"""Tests for loading, quarantine, replay and upsert. The malformed response bodies are synthetic."""

import pytest

from squallmark.jobs.compaction import compact_facts
from squallmark.jobs.weather import (
    Quarantine,
    WeatherLoader,
    open_fact_table,
    merge_current_weather,
    init_current_weather,
)
from squallmark.operators.weather.fields import FIELD_ALIASES
from squallmark.operators.weather.scoring import as_facts
from squallmark.operators.weather.verdicts import LoadSettings
from squallmark.session import generate_scratch_name
from squallmark.sources import tables
from squallmark.sources.commits import CommitLog
from squallmark.sources.warehouse import AppendTable, Warehouse
from tests.building import (
    ABSENT,
    make_timestamp,
    june,
    make_payload,
    select_values,
    reading,
    make_response,
    collect_rows,
)
from tests.crashing import crash_before_writing, crash_while_writing

RENAMED_FIELD_PAYLOAD = make_payload(
    3, windspeed_10m_max=ABSENT, wind_speed_10m_max=[60, 0, 0]
)


@pytest.fixture
def inputs(given):
    return given(
        locations=[{"location": "Ash", "latitude": 19.076, "longitude": 72.8777}],
        weather_responses=[
            make_response("Ash", run="good"),
            make_response("Ash", run="good"),
            make_response("Elm", run="good"),
            make_response("Yew", run="good", status=404),
            make_response("Fir", "<html>", run="good"),
            make_response("Ash", run="tainted"),
            make_response("Elm", RENAMED_FIELD_PAYLOAD, run="tainted"),
            make_response("Ash", None, run="offline", status=None),
        ],
    )


@pytest.fixture
def loader(inputs, warehouse):
    return WeatherLoader(warehouse, inputs["locations"])


def test_run_is_loaded_all_or_nothing(inputs, loader):
    report = loader.load_runs(inputs["weather_responses"])
    facts = collect_rows(loader.facts.read())
    stored_rows = select_values(
        facts, "pipeline_run_id", "location", "latitude", "country"
    )
    assert set(stored_rows) == {
        ("good", "Ash", 19.076, "India"),
        ("good", "Elm", None, "India"),
    }
    assert report.rows == (4, 0)
    assert sorted(report.failed_runs().collect()) == [
        ("offline", "all_fetches_failed", "Ash: fetch exhausted"),
        ("tainted", "validation_failed", "Elm: payload missing_fields"),
    ]
    errors_df = loader.warehouse.table(tables.LOAD_PROBLEMS).read()
    assert sorted(
        errors_df.filter("run_status = 'loaded'").select("location", "error").collect()
    ) == [
        ("Fir", "fetch unreadable"),
        ("Yew", "fetch rejected"),
    ]
    assert loader.load_runs(inputs["weather_responses"]).rows == (0, 4)


@pytest.mark.parametrize(
    ("crash", "retry"), [(crash_before_writing, (6, 0)), (crash_while_writing, (3, 3))]
)
def test_lenient_load_quarantines_invalid_payloads_exactly_once(
    inputs, loader, crash, retry
):
    with crash(tables.DAILY_WEATHER):
        loader.load_payloads(inputs["weather_responses"])
    assert loader.load_payloads(inputs["weather_responses"]) == retry
    dead_letters = collect_rows(Quarantine(loader.warehouse).letters())
    assert sorted(select_values(dead_letters, "stage", "rule", "body")) == [
        ("fetch", "unreadable", "<html>"),
        ("payload", "missing_fields", RENAMED_FIELD_PAYLOAD),
    ]


def test_replay_loads_payloads_fixed_by_field_aliases(given, warehouse):
    bodies = {
        "mended": RENAMED_FIELD_PAYLOAD,
        "further": make_payload(
            2, weathercode=ABSENT, weather_code=[1, 2], time=["2025-06-01"] * 2
        ),
        "not absent": make_payload(2, weathercode=None, weather_code=[1, 2]),
        "empty": "",
    }
    inputs = given(weather_responses=[make_response(*case) for case in bodies.items()])
    WeatherLoader(warehouse, inputs["locations"]).load_payloads(
        inputs["weather_responses"]
    )
    loader = WeatherLoader(
        warehouse, inputs["locations"], LoadSettings(spellings=FIELD_ALIASES)
    )

    with crash_before_writing(tables.RECOVERED_DEAD_LETTERS):
        loader.replay()
    assert sorted(loader.replay().drop("pipeline_run_id").collect()) == [
        ("empty", "unreadable", "unreadable", False, 0, None),
        ("further", "missing_fields", "duplicate_date", False, 0, None),
        ("mended", "missing_fields", None, True, 3, 0.4),
        ("not absent", "length_mismatch", "length_mismatch", False, 0, None),
    ]
    assert loader.replay().filter("recovered").isEmpty()
    assert Quarantine(warehouse).open_letters().count() == 3
    facts = collect_rows(loader.facts.read())
    assert (
        select_values(facts, "pipeline_run_id", "ingested_at")
        == [("w1", make_timestamp(22))] * 3
    )


def test_incremental_load_keeps_first_record_per_day(given, warehouse):
    inputs = given(
        weather_readings=[reading(21, index=None)],
        weather_responses=[
            make_response(
                body=make_payload(3), run="later", received_at=make_timestamp(23)
            ),
            make_response(body=make_payload(2), run="sooner"),
        ],
    )
    loader = WeatherLoader(warehouse, inputs["locations"])
    loader.facts.append(as_facts(inputs["weather_readings"]))
    inserted_rows = collect_rows(loader.load_new_days(inputs["weather_responses"]))
    run_id_by_date = dict(select_values(inserted_rows, "fetch_date", "pipeline_run_id"))
    assert run_id_by_date == {june(20): "sooner", june(22): "later"}
    assert loader.load_new_days(inputs["weather_responses"]).isEmpty()
    assert loader.facts.read().count() == 3


def test_late_batch_does_not_overwrite_newer_records(given, warehouse):
    def make_facts(*readings):
        return as_facts(given(weather_readings=list(readings))["weather_readings"])

    history_df = make_facts(*[reading(day, 0.1) for day in (1, 2, 3, 4)])
    current_table = init_current_weather(warehouse, history_df)
    updates_df = make_facts(
        reading(1, 0.9, ingested_at=make_timestamp(19)),
        reading(2, 0.9),
        reading(3, None, run="w1"),
        reading(5, 0.9),
    )
    with crash_before_writing(tables.CURRENT_WEATHER):
        merge_current_weather(current_table, updates_df)
    changes = collect_rows(merge_current_weather(current_table, updates_df))
    actions = dict(select_values(changes, "fetch_date", "merge_action"))
    assert actions == {june(3): "updated", june(5): "inserted"}
    assert merge_current_weather(current_table, updates_df).isEmpty()
    final_rows = collect_rows(
        init_current_weather(warehouse, history_df).read().orderBy("fetch_date")
    )
    assert select_values(final_rows, "campaign_risk_index") == [
        0.1,
        0.1,
        None,
        0.1,
        0.9,
    ]


def test_retry_completes_partially_committed_run(inputs, loader):
    with crash_while_writing(tables.DAILY_WEATHER):
        loader.load_runs(inputs["weather_responses"])
    assert loader.load_runs(inputs["weather_responses"]).rows == (2, 2)


def test_retry_completes_partial_initial_load_of_current_weather(given, warehouse):
    history_df = as_facts(
        given(weather_readings=list(map(reading, range(6))))["weather_readings"]
    )
    with crash_while_writing(tables.CURRENT_WEATHER):
        init_current_weather(warehouse, history_df)
    init_current_weather(warehouse, history_df.limit(2))
    assert init_current_weather(warehouse, history_df).read().count() == 6


@pytest.mark.parametrize(
    "step", [(CommitLog, "add"), (AppendTable, "_point_to")], ids=str
)
def test_compaction_removes_only_duplicates_and_recovers_from_crash(
    spark, given, warehouse, step
):
    def reopen_table():
        return open_fact_table(
            Warehouse(spark, warehouse.folder, generate_scratch_name())
        )

    def append_readings(*readings):
        reopen_table().append(
            as_facts(given(weather_readings=list(readings))["weather_readings"])
        )

    append_readings(reading(1), reading(1), reading(2), reading(3))
    append_readings(reading(2, run="w1"))
    already_compact_files = reopen_table().read_partitions([june(3)]).inputFiles()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(*step, lambda *_: 1 / 0)
        compact_facts(reopen_table())
    report = collect_rows(compact_facts(reopen_table()))
    assert select_values(report, "rows_after", "files_after") == [
        (1, 1),
        (2, 1),
        (1, 1),
    ]
    assert (
        reopen_table().read_partitions([june(3)]).inputFiles() == already_compact_files
    )

    append_readings(reading(1), reading(1, run="w2"))
    report = collect_rows(compact_facts(reopen_table()))
    assert select_values(report, "rows_before", "files_before") == [
        (3, 2),
        (2, 1),
        (1, 1),
    ]
    assert sorted(
        select_values(
            collect_rows(reopen_table().read()), "fetch_date", "pipeline_run_id"
        )
    ) == [
        (june(day), run_id)
        for day, run_id in [(1, "w0"), (1, "w2"), (2, "w0"), (2, "w1"), (3, "w0")]
    ]
