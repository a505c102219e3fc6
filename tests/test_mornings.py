"""Integration tests for jobs and reports sharing a warehouse. All hosts and responses are fake."""

import json

import pytest

from squallmark.jobs.digest import fetch_and_digest
from squallmark.jobs.fetch import Platform
from squallmark.jobs.history import HISTORIES, History
from squallmark.jobs.morning import run_morning
from squallmark.jobs.recovery import recover
from squallmark.plans import digests
from squallmark.plans.sql import load_statement
from squallmark.sources import tables
from tests.answering import source
from tests.building import (
    digest_run,
    fetch,
    june,
    make_payload,
    select_values,
    reading,
    make_response,
    collect_rows,
    make_paid_search_row,
    snapshot,
)
from tests.comparing import assert_matches_sql, copy_inputs_with_history
from tests.crashing import crash_while_writing

CLIENT = {"client_id": 1, "channels": ["paid_search"], "target_locations": ["Ash"]}


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_morning_report_reflects_history_after_both_jobs(
    request, spark, tmp_path, data
):
    folder = request.getfixturevalue(data)
    report_df = digests.morning_cycle(spark, folder)
    assert assert_matches_sql(
        report_df,
        copy_inputs_with_history(folder, tmp_path),
        load_statement("morning_report"),
    )


def test_morning_run_resumes_after_crash_and_is_idempotent(given, warehouse):
    storm_payload = make_payload(1, june(26), precipitation_probability_max=[100])
    inputs = given(
        workspaces=[CLIENT],
        weather_readings=[reading(25, 0.8), reading(27, 0.1)],
        weather_responses=[
            make_response(body=storm_payload),
            make_response(run="failed", status=404),
        ],
        digest_runs=[digest_run(13), digest_run(20, completed=False)],
        channel_fetches=[fetch(20)],
        metric_snapshots=[snapshot(13, 35), snapshot(13, 5, "conversions")],
        paid_search_feed=[make_paid_search_row(20, 70)],
    )
    for spec in (tables.DAILY_WEATHER, tables.METRIC_SNAPSHOTS, tables.ANOMALY_EVENTS):
        with crash_while_writing(spec):
            run_morning(inputs, warehouse, june(25))
    for _ in range(2):
        report = collect_rows(run_morning(inputs, warehouse, june(25)))
        assert [tuple(row.values()) for row in report] == [
            (1, "r20", 70, 70.0, 1.0, False, [], 5, 2, 6, 2, 20.0)
        ]
        specs = [*HISTORIES.values(), tables.ANOMALY_EVENTS]
        assert [warehouse.table(spec).read().count() for spec in specs] == [
            3,
            2,
            1,
            7,
            2,
        ]


def test_crashed_live_run_is_detected_reported_and_backfilled(spark, given, warehouse):
    inputs = given(
        workspaces=[CLIENT],
        digest_runs=[digest_run(19)],
        metric_snapshots=[snapshot(19, 5)],
    )
    page = json.dumps({"pages": 1, "rows": [make_paid_search_row(20)]}, default=str)
    platforms = {
        "paid_search": Platform("https://host.invalid", source(lambda _: (200, page)))
    }
    history = History(warehouse)
    history.adopt(inputs)
    with crash_while_writing(tables.METRIC_SNAPSHOTS):
        fetch_and_digest(inputs, platforms, warehouse, "live", june(20))

    history_folder = history.over(inputs).folder
    missed_rows = collect_rows(digests.missed_digests(spark, history_folder))
    assert select_values(missed_rows, "period_end", "reason") == [
        (june(20), "run_incomplete")
    ]
    panel_rows = collect_rows(digests.recent_runs_panel(spark, history_folder, count=1))
    assert select_values(panel_rows, "run_id", "is_complete", "rows_written") == [
        ("live", False, 3)
    ]

    recovery_args = warehouse, history.feeds_to_catch_up(inputs), inputs["workspaces"]
    with crash_while_writing(tables.METRIC_SNAPSHOTS):
        recover(*recovery_args)
    for _ in range(2):
        report = [tuple(row) for row in recover(*recovery_args).collect()]
        assert report == [(1, june(20), "run_incomplete", True, 3, 2, 10, 1)]
    assert warehouse.table(tables.METRIC_SNAPSHOTS).read().count() == 6
    assert warehouse.table(tables.OUTBOX).read().first().text.splitlines() == [
        "Client 1, week ending 2025-06-20",
        "The digest did not complete: its run stopped early",
        "The last one before it is for the week ending 2025-06-19",
    ]
