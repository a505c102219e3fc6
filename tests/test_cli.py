"""End-to-end CLI tests, from arguments to stored tables. All hosts and responses are mocked."""

import json
import shlex
from datetime import date, timedelta

import pytest

from squallmark import cli
from squallmark.functions.dates import business_today
from squallmark.session import generate_scratch_name
from squallmark.sources.http import HttpSource
from tests.answering import source
from tests.building import (
    ABSENT,
    digest_run,
    fetch,
    append_input_file,
    make_lead,
    make_payload,
    reading,
    make_response,
    make_paid_search_row,
    snapshot,
)


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Run a CLI command as if in a new process: same directories, but an empty catalog."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command_line, inputs=None, use_warehouse=False):
        argv = shlex.split(command_line)
        if inputs:
            argv += ["--input", inputs.folder]
        if argv[0] != "query" or use_warehouse:
            argv += [
                "--warehouse",
                str(tmp_path / "out"),
                "--namespace",
                generate_scratch_name(),
            ]
        return cli.main(argv)

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: spark.read.parquet(str(tmp_path / "out" / table))


@pytest.fixture
def serve(monkeypatch):
    """Route all HTTP requests to a mock handler instead of the network."""
    original_fetch = HttpSource.fetch

    def install_handler(handler):
        monkeypatch.setattr(
            HttpSource,
            "fetch",
            lambda _, *args: original_fetch(source(handler, tasks=2), *args),
        )

    return install_handler


def test_failed_run_is_logged_and_can_be_replayed(command, given, stored, caplog):
    renamed_payload = make_payload(weathercode=ABSENT, code=[1, 2])
    inputs = given(
        weather_responses=[
            make_response(),
            make_response(body=renamed_payload, run="w2"),
        ]
    )
    assert command("load-weather --table facts", inputs) == 1
    assert (
        "Run w2 ended as validation_failed: Ash: payload missing_fields" in caplog.text
    )
    assert stored("facts").count() == 2

    assert command("load-weather --table facts --mode payloads", inputs) == 0
    assert command("replay --table facts --spelling humidity=code", inputs) == 1
    assert command("replay --table facts --spelling weathercode=code", inputs) == 0
    assert stored("facts").count() == 4


def test_loaded_weather_can_be_reported_and_merged(
    command, given, stored, tmp_path, capsys
):
    assert (
        command(
            "load-weather",
            given(weather_responses=[make_response(), make_response(run="w2")]),
        )
        == 0
    )
    report_cmd = f"report heat_stress --as-of 2025-06-25 --save {tmp_path}/out"
    assert (
        command(f"{report_cmd}/every")
        == command(f"{report_cmd}/newest --newest-only")
        == 0
    )
    assert [stored(name).first().total_days for name in ("every", "newest")] == [4, 2]
    assert command("report run_audit") == 0
    assert "WARNING — only 1/5 locations" in capsys.readouterr().out

    assert command("merge-weather --since 2025-06-21") == 0
    assert stored("current_weather").select("pipeline_run_id").collect() == [("w2",)]


def test_backfill_requests_only_missing_days(command, serve, stored):
    yesterday = business_today() - timedelta(1)

    def handle_request(query):
        if "past_days" in query:
            return 200, make_payload(3, yesterday)
        start, end = (
            date.fromisoformat(query[key]) for key in ("start_date", "end_date")
        )
        return 200, make_payload((end - start).days + 1, start)

    serve(handle_request)
    fetch_cmd = "fetch-weather --endpoint https://host.invalid --past-days 3"
    assert command(fetch_cmd) == 0
    assert stored("daily_weather").count() == 5 * 3
    for _ in range(2):
        assert command(f"{fetch_cmd} --only-missing") == 0
        assert stored("daily_weather").count() == 5 * 5
    assert stored("weather_responses").count() == 5 * 2


def test_digest_and_downstream_commands(command, given, stored, capsys):
    inputs = given(
        workspaces=[{"client_id": 1}],
        digest_runs=[digest_run(18), digest_run(20)],
        channel_fetches=[fetch(20)],
        paid_search_feed=[make_paid_search_row(19)],
    )
    assert command("digest --run r99", inputs) == 1
    for subcommand in ("digest", "catch-up", "publish"):
        assert command(subcommand, inputs) == 0
    assert (
        stored("metric_snapshots").count() == stored("client_snapshots").count() == 10
    )

    assert command("narrate") == command("show-digest --run r20 --client 1") == 0
    assert json.loads(capsys.readouterr().out)["narrative"].startswith(
        "This week spend was 10.00"
    )
    assert command("show-digest --run r20 --client 2") == 1


def test_first_digest_run_requires_only_workspaces(command, serve, stored, tmp_path):
    append_input_file(
        tmp_path, "workspaces", [{"client_id": 1, "channels": ["paid_search", "crm"]}]
    )
    page = json.dumps(
        {"pages": 1, "rows": [make_paid_search_row(20)]},
        default=lambda day: day.isoformat(),
    )
    serve(lambda query: (200, page) if query["feed"] == "ads" else (403, "denied"))
    platform_args = "--platform paid_search=https://host.invalid?feed=ads"
    platform_args += " --platform crm=https://host.invalid?feed=leads"
    run_args = f"--run first --input {tmp_path}"
    assert (
        command(f"fetch-digest {run_args} --period-end 2025-06-20 {platform_args}") == 0
    )
    assert command(f"queue-messages {run_args}") == 0
    assert sorted(stored("outbox").select("kind").collect()) == [
        ("channel_alert",),
        ("digest",),
    ]


def test_stream_resumes_from_checkpoint(command, given, stored):
    inputs = given(crm_lead_changes=[make_lead(1, 20)])
    assert (
        command("stream current_leads", inputs)
        == command("stream current_leads", inputs)
        == 0
    )
    assert stored("current_leads").count() == 1


def test_show_table_returns_only_current_rows(command, given, stored, tmp_path):
    assert (
        command("stream current_leads", given(crm_lead_changes=[make_lead(1, 20)])) == 0
    )
    assert command("compact current_leads") == 0
    assert command(f"show-table current_leads --save {tmp_path}/out/shown") == 0
    assert (stored("current_leads").count(), stored("shown").count()) == (2, 1)


def test_query_accepts_parameters_and_saves_result(command, given, stored, tmp_path):
    inputs = given(weather_readings=[reading(1), reading(20)])
    query_cmd = "query weekly_risk_summary"
    assert (
        command(
            f"{query_cmd} --set as_of=2025-07-10 --save {tmp_path}/out/summary", inputs
        )
        == 0
    )
    assert stored("summary").count() == 1
    assert command(f"{query_cmd} --set as_of=soon", inputs) == 1
    assert command(f"{query_cmd} --set colour=red", inputs) == 1


def test_reports_and_recovery_read_morning_job_output(command, given, stored, tmp_path):
    inputs = given(
        workspaces=[{"client_id": 1}],
        weather_responses=[make_response()],
        digest_runs=[digest_run(18), digest_run(20, completed=False)],
        channel_fetches=[fetch(20)],
        metric_snapshots=[snapshot(18, 5)],
        paid_search_feed=[make_paid_search_row(19)],
    )
    assert command("morning", inputs) == command("recover", inputs) == 0
    assert command("compact-weather") == 0
    query_cmd = f"query recent_runs_panel --save {tmp_path}/out/panel"
    assert command(query_cmd, inputs, use_warehouse=True) == 0
    panel_df = stored("panel").select("run_id", "is_complete", "rows_written")
    assert sorted(panel_df.collect()) == [("r18", True, 1), ("r20", True, 5)]
    assert stored("outbox").select("run_id", "kind").collect() == [
        ("missed-2025-06-19", "missed")
    ]
