"""Tests for the HTTP source and fetch jobs. All hosts, keys and responses are fake."""

import gzip
import json
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from squallmark.jobs.digest import fetch_and_digest
from squallmark.jobs.fetch import (
    PLATFORM_RETRIES,
    ChannelFetch,
    Platform,
    fetch_weather,
)
from squallmark.jobs.weather import WeatherLoader
from squallmark.operators.weather import history
from squallmark.operators.weather.requests import (
    build_backfill_requests,
    build_requests,
)
from squallmark.operators.weather.scoring import as_facts
from squallmark.sources import http, tables, transport
from squallmark.sources.transport import KeepAliveTransport, Response
from tests.answering import source
from tests.building import (
    make_timestamp,
    june,
    append_input_file,
    make_payload,
    select_values,
    reading,
    collect_rows,
    make_paid_search_row,
    snapshot,
)
from tests.crashing import crash_after_writing

REDIRECT_REPLY = Response(301, "", {"Location": "/moved"})


def make_rate_limited_reply(retry_after):
    return Response(429, "slow down", {"retry-after": retry_after})


def run_scripted_fetch(script, num_requests=1, **settings):
    replies = iter(script)

    def handler(_):
        reply = next(replies)
        if isinstance(reply, Exception):
            raise reply
        return reply if isinstance(reply, Response) else (reply, "body")

    attempts = source(handler, **settings).attempts(
        [{"url": "https://host.invalid"}] * num_requests
    )
    return [
        (
            attempt["status"] or attempt["error"],
            (attempt["received_at"] - make_timestamp(21)).total_seconds(),
        )
        for attempt in attempts
    ]


@pytest.mark.parametrize(
    ("script", "attempts"),
    [
        ([200], [(200, 0)]),
        ([503, 429, 200], [(503, 0), (429, 2), (200, 6)]),
        ([503] * 9, [(503, 0), (503, 2), (503, 6)]),
        (
            [TimeoutError(), ConnectionError(), 200],
            [("timeout", 0), ("connection", 2), (200, 6)],
        ),
        ([ValueError(), 200], [("ValueError", 0), (200, 2)]),
        ([REDIRECT_REPLY, REDIRECT_REPLY, 200], [(200, 0)]),
        ([REDIRECT_REPLY] * 31 + [200], [("redirects", 0), (200, 2)]),
        (
            [make_rate_limited_reply("30"), make_rate_limited_reply("1"), 200],
            [(429, 0), (429, 30), (200, 34)],
        ),
        (
            [make_rate_limited_reply("Sat, 21 Jun 2025 03:01:00 GMT"), 200],
            [(429, 0), (200, 60)],
        ),
        ([make_rate_limited_reply("soon"), 200], [(429, 0), (200, 2)]),
        ([make_rate_limited_reply("86400"), 200], [(429, 0)]),
        *[([status, 200], [(status, 0)]) for status in (400, 401, 403, 404, 422)],
    ],
)
def test_retry_policy_and_backoff(script, attempts):
    assert run_scripted_fetch(script) == attempts


def test_tasks_share_the_rate_limit():
    assert run_scripted_fetch([200] * 3, 3, tasks=4, requests_per_second=8) == [
        (200, 0),
        (200, 0.5),
        (200, 1),
    ]


def test_pending_retry_does_not_block_other_requests_or_starve():
    attempts = run_scripted_fetch(
        [503, 201, 200, 202], 3, tasks=1, requests_per_second=1
    )
    assert attempts == [(503, 0), (201, 1), (200, 2), (202, 3)]
    unavailable_source = source(lambda _: (503, "busy"), tasks=1, requests_per_second=1)
    failed_attempts = unavailable_source.attempts(
        {"url": f"https://host.invalid/{n}"} for n in range(50)
    )
    assert select_values(failed_attempts, "attempt")[:4] == [1, 1, 2, 2]


def test_http_429_pauses_other_requests():
    assert run_scripted_fetch([make_rate_limited_reply("30"), 201, 202], 2) == [
        (429, 0),
        (201, 30),
        (202, 30),
    ]


@pytest.fixture
def opened(monkeypatch):
    """Record the connections opened by the default transport, using fakes to avoid network I/O."""
    connections = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host = host
            self.timeout = timeout
            self.paths = []
            self.tunnel = None
            connections.append(self)

        def set_tunnel(self, host, port, headers):
            self.tunnel = host

        def request(self, method, path, headers):
            self.paths.append(path)
            self.key = headers.get("Key")
            if "slow" in path:
                raise TimeoutError

        def getresponse(self):
            headers = {
                "Content-Encoding": "gzip",
                "Location": "https://other.invalid/v2",
            }
            status = 302 if "moved" in self.paths[-1] else 200
            read_body = partial(gzip.compress, "25 °C".encode())
            return SimpleNamespace(status=status, headers=headers, read=read_body)

        def close(self):
            pass

    monkeypatch.setattr(transport, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(transport, "getproxies", dict)
    return connections


def test_connection_is_reused_until_it_fails(opened):
    no_retry_source = http.HttpSource(http.RetryPolicy(max_attempts=1))
    queries = ("a", "slow", "b")
    attempts = no_retry_source.attempts(
        {"url": f"https://host.invalid/v1?{query}"} for query in queries
    )
    assert select_values(attempts, "body", "error") == [
        ("25 °C", None),
        (None, "timeout"),
        ("25 °C", None),
    ]
    assert select_values(map(vars, opened), "host", "timeout", "paths") == [
        ("host.invalid", 10, ["/v1?a", "/v1?slow"]),
        ("host.invalid", 10, ["/v1?b"]),
    ]


def test_cross_host_redirect_uses_proxy_and_strips_credentials(opened, monkeypatch):
    monkeypatch.setattr(
        transport, "getproxies", lambda: {"https": "http://proxy.invalid:3128"}
    )
    authenticated_source = http.HttpSource(
        open_transport=partial(KeepAliveTransport, {"Key": "made-up"})
    )
    assert select_values(
        authenticated_source.attempts([{"url": "https://host.invalid/moved"}]), "status"
    ) == [200]
    assert select_values(map(vars, opened), "host", "tunnel", "paths", "key") == [
        ("proxy.invalid:3128", "host.invalid", ["/moved"], "made-up"),
        ("proxy.invalid:3128", "other.invalid", ["/v2"], None),
    ]


def weather_service(query):
    assert (query["timezone"], query["past_days"], query["key"]) == (
        "Asia/Kolkata",
        "7",
        "made-up",
    )
    assert len(query["daily"].split(",")) == 6
    replies = {"1.5": (200, make_payload()), "2.5": (503, "busy")}
    return replies.get(query.get("latitude"), (400, "where?"))


def test_weather_fetch_is_idempotent_and_load_skips_failed_locations(given, warehouse):
    latitudes = {"Ash": 1.5, "Elm": 2.5, "Yew": None}
    inputs = given(
        locations=[
            {"location": name, "latitude": latitudes[name]} for name in latitudes
        ]
    )

    def fetch_with(handler):
        requests_df = build_requests(inputs["locations"])
        endpoint = "https://host.invalid/v1?key=made-up"
        return fetch_weather(
            requests_df, endpoint, source(handler, tasks=2), warehouse, "w1"
        )

    fetch_with(weather_service)
    append_input_file(inputs.folder, "locations", [{"location": "Fir"}])
    responses_df = fetch_with(lambda _: (404, "gone"))
    assert sorted(select_values(collect_rows(responses_df), "location", "status")) == [
        ("Ash", 200),
        *[("Elm", 503)] * 3,
        ("Fir", 404),
        ("Yew", 400),
    ]
    report = WeatherLoader(warehouse, inputs["locations"]).load_runs(responses_df)
    assert report.rows.appended == 2 and report.failed_runs().isEmpty()


def search_platform(query):
    """Serve three pages per client, each including one row for an unrelated client.

    Page 2 fails for client 2, and every page fails for client 3.
    """
    assert (query["first_day"], query["last_day"]) == ("2025-06-14", "2025-06-20")
    client_id = int(query["client_id"])
    page = int(query["page"])
    if client_id == 3 or (client_id, page) == (2, 2):
        return 503, "busy"
    rows = [
        make_paid_search_row(20, campaign=10 * client_id + page, client=client_id),
        make_paid_search_row(20, client=9),
    ]
    return 200, json.dumps(
        {"pages": 3, "rows": rows}, default=lambda value: value.isoformat()
    )


@pytest.fixture
def platforms():
    handlers = {"paid_search": search_platform, "web": lambda _: (200, "<html>")}
    return {
        channel: Platform(
            "https://host.invalid", source(handler, retries=PLATFORM_RETRIES, tasks=2)
        )
        for channel, handler in handlers.items()
    }


def test_platform_failures_are_isolated_by_client_and_channel(
    given, warehouse, platforms
):
    channels_by_client = {
        1: ["paid_search", "web", "web"],
        2: ["paid_search"],
        3: ["paid_search"],
        4: None,
    }
    inputs = given(
        workspaces=[
            {"client_id": client_id, "channels": channels}
            for client_id, channels in channels_by_client.items()
        ]
    )
    fetch_job = ChannelFetch(platforms, warehouse, "r20", june(20))
    for _ in range(2):
        log_entries = collect_rows(
            fetch_job.execute(inputs["workspaces"], make_timestamp(21))
        )
        assert sorted(
            select_values(
                log_entries, "client_id", "channel", "outcome", "attempt", "error"
            )
        ) == [
            (1, "paid_search", "ok", 1, None),
            (1, "web", "failed", 1, "unreadable"),
            (2, "paid_search", "partial", 4, "http_503"),
            (3, "paid_search", "failed", 4, "http_503"),
        ]
        assert sorted(
            select_values(collect_rows(fetch_job.feeds().search), "campaign_id")
        ) == [11, 12, 13, 21, 23]


def test_digest_runs_on_freshly_fetched_feeds(given, warehouse, platforms):
    workspaces = [
        {"client_id": client_id, "channels": ["paid_search"]} for client_id in (1, 2, 3)
    ]
    inputs = given(workspaces=workspaces, metric_snapshots=[snapshot(13, 10)])
    digest_df = fetch_and_digest(inputs, platforms, warehouse, "r20", june(20))
    spend_rows = collect_rows(digest_df.filter("metric = 'spend'"))
    assert sorted(
        select_values(spend_rows, "client_id", "value", "is_stale", "is_anomaly")
    ) == [
        (1, 30, False, True),
        (2, 20, True, False),
    ]


def test_interrupted_fetch_preserves_committed_batches(given, warehouse):
    inputs = given(locations=[{"location": str(i)} for i in range(12)])
    requests_df = build_requests(inputs["locations"])

    def fetch_with(status):
        batched_source = source(
            lambda _: (status, "body"), tasks=2, requests_per_commit=6
        )
        return fetch_weather(
            requests_df, "https://host.invalid", batched_source, warehouse, "w1"
        )

    with crash_after_writing(tables.WEATHER_RESPONSES):
        fetch_with(201)
    statuses = select_values(collect_rows(fetch_with(202)), "status")
    assert len(statuses) == 12 and set(statuses) == {201, 202}


def test_backfill_fetches_each_gap_without_duplicating_days(given, warehouse):
    inputs = given(
        locations=[{"location": "Ash", "latitude": 1.5, "longitude": 2.5}],
        weather_readings=[reading(day) for day in (1, 4, 5, 7)],
    )
    loader = WeatherLoader(warehouse, inputs["locations"])
    loader.facts.append(as_facts(inputs["weather_readings"]))

    def handler(query):
        assert (query["latitude"], query["longitude"]) == ("1.5", "2.5")
        assert query["timezone"] == "Asia/Kolkata"
        start_date, end_date = (
            date.fromisoformat(query[param]) for param in ("start_date", "end_date")
        )
        return 200, make_payload((end_date - start_date).days + 1, start_date)

    gaps_df = history.find_gaps(
        inputs["locations"], loader.facts.read(), june(1), june(7)
    )
    fetch_args = "https://host.invalid", source(handler, tasks=2), warehouse, "w1"
    loader.load_runs(fetch_weather(build_backfill_requests(gaps_df), *fetch_args))
    assert sorted(
        select_values(collect_rows(loader.facts.read()), "fetch_date")
    ) == list(map(june, range(1, 8)))


def test_page_with_type_mismatches_is_coerced_or_logged_as_partial(given, warehouse):
    rows_by_client = {
        1: [make_paid_search_row(20, client="1", cost_micros="5000000")],
        2: [make_paid_search_row(20, client=2, cost_micros="five")],
        3: [
            make_paid_search_row(20, client=3, location=None),
            7,
            make_paid_search_row(20, client=None),
        ],
        4: [
            {
                "client_id": 4,
                "actions": [{"action_type": "conversion", "action_count": "many"}],
            }
        ],
        5: [{"client_id": 5, "spend": 1.5, "actions": [{"action_count": "2"}, None]}],
    }

    def handler(query):
        return 200, json.dumps(
            {"pages": 1, "rows": rows_by_client[int(query["client_id"])]}, default=str
        )

    channels = [*["paid_search"] * 3, *["paid_social"] * 3, "crm"]
    workspaces = [
        {"client_id": client_id, "channels": [channel]}
        for client_id, channel in enumerate(channels, 1)
    ]
    inputs = given(workspaces=workspaces)
    platform = Platform("https://host.invalid", source(handler, tasks=2))
    fetch_job = ChannelFetch(
        dict.fromkeys(channels[:-1], platform), warehouse, "r20", june(20)
    )
    log_entries = collect_rows(
        fetch_job.execute(inputs["workspaces"], make_timestamp(21))
    )
    assert sorted(select_values(log_entries, "client_id", "outcome", "error")) == [
        (1, "ok", None),
        (2, "partial", "unreadable_rows"),
        (3, "partial", "unreadable_rows"),
        (4, "partial", "unreadable_rows"),
        (5, "ok", None),
        (6, "failed", "KeyError"),
        (7, "failed", "not_configured"),
    ]
    costs = dict(
        select_values(
            collect_rows(fetch_job.feeds().search), "client_id", "cost_micros"
        )
    )
    assert costs == {1: 5_000_000, 2: None, 3: 10_000_000}
